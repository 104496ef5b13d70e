import re
from collections import defaultdict

import pytest

from ridgeway.llm.mixing import apportion, mix_sources
from ridgeway.sources.tables import read_table
from pyspark.sql import functions as F


def slow_targets(sizes, weights=(5, 2, 1)):
    """Reshare by weight until no source exceeds three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in capped]
        share = {s: (total - sum(capped.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: 3 * sizes[s] for s in over}


def check_mix(docs):
    texts = {r.doc_id: (r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in docs.collect()}
    rows = mix_sources(docs).collect()
    assert {r.doc_id: (r.source, r["size"]) for r in rows} == texts and len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for source, size in texts.values():
        sizes[source] += size
    targets = slow_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    block = max(1, sum(sizes.values()) // 10_000)
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= max(2 * block, 0.001 * targets[source])
        if targets[source] < 64 * block:
            assert abs(taken[source] - targets[source]) <= 2
    return rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_mix_of_tables(spark, request, folder):
    docs = read_table(spark, request.getfixturevalue(folder), "documents").dropDuplicates(["doc_id"])
    once = check_mix(docs)
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted(once) == sorted(again)


def test_small_sources_stop_at_three_repeats(spark):
    rows = [(1, None, "a b c", 7), (2, "b", "one", 7), (3, "b", None, 7), (4, "a", "", 7), (5, "c", "x " * 5000, 7)]
    check_mix(spark.createDataFrame(rows, "doc_id long, source string, text string, size int"))
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []


def test_very_small_sources_get_their_targets(spark):
    rows = [(i, f"large{i % 3}", "x " * 40_000) for i in range(30)] + [(100 + i, f"small{i}", "y " * (3 + i % 4)) for i in range(40)]
    taken = {r.source: r.taken for r in check_mix(spark.createDataFrame(rows, "doc_id long, source string, text string")) if r.doc_id >= 100}
    assert taken == {f"small{i}": 3 * (3 + i % 4) for i in range(40)}


def test_seats_go_to_the_highest_quotients(spark):
    claims = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0}
    quotients = sorted(((v / (2 * k + 1), s) for s, v in claims.items() for k in range(20)), reverse=True)[:7]
    df = spark.createDataFrame([(s, v, 1) for s, v in claims.items()], "s string, v double, g int")
    got = {r.s: r.quota for r in apportion(df, F.col("v"), F.lit(7), ["g"]).collect()}
    assert got == {s: sum(q[1] == s for q in quotients) for s in claims}
