import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridgeway.llm.quality_rules import COUNTS, count_batch, judge_quality
from ridgeway.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_counts(text):
    text = text or ""
    words = WORD.findall(text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    ]


ODD = [None, "", " ", "\n\n", "a", "a b c a b c", "é é é é", "x\nx\n x\nx", "a b\na b\n\na b", "\x00\x01 #|", "#" * 5000, "ab " * 3000]


def test_counts_match_plain_python():
    rng = np.random.default_rng(3)
    made = ["".join(rng.choice(list("ab \n#é\t"), rng.integers(0, 60))) for _ in range(400)]
    texts = ODD + made
    assert count_batch(pa.array(texts)).tolist() == [slow_counts(t) for t in texts]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_counts_of_tables(spark, request, folder):
    docs = read_table(spark, request.getfixturevalue(folder), "documents").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = judge_quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = slow_counts(texts[r.doc_id])
        assert [r[c] for c in COUNTS] == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_outliers_are_found_although_they_are_many(spark):
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(4000)]
    clean = [" ".join(rng.choice(words, rng.integers(80, 900))) for _ in range(240)]
    noisy = [" ".join(w + "###" for w in rng.choice(words, rng.integers(80, 900))) for _ in range(90)]
    rows = [(i, "en", None if i % 2 else "web", t, i) for i, t in enumerate(clean + noisy)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, kept long")
    kept = {r.doc_id for r in judge_quality(docs).collect() if r.kept}
    assert kept == set(range(240))


def test_empty_table_and_single_document(spark):
    schema = "doc_id long, lang string, source string, text string"
    assert judge_quality(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(str(i) for i in range(100))
    assert judge_quality(spark.createDataFrame([(1, None, None, text)], schema)).first().kept


def test_texts_of_words_between_bars_are_rejected(spark, medium_dir):
    docs = read_table(spark, medium_dir, "documents")
    barred = judge_quality(docs).where("NOT base_failed AND n_symbols > 0.3 * n_words").collect()
    assert barred and not any(r.kept for r in barred)
