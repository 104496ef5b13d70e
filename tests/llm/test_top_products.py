import math
import random

from pyspark.sql import functions as F

from ridgeway.llm import top_products
from ridgeway.llm.top_products import largest_products, scaled_vectors


def slow_products(rows, k=5):
    whole = {}
    for i, v in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(256 * x) for x in v]
    out = []
    for q in whole:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_against_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_products, "CANDIDATE_BLOCK", 90)
    monkeypatch.setattr(top_products, "QUERY_BLOCK", 3)
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, rows[50][1]) for i in range(60)]
    rows += [(1000, None), (1001, [0.5] * 7 + [None]), (1050, [math.nan] * 8), (1002, [math.inf] * 8)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, c int")
    exact = [tuple(r) for r in docs.select("vec_id", "embedding").collect()]
    found = largest_products(scaled_vectors(docs), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == slow_products(exact)


def test_few_and_no_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0, -1.0]), (7, [0.5, 0.5])], "vec_id long, embedding array<double>")
    found = largest_products(scaled_vectors(vectors), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 7, 0)]
    assert largest_products(scaled_vectors(vectors.limit(0)), F.col("vec_id") == 0).collect() == []
