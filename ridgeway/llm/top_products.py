"""Exact search for the vectors with the largest inner products.

Each block of candidates is indexed by impact: its components are cut into planes, the
high-order one first.  Scores grow plane by plane.  After each plane the rest can add only
so much, and a candidate is given up only when even that cannot lift it among the best.
Those left are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of candidates and of queries that one task compares at a time.
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 4096
# Queries that are scored together, which bounds the table of scores.
QUERY_STEP = 128
# Step of the high-order plane.
IMPACT_STEP = 16
SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def scaled_vectors(vectors: DataFrame, *others: str, scale: int = 256) -> DataFrame:
    """``vec_id``, the columns ``others`` and ``vector``, its components times ``scale`` rounded down.

    Vectors that are null, or hold a null or a component that is not finite, are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select("vec_id", *others, whole.alias("vector"))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray, k: int):
    """Each query's ``k`` best rows of ``block``: query positions, row positions and scores.

    ``block`` is ordered by ``ids``, so that the first of equal scores has the smaller id.
    """
    high = np.floor_divide(block, IMPACT_STEP) * IMPACT_STEP
    indexed = high.T.astype(np.float64)
    found = []
    for begin in range(0, len(queries), QUERY_STEP):
        part = queries[begin : begin + QUERY_STEP]
        partial = part.astype(np.float64) @ indexed
        partial[query_ids[begin : begin + QUERY_STEP, None] == ids] = -np.inf
        # What the low-order plane, 0 to IMPACT_STEP - 1 in each component, can add.
        least = (IMPACT_STEP - 1) * np.minimum(part, 0).sum(axis=1)
        most = (IMPACT_STEP - 1) * np.maximum(part, 0).sum(axis=1)
        if len(ids) > k:
            sure = np.partition(partial, len(ids) - k, axis=1)[:, len(ids) - k] + least
        else:
            sure = np.full(len(part), -np.inf)
        for i, (row, floor, more) in enumerate(zip(partial, sure, most)):
            left = np.flatnonzero((row + more >= floor) & (row > -np.inf))
            scores = block[left] @ part[i]
            best = np.argsort(-scores, kind="stable")[:k]
            found.append((np.full(len(best), begin + i), left[best], scores[best]))
    return map(np.concatenate, zip(*found))


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``vector`` of integers) that score best for each query.

    Queries are the rows for which ``is_query`` holds; all rows with another id are
    candidates.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact
    inner product, ties to the smaller id.  Only vectors of one length are compared.

    Rows without an id or components take no part.  Equal rows count once.  A query without candidates
    has no rows in the result, and an empty table gives an empty result.
    """
    rows = (
        vectors.select("vec_id", "vector", F.size("vector").alias("width"), is_query.alias("asks"))
        .where("vec_id IS NOT NULL AND width > 0")
        .dropDuplicates(["vec_id", "vector"])
    )
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    parts, query_parts = -(-n // CANDIDATE_BLOCK) or 1, -(-n_queries // QUERY_BLOCK) or 1

    def part(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count).cast("long"))

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    candidates = rows.select("vec_id", "vector", "width", part(parts).alias("c"), each(query_parts).alias("q"))
    queries = rows.where("asks").select("vec_id", "vector", "width", part(query_parts).alias("q"), each(parts).alias("c"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            query_ids, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            query, row, score = best_in_block(_matrix(left), query_ids, _matrix(right), ids, k)
            columns = [query_ids[query], ids[row], score]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    keys = ["width", "c", "q"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
