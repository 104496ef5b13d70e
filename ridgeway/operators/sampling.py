"""Seeded sampling, shuffling and splitting.

With ``key`` columns, a row's draw is a hash of seed, salt and key, so it is the same
however the data is split among tasks (rows with equal keys draw alike).  Tables without
an identifying column get one from :func:`ridgeway.sources.tables.with_row_address`.
Without a key, Spark's seeded generator is used: its draws follow a row's place in its
task, so they repeat only while input files, split size and cores stay the same.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeway.functions.random import seeded_uniform
from ridgeway.session import join_small

ROWS_PER_BUCKET = 1_000_000


def salted_seed(seed: int, salt: str) -> int:
    """A generator seed derived from the user's seed and the operator's salt, so two
    operators given the same seed still draw independent numbers."""
    return zlib.crc32(f"{salt}:{int(seed)}".encode()) & 0x7FFFFFFF


def uniform(seed: int, salt: str, key: Sequence[str] | None) -> Column:
    """A per-row uniform number in [0, 1): keyed hash when ``key`` is given, else
    Spark's generator with a salted seed."""
    if key:
        return seeded_uniform(seed, salt, *key)
    return F.rand(salted_seed(seed, salt))


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: int, key: Sequence[str] | None = None
) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (no replacement)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.filter(uniform(seed, "bernoulli", key) < F.lit(fraction))


def class_balance_fraction(df: DataFrame, label: str) -> tuple[int, int, float]:
    """``(n1, n0, min(1, n1 / n0))``; raises when a class is absent."""
    r = df.agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("n1"),
        F.count(F.when(F.col(label) == 0, 1)).alias("n0"),
    ).first()
    n1, n0 = int(r["n1"]), int(r["n0"])
    if n1 == 0 or n0 == 0:
        raise ValueError(f"both classes are needed to rebalance: {n1} positive, {n0} negative rows")
    return n1, n0, min(1.0, n1 / n0)


def undersample(
    df: DataFrame, label: str = "Class", seed: int = 2505, key: Sequence[str] | None = None
) -> DataFrame:
    """Keep every class-1 row and each class-0 row with probability ``min(1, n1 / n0)``.

    Classes are equal in expectation only.  Rows of other classes are dropped.
    """
    _, _, p = class_balance_fraction(df, label)
    u = uniform(seed, "undersample", key)
    y = F.col(label)
    return df.filter((y == 1) | ((y == 0) & (u < F.lit(p))))


def random_split(
    df: DataFrame,
    weights: Sequence[float],
    names: Sequence[str],
    seed: int,
    key: Sequence[str] | None = None,
    output: str = "split",
) -> DataFrame:
    """Label each row with one of ``names``, chosen with probabilities proportional to ``weights``.

    Disjoint and exhaustive; one pass, no sort.  Filter on ``output`` to take a part.
    """
    if len(weights) != len(names) or not weights:
        raise ValueError("one name per weight is needed")
    total = float(sum(weights))
    u = uniform(seed, "split", key)
    edges, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    expr = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names[:-1]))):
        expr = F.when(F.col("_u") < F.lit(edge), F.lit(name)).otherwise(expr)
    return df.withColumn("_u", u).withColumn(output, expr).drop("_u")


def assign_folds(
    df: DataFrame, k: int = 5, seed: int = 42, key: Sequence[str] | None = None, output: str = "fold"
) -> DataFrame:
    """Give each row a fold ``0 .. k-1``, each with probability ``1/k``."""
    u = uniform(seed, "fold", key)
    return df.withColumn(output, F.least(F.floor(u * k), F.lit(k - 1)).cast("int"))


def shuffle_rows(
    df: DataFrame,
    seed: int = 2505,
    output: str = "position",
    rows_per_bucket: int = ROWS_PER_BUCKET,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Number the rows ``0 .. n-1`` in a seeded random order.

    Each row draws a uniform number ``u`` from a hash of the seed and its ``key``, so it
    draws the same number however the rows are split among tasks.  Rows with equal keys
    share ``u`` and take adjacent positions; the default key is the whole row, which keeps
    exact repeats together.  Because ``u`` is uniform, equal-width slices of [0, 1)
    hold equal shares of keys, so each slice is numbered by its own task and the
    slice sizes (a small table) supply the offsets.  No step holds all rows in one
    task.
    """
    keyed = df.withColumn("_u", seeded_uniform(seed, "shuffle", *(key or df.columns)))
    n = keyed.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    keyed = keyed.withColumn("_b", F.least(F.floor(F.col("_u") * buckets), F.lit(buckets - 1)).cast("int"))
    sizes = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_b",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_b").orderBy("_u")) - 1
    numbered = keyed.withColumn("_local", local)
    return (
        join_small(numbered, offsets, "_b")
        .withColumn(output, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_u", "_b", "_local", "_offset")
    )
