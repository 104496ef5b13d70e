"""Running totals over a sorted column, spread over many tasks.

A running total per group (``SUM(..) OVER (PARTITION BY g ORDER BY v)``) puts each
whole group in one task.  Exact quantiles, split search and the ROC area all need
such totals over columns with as many distinct values as rows, in groups that can
hold most of the data.  Here the work is split three ways:

1. rows are first aggregated to one row per distinct ``(group, value)``, so
   repeated values (however frequent) shrink to a single row;
2. the distinct values of each group are cut into value ranges ("buckets") of
   about ``rows_per_bucket`` rows, using sketched quantiles as the cut points; the
   running total inside a bucket is an ordinary window over one (group, bucket);
3. the totals of the buckets, a small table, give each bucket its offset, which is
   joined back.  The first value of the following bucket supplies the next value
   for the last row of a bucket.

Bucket edges only affect balance, never results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeway.operators.ranges import cut_into_ranges
from ridgeway.session import BROADCAST_ROW_LIMIT, join_small

ROWS_PER_BUCKET = 1_000_000


def count_below(sorted_bounds: Column, value: Column, size: int) -> Column:
    """Number of entries of a sorted array that are strictly below ``value``.

    A binary search written as a fold over descending powers of two, so each row
    costs ``log2(size)`` comparisons.
    """
    steps = []
    step = 1
    while step <= size:
        steps.append(step)
        step *= 2
    steps.reverse()
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda lo, s: F.when(
            (lo + s <= size) & (F.try_element_at(sorted_bounds, lo + s) < value), lo + s
        ).otherwise(lo),
    )


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Value ranges needed so that no range holds more than about ``rows_per_bucket`` rows."""
    return max(1, math.ceil(max(0, rows) / max(1, rows_per_bucket)))


def cumulative_by_value(
    df: DataFrame,
    value: str,
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    buckets: int = 1,
    groups_bound: int | None = None,
) -> DataFrame:
    """Running totals by ascending ``value`` within each group ``by``.

    Returns one row per distinct ``(by, value)`` with, for every name ``s`` in
    ``sums``: ``s`` (total at this value), ``cum_s`` (total over values <= this one)
    and ``tot_s`` (group total); plus ``next_value``, the next larger value in the
    group (null for the largest).  Null values of ``value`` are ignored.

    ``buckets`` is the number of value ranges per group (see :func:`bucket_count`);
    ``groups_bound``, when known, bounds the number of groups and lets the small
    per-range tables be broadcast without counting them.  The result is one lazy
    plan: the aggregate it reads three times is computed once and its shuffle
    reused.
    """
    by = list(by)
    groups = by if by else ["_group"]
    base = df if by else df.withColumn("_group", F.lit(0))
    names = list(sums)
    agg = (
        base.filter(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(*[F.sum(sums[n]).alias(n) for n in names])
    )
    bound = groups_bound if groups_bound is not None else (1 if not by else None)
    small = bound is not None and bound * buckets <= BROADCAST_ROW_LIMIT

    def attach(big: DataFrame, side: DataFrame, on) -> DataFrame:
        if small:
            return big.join(F.broadcast(side), on)
        return join_small(big, side, on)

    if buckets <= 1:
        # One range per group: a single window gives running and group totals.
        ordered = Window.partitionBy(*groups).orderBy(value)
        upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*groups)
        return agg.select(
            *by,
            value,
            *names,
            *[F.sum(n).over(upto).alias(f"cum_{n}") for n in names],
            *[F.sum(n).over(whole).alias(f"tot_{n}") for n in names],
            F.lead(value).over(ordered).alias("next_value"),
        )
    if not by:
        # The cut points are fetched once and become constants.
        placed = cut_into_ranges(agg, [value], ["_bucket"], buckets)[0]
    else:
        fractions = [i / buckets for i in range(1, buckets)]
        bounds = agg.groupBy(*groups).agg(
            F.percentile_approx(value, fractions, max(10_000, 20 * buckets)).alias("_bounds")
        )
        placed = attach(agg, bounds, groups).withColumn(
            "_bucket", count_below(F.col("_bounds"), F.col(value), buckets - 1)
        ).drop("_bounds")
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(value)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = placed.select(
        *groups,
        value,
        "_bucket",
        *names,
        *[F.sum(n).over(upto).alias(f"_loc_{n}") for n in names],
        F.lead(value).over(in_bucket).alias("_next_local"),
    )
    per_bucket = placed.groupBy(*groups, "_bucket").agg(
        *[F.sum(n).alias(f"_b_{n}") for n in names],
        F.min(value).alias("_b_first"),
    )
    order = Window.partitionBy(*groups).orderBy("_bucket")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = per_bucket.select(
        *groups,
        "_bucket",
        *[F.coalesce(F.sum(f"_b_{n}").over(before), F.lit(0)).alias(f"_off_{n}") for n in names],
        *[F.sum(f"_b_{n}").over(whole).alias(f"tot_{n}") for n in names],
        F.lead("_b_first").over(order).alias("_next_bucket_first"),
    )
    return attach(local, offsets, [*groups, "_bucket"]).select(
        *by,
        value,
        *names,
        *[(F.col(f"_off_{n}") + F.col(f"_loc_{n}")).alias(f"cum_{n}") for n in names],
        *[F.col(f"tot_{n}") for n in names],
        F.coalesce(F.col("_next_local"), F.col("_next_bucket_first")).alias("next_value"),
    )
