"""Exact and sketched quantiles of numeric columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.operators.running import ROWS_PER_BUCKET, bucket_count, cumulative_by_value


# Accuracy of the sketch that brackets a quantile, and how far in rank the bracket reaches
# to both sides, as a share of all values.  Wider ones are tried if the first misses.
SKETCH_ACCURACY = 10_000
MARGINS = (3e-4, 3e-3, 3e-2, 1.0)
Bracket = tuple[float, float]


def _sketched_brackets(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, tuple[int, list[list[Bracket]]]]:
    """For each column with values their number and, for each margin, a bracket around each quantile."""
    edges = [min(1.0, max(0.0, p + side * m)) for m in MARGINS[:-1] for p in probs for side in (-1, 1)]
    values = [F.col(c).cast("double") for c in columns]
    row = df.agg(
        *[F.count(v).alias(f"n{i}") for i, v in enumerate(values)],
        *[F.percentile_approx(v, edges, SKETCH_ACCURACY).alias(f"q{i}") for i, v in enumerate(values)],
    ).first()
    out = {}
    for i, c in enumerate(columns):
        if row[f"n{i}"]:
            pairs = list(zip(row[f"q{i}"][::2], row[f"q{i}"][1::2]))
            levels = [pairs[k : k + len(probs)] for k in range(0, len(pairs), len(probs))]
            # Spark sorts NaN after all other values.
            out[c] = row[f"n{i}"], [*levels, [(float("-inf"), float("nan"))]]
    return out


def _folded(value: Column, brackets: Sequence[Bracket]) -> Column:
    """``value`` if it lies in a bracket, else the end of the bracket below it."""
    folded = F.lit(float("-inf"))
    for low, high in sorted(brackets, key=lambda b: b[0]):
        folded = F.when(value >= F.lit(low), F.greatest(folded, F.least(value, F.lit(high)))).otherwise(folded)
    return folded


def _selected(
    df: DataFrame, brackets: dict[str, tuple[int, list[Bracket]]], shares: Sequence[float], probs: Sequence[float], rows_per_bucket: int
) -> list:
    """The values at the ranks around each quantile, found among those in the brackets.

    Values between brackets are folded together before the shuffle; ``missed`` tells that
    a rank lies among them.  ``shares`` is about how much of each column lies in its brackets.
    """
    cells = []
    for c, (_, pairs) in brackets.items():
        value = F.col(c).cast("double")
        folded = F.when(value.isNotNull(), _folded(value, pairs))
        cells.append(F.struct(F.lit(c).alias("column"), folded.alias("value"), (~folded.eqNullSafe(value)).cast("long").alias("outside")))
    most = math.ceil(max(n * share for (n, _), share in zip(brackets.values(), shares)))
    counted = cumulative_by_value(
        df.select(F.inline(F.array(*cells))),
        "value",
        {"cnt": F.lit(1).cast("long"), "outside": F.col("outside")},
        by=["column"],
        buckets=bucket_count(most, rows_per_bucket),
        groups_bound=len(brackets),
    )

    def covers(rank: Column) -> Column:
        return (F.col("cum_cnt") - F.col("cnt") <= rank) & (rank < F.col("cum_cnt"))

    asked = counted.withColumn("p", F.explode(F.array(*[F.lit(p) for p in probs])))
    rank = F.col("p") * (F.col("tot_cnt") - 1).cast("double")
    low, high = F.floor(rank), F.ceil(rank)
    # Within a value, those that were folded into it come last.
    inside = F.col("cum_cnt") - F.col("outside")
    return (
        asked.where(covers(low) | covers(high))
        .groupBy("column", "p")
        .agg(
            F.max(F.when(covers(low), F.col("value"))).alias("low"),
            F.max(F.when(covers(high), F.col("value"))).alias("high"),
            F.max((covers(low) & (low >= inside)) | (covers(high) & (high >= inside))).alias("missed"),
        )
        .collect()
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Linearly interpolated quantiles, as NumPy's default percentile.

    For each column take its non-null values sorted as ``x_0 <= .. <= x_(n-1)``;
    for ``p`` let ``h = p (n - 1)``; the quantile is
    ``x_floor(h) + (h - floor(h)) (x_ceil(h) - x_floor(h))``.

    Values are selected by rank, without sorting a column.  A first pass sketches a narrow
    bracket around each quantile.  The second counts the values outside the brackets and
    sorts only those inside, so that well under one value in a hundred is shuffled.  The
    counts prove whether a bracket holds its ranks; if one does not, wider ones are tried, up
    to the whole column.  Returns ``(column, p, value, n)``, one row per column
    with at least one value and p.
    """
    probs = [float(p) for p in probs]
    schema = "column string, p double, value double, n bigint"
    sketched = _sketched_brackets(df, columns, probs)
    found: list[tuple[str, float, float, int]] = []
    open_columns = {c: next(i for i, m in enumerate(MARGINS) if m * n >= 3 or m == 1) for c, (n, _) in sketched.items()}
    while open_columns:
        brackets = {c: (sketched[c][0], sketched[c][1][level]) for c, level in open_columns.items()}
        shares = [min(1.0, 2 * MARGINS[level] * len(probs)) for level in open_columns.values()]
        rows = _selected(df, brackets, shares, probs, rows_per_bucket)
        missed = {r["column"] for r in rows if r["missed"]}
        for r in rows:
            if r["column"] not in missed:
                n = sketched[r["column"]][0]
                part = r["p"] * (n - 1) - math.floor(r["p"] * (n - 1))
                step = part * (r["high"] - r["low"]) if part else 0.0
                found.append((r["column"], r["p"], r["low"] + step, n))
        open_columns = {c: level + 1 for c, level in open_columns.items() if c in missed}
    return df.sparkSession.createDataFrame(found, schema)


def exact_quantile_values(df: DataFrame, column: str, probs: Sequence[float]) -> tuple[list[float], int]:
    """Exact quantiles of one column as Python floats, with the count of values."""
    rows = {r["p"]: r for r in exact_quantiles(df, [column], probs).collect()}
    if not rows:
        return [float("nan")] * len(probs), 0
    return [float(rows[float(p)]["value"]) for p in probs], int(next(iter(rows.values()))["n"])


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float] = (0.25, 0.75),
    relative_error: float = 0.05,
) -> DataFrame:
    """Sketched quantiles: observed values whose rank is within ``relative_error * n``.

    Uses Spark's mergeable quantile summaries with accuracy ``1 / relative_error``
    (one aggregate for all columns, partial sketches merged per task).  Returns
    ``(column, p, value, n)`` with the exact non-null count.
    """
    accuracy = max(1, round(1 / relative_error))
    r = df.agg(
        *[F.percentile_approx(c, [float(p) for p in probs], accuracy).alias(f"{c}__q") for c in columns],
        *[F.count(F.col(c)).alias(f"{c}__n") for c in columns],
    ).first()
    rows = [
        (c, float(p), (float(r[f"{c}__q"][i]) if r[f"{c}__q"] is not None else None), int(r[f"{c}__n"]))
        for c in columns
        for i, p in enumerate(probs)
    ]
    return df.sparkSession.createDataFrame(rows, "column string, p double, value double, n bigint")
