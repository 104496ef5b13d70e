"""Global and grouped summary statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_counts(df: DataFrame, label: str = "Class") -> DataFrame:
    """One row: ``positives`` (label 1), ``negatives`` (label 0), ``other`` and
    ``ratio = positives / negatives`` (null when there are no negatives)."""
    y = F.col(label)
    counts = df.agg(
        F.count(F.when(y == 1, 1)).alias("positives"),
        F.count(F.when(y == 0, 1)).alias("negatives"),
        F.count(F.when(~y.isin(0, 1) | y.isNull(), 1)).alias("other"),
    )
    return counts.select(
        "positives",
        "negatives",
        "other",
        F.try_divide(F.col("positives").cast("double"), F.col("negatives")).alias("ratio"),
    )


@dataclass(frozen=True)
class Standardizer:
    """Fitted ``(x - mean) / stddev`` for one column, with the sample deviation."""

    column: str
    rows: int
    mean: float | None
    stddev: float | None

    def transform(self, df: DataFrame, output: str | None = None) -> DataFrame:
        """Replace the column (or add ``output``) by its z-score; 0 when the deviation is 0 or undefined."""
        out = output or self.column
        if self.stddev is None or self.stddev == 0 or self.mean is None:
            z = F.when(F.col(self.column).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(self.column) - F.lit(self.mean)) / F.lit(self.stddev)
        return df.withColumn(out, z)

    def as_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows, self.mean, self.stddev)], "rows bigint, mean double, stddev double"
        )


def fit_standardizer(df: DataFrame, column: str) -> Standardizer:
    """Mean and sample standard deviation of ``column`` (one aggregate pass)."""
    r = df.agg(
        F.count(F.col(column)).alias("rows"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("stddev"),
    ).first()
    return Standardizer(column, int(r["rows"]), r["mean"], r["stddev"])


def standardizer_stats(df: DataFrame, column: str) -> DataFrame:
    """The standardiser's fitted values as a one-row frame ``(rows, mean, stddev)``."""
    return df.agg(
        F.count(F.col(column)).alias("rows"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("stddev"),
    )


def label_stats(df: DataFrame, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean and population variance of ``label``, per group ``by``.

    These are the statistics a regression-tree node keeps.  Partial aggregates are
    combined per task before the shuffle, so a group holding most rows costs no
    more than any other.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(label).alias("mean"),
        F.var_pop(label).alias("variance"),
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, dict[str, Standardizer]]:
    """Fit and apply a z-score to each of ``columns`` (one aggregate pass for all).

    Sample deviation; a constant column becomes 0.  Returns the transformed frame
    and the fitted standardisers, so the same scaling can be applied to other rows.
    """
    aggs = []
    for c in columns:
        aggs += [F.count(F.col(c)).alias(f"{c}__n"), F.avg(c).alias(f"{c}__m"), F.stddev_samp(c).alias(f"{c}__s")]
    r = df.agg(*aggs).first()
    fitted = {c: Standardizer(c, int(r[f"{c}__n"]), r[f"{c}__m"], r[f"{c}__s"]) for c in columns}
    out = df
    for s in fitted.values():
        out = s.transform(out)
    return out, fitted

