"""Row filters: completeness, positivity and interquartile outlier fences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ridgeway.operators.quantiles import exact_quantile_values


def present(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """True when none of ``columns`` (default: all) is null or, for floating columns, NaN."""
    names = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for c in names:
        ok = F.col(c).isNotNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column of ``columns`` (default: all); NaN counts as missing."""
    return df.filter(present(df, columns))


def keep_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose ``columns`` are all strictly above 0; null and NaN fail."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce((F.col(c) > 0) & ~F.isnan(F.col(c).cast("double")), F.lit(False))
    return df.filter(cond)


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    """Rows of one class; rows labelled otherwise (or null) fall out."""
    return df.filter(F.col(label) == F.lit(value))


@dataclass(frozen=True)
class Fence:
    """One interquartile fence: ``lower <= value <= upper``."""

    column: str
    rows_in: int
    q1: float
    q3: float
    lower: float
    upper: float

    def keep(self) -> Column:
        return F.col(self.column).between(F.lit(self.lower), F.lit(self.upper))


def _fence(column: str, rows_in: int, q1: float, q3: float, k: float) -> Fence:
    iqr = q3 - q1
    return Fence(column, rows_in, q1, q3, q1 - k * iqr, q3 + k * iqr)


def exact_fence(df: DataFrame, column: str, k: float = 1.5) -> Fence:
    """Fence from exact, linearly interpolated quartiles of ``column`` over ``df``."""
    (q1, q3), n = exact_quantile_values(df, column, [0.25, 0.75])
    return _fence(column, n, q1, q3, k)


def approx_fence(df: DataFrame, column: str, k: float = 1.5, relative_error: float = 0.05) -> Fence:
    """Fence from sketched quartiles (rank error up to ``relative_error * n``).

    One aggregate gives both quartiles (a mergeable quantile summary with accuracy
    ``1 / relative_error``) and the count of values.
    """
    r = df.agg(
        F.percentile_approx(column, [0.25, 0.75], max(1, round(1 / relative_error))).alias("q"),
        F.count(F.col(column)).alias("n"),
    ).first()
    q1, q3 = (float(v) for v in r["q"]) if r["q"] is not None else (float("nan"), float("nan"))
    return _fence(column, int(r["n"]), q1, q3, k)


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str],
    method: str = "exact",
    k: float = 1.5,
    relative_error: float = 0.05,
) -> tuple[DataFrame, list[Fence]]:
    """Apply interquartile fences column by column, each on the survivors of the last.

    Order matters: the quartiles of the second column are taken after the first
    fence.  Returns the kept rows and the fences used.  The bounds become literals
    in the filter, so they reach the scan as ordinary predicates.
    """
    if method not in ("exact", "approx"):
        raise ValueError("method must be 'exact' or 'approx'")
    fences = []
    current = df
    for c in columns:
        f = exact_fence(current, c, k) if method == "exact" else approx_fence(current, c, k, relative_error)
        fences.append(f)
        current = current.filter(f.keep())
    return current, fences
