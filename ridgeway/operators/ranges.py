"""Cut columns into value ranges that hold about equally many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def cut_into_ranges(
    df: DataFrame, columns: Sequence[str], names: Sequence[str], ranges: int, also: Sequence[Column] = ()
) -> tuple[DataFrame, Row]:
    """Add, as ``names``, the number of the value range that each of ``columns`` falls into.

    Ranges follow sketched quantiles in ascending order, and a value frequent enough to be
    one starts a range of its own.  Missing and NaN values share the last range.  Also returns
    the values of the aggregates ``also``, which are computed in the same pass.
    """
    # One array as text: building it from literals costs a call to the JVM for each.
    cuts = F.expr(f"array({', '.join(f'{i / ranges}D' for i in range(1, ranges))})")
    sketch = df.agg(*[F.percentile_approx(c, cuts, 2 * ranges).alias(f"edges{i}") for i, c in enumerate(columns)], *also).first()
    finite = [{e for e in sketch[i] or [] if abs(e) < float("inf")} for i in range(len(columns))]
    splits = [[float("-inf"), *sorted(edges or {0.0}), float("inf")] for edges in finite]
    cutter = Bucketizer(splitsArray=splits, inputCols=list(columns), outputCols=list(names), handleInvalid="keep")
    return cutter.transform(df).withColumns({n: F.col(n).cast("int") for n in names}), sketch
