"""Largest gaps between the distributions of two tables."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeway.operators.ranges import cut_into_ranges

RANGES = 1024
SCHEMA = "column string, position int, left_rows bigint, right_rows bigint, max_gap double"


def distribution_gaps(left: DataFrame, right: DataFrame, columns: Sequence[str], ranges: int = RANGES) -> DataFrame:
    """The two-sample Kolmogorov-Smirnov distance of each column, without binning.

    This is the greatest difference, over all values ``x``, between the shares of both tables'
    values that are at most ``x``.  Both tables are first counted per value range.  Shares at the
    ends of ranges are exact, and shares inside a range lie between those at its ends.  Only
    ranges in which the gap could be greater than the greatest found so are then counted value by
    value, so that few rows are shuffled.  ``ranges`` changes only the cost.

    Nulls are left out, NaN counts as the greatest value.  Returns ``column, position`` (from 1),
    ``left_rows`` and ``right_rows`` with a value, and ``max_gap``, null if either is 0.
    """
    columns = list(columns)
    sides = [df.select(*[F.col(c).cast("double").alias(c) for c in columns], F.lit(side).alias("_left")) for df, side in ((left, 1), (right, 0))]
    names = [f"_range{i}" for i in range(len(columns))]
    rows = cut_into_ranges(sides[0].unionByName(sides[1]), columns, names, ranges)[0].persist(StorageLevel.MEMORY_AND_DISK)
    try:
        values = [F.struct(F.lit(i).alias("position"), F.col(c).alias("value"), F.col(names[i]).alias("range")) for i, c in enumerate(columns)]
        cells = rows.select("_left", F.inline(F.array(*values))).where("value IS NOT NULL")
        counts = [F.sum("_left").alias("left"), F.sum(1 - F.col("_left")).alias("right")]
        t = cells.groupBy("position", "range").agg(*counts, (F.min("value") < F.max("value")).alias("several")).toPandas()
        t = t.sort_values(["position", "range"], ignore_index=True)
        total = t.groupby("position")[["left", "right"]].transform("sum")
        upto = t.groupby("position")[["left", "right"]].cumsum()
        before = upto - t[["left", "right"]]
        with np.errstate(invalid="ignore"):
            gap = (upto["left"] / total["left"] - upto["right"] / total["right"]).abs()
            widest = np.maximum(
                upto["left"] / total["left"] - before["right"] / total["right"],
                upto["right"] / total["right"] - before["left"] / total["left"],
            )
        best = gap.groupby(t["position"]).max()
        open_ranges = pd.DataFrame({
            "position": t["position"], "range": t["range"], "left_before": before["left"], "right_before": before["right"],
            "left_all": total["left"], "right_all": total["right"],
        })[t["several"] & (widest > t["position"].map(best))]
        if len(open_ranges):
            keys = ["position", "range"]
            small = rows.sparkSession.createDataFrame(open_ranges)
            carried = small.columns[2:]
            order = Window.partitionBy(*keys).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
            shares = [
                (F.col(f"{side}_before") + F.sum(side).over(order)).cast("double") / F.col(f"{side}_all") for side in ("left", "right")
            ]
            inside = cells.join(F.broadcast(small), keys).groupBy(*keys, "value", *carried).agg(*counts)
            found = inside.select("position", F.abs(shares[0] - shares[1]).alias("gap")).groupBy("position").agg(F.max("gap").alias("gap")).toPandas()
            best = best.combine(found.set_index("position")["gap"], np.fmax)
    finally:
        rows.unpersist()
    sizes = t.groupby("position")[["left", "right"]].sum()
    out = []
    for i, c in enumerate(columns):
        n_left, n_right = (int(n) for n in sizes.loc[i]) if i in sizes.index else (0, 0)
        out.append((c, i + 1, n_left, n_right, float(best[i]) if n_left and n_right else None))
    return rows.sparkSession.createDataFrame(out, SCHEMA)
