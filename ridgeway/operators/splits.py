"""Best exact splits of regression-tree nodes.

Two ways are offered.  :func:`split_candidates` lists every legal split, which takes a sort
of each feature.  :func:`best_level_splits` only looks for the best ones, by branch and bound:

1. every feature is cut into value ranges, and each node's rows are summed up per range,
   which gives a small table however many rows there are;
2. from that table the splits between ranges are scored exactly, and for each range a bound
   is computed on what any split inside it could reach;
3. only the rows of ranges whose bound reaches the best score so far are looked at value by value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeway.operators.ranges import cut_into_ranges
from ridgeway.operators.running import bucket_count, cumulative_by_value
from ridgeway.session import BROADCAST_ROW_LIMIT, join_small

# Candidate scores closer than this relative amount count as equal; the lowest
# feature position, then the lowest threshold, wins among equals.
TIE_TOLERANCE = 1e-9
# Value ranges that each feature is cut into.
RANGES = 1024
# Nodes whose ranges are weighed in one pass.
NODES_AT_ONCE = 64


def _by_node(node: Column, values: Mapping[int, float], default: float = 0.0) -> Column:
    """A per-node constant as a ``CASE`` over the node id (few nodes per level)."""
    expr = F.lit(float(default))
    for i, v in values.items():
        expr = F.when(node == F.lit(i), F.lit(float(v))).otherwise(expr)
    return expr


def _node_value_totals(
    rows: DataFrame,
    columns: Sequence[Column],
    label: str,
    node: str | None,
    centers: Mapping[int, float] | None,
    buckets: int | None,
) -> DataFrame:
    """Running label sums over the sorted distinct values of each column, per node."""
    node_col = F.col(node) if node else F.lit(1).cast("long")
    centre = _by_node(node_col, centers or {}, 0.0)
    y = F.col(label).cast("double") - centre
    pairs = F.array(
        *[F.struct(F.lit(1 + i).alias("position"), c.alias("value")) for i, c in enumerate(columns)]
    )
    exploded = rows.select(node_col.alias("node"), y.alias("_y"), F.inline(pairs))
    if buckets is None:
        buckets = bucket_count(rows.count())
    return cumulative_by_value(
        exploded,
        "value",
        {"cnt": F.lit(1).cast("long"), "s": F.col("_y"), "s2": F.col("_y") * F.col("_y")},
        by=["node", "position"],
        buckets=buckets,
        groups_bound=max(1, len(centers or {})) * len(columns),
    )


def _candidate_columns(features: Sequence[str], centers: Mapping[int, float] | None) -> dict[str, Column]:
    """Split statistics of a running-totals row, taken as the boundary after its value."""
    nl = F.col("cum_cnt")
    nr = F.col("tot_cnt") - F.col("cum_cnt")
    sl = F.col("cum_s")
    sr = F.col("tot_s") - F.col("cum_s")
    # Divisions are null-safe: the optimizer may evaluate them before the side-size filter.
    ss_left = F.col("cum_s2") - F.try_divide(sl * sl, nl)
    ss_right = (F.col("tot_s2") - F.col("cum_s2")) - F.try_divide(sr * sr, nr)
    mid = (F.col("value") + F.col("next_value")) / 2.0
    centre = _by_node(F.col("node"), centers or {}, 0.0)
    return {
        "node": F.col("node").cast("long"),
        "feature": F.element_at(F.array(*[F.lit(f) for f in features]), F.col("position")),
        "position": F.col("position").cast("int"),
        "threshold": F.when(mid >= F.col("next_value"), F.col("value")).otherwise(mid),
        "left_rows": nl.cast("long"),
        "right_rows": nr.cast("long"),
        "score": F.try_divide(ss_left + ss_right, F.col("tot_cnt")),
        "left_mean": centre + F.try_divide(sl, nl),
        "right_mean": centre + F.try_divide(sr, nr),
        "left_sse": ss_left,
        "right_sse": ss_right,
    }


def _legal(min_instances: int) -> Column:
    nr = F.col("tot_cnt") - F.col("cum_cnt")
    return F.col("next_value").isNotNull() & (F.col("cum_cnt") >= min_instances) & (nr >= min_instances)


WINNER_FIELDS = [
    "position",
    "threshold",
    "feature",
    "left_rows",
    "right_rows",
    "score",
    "left_mean",
    "right_mean",
    "left_sse",
    "right_sse",
]


def split_candidates(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    min_instances: int = 1,
    node: str | None = None,
    centers: Mapping[int, float] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Every legal split of every node, with side sizes and weighted variance.

    For each node and feature, with ``v_1 < .. < v_m`` the distinct values, the
    threshold between ``v_i`` and ``v_(i+1)`` is their midpoint (``v_i`` when the
    midpoint rounds up to ``v_(i+1)``); rows with ``value <= threshold`` go left.
    Splits leaving fewer than ``min_instances`` rows on a side are dropped.
    ``score = (SS_left + SS_right) / n``, SS a side's sum of squared deviations
    from its own mean.

    Label sums are taken about a per-node centre (the node mean when given), which
    keeps the sums of squares free of cancellation at any row count.  ``buckets``
    sets how many value ranges share each (node, feature) running total; by
    default it follows the row count.

    Returns ``node, feature, position (1-based), threshold, left_rows, right_rows,
    score, left_mean, right_mean, left_sse, right_sse``; ``node`` is 1 when no node
    column is given.
    """
    totals = _node_value_totals(
        rows, [F.col(f).cast("double") for f in features], label, node, centers, buckets
    )
    cols = _candidate_columns(features, centers)
    return totals.filter(_legal(min_instances)).select(*[c.alias(n) for n, c in cols.items()])


def _node_minimum(rows: DataFrame, score: Column, nodes_bound: int | None) -> DataFrame:
    """Add ``_best``, the least ``score`` of the row's node.

    A grouped minimum (one row per node) joined back, rather than a window: a
    level with a single node would otherwise become one unpartitioned window over
    every candidate.  The per-node table is broadcast when its bound is known to
    be small, else after counting it.
    """
    best = rows.groupBy("node").agg(F.min(score).alias("_best"))
    if nodes_bound is not None and nodes_bound <= BROADCAST_ROW_LIMIT:
        return rows.join(F.broadcast(best), "node")
    return join_small(rows, best, "node")


def best_splits(
    candidates: DataFrame, tolerance: float = TIE_TOLERANCE, nodes_bound: int | None = None
) -> DataFrame:
    """Per node, the candidate of least score; near-equal scores go to the lowest
    feature position, then the lowest threshold.  ``nodes_bound`` bounds the
    number of nodes when known."""
    tied = _node_minimum(candidates, F.col("score"), nodes_bound).filter(
        F.col("score") <= F.col("_best") + F.lit(tolerance) * F.abs(F.col("_best"))
    )
    win = tied.groupBy("node").agg(F.min(F.struct(*WINNER_FIELDS)).alias("w"))
    return win.select("node", *[F.col(f"w.{c}").alias(c) for c in WINNER_FIELDS])


class RangedRows:
    """Training rows whose features are cut into value ranges, kept for repeated searches.

    The ranges follow sketched quantiles, and a value frequent enough to be one starts a range
    of its own.  ``n`` and ``mean`` are the number of rows and their mean label.
    """

    def __init__(self, df: DataFrame, features: Sequence[str], label: str, ranges: int = RANGES) -> None:
        self.features = list(features)
        df = df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_label"))
        totals = [F.count(F.lit(1)).alias("n"), F.avg("_label").alias("mean")]
        names = [f"_range{i}" for i in range(len(self.features))]
        rows, sketch = cut_into_ranges(df, self.features, names, ranges, totals)
        self.n, self.mean = sketch["n"], sketch["mean"]
        self.rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    def unpersist(self) -> None:
        self.rows.unpersist()

    def cells(self, node: Column, centers: Mapping[int, float]) -> DataFrame:
        """One row for each feature of each row of the nodes in ``centers``."""
        values = [
            F.struct(F.lit(i + 1).alias("position"), F.col(f).alias("value"), F.col(f"_range{i}").alias("range"))
            for i, f in enumerate(self.features)
        ]
        placed = self.rows.withColumn("node", node).where(F.col("node").isin(list(centers)))
        y = (F.col("_label") - _by_node(F.col("node"), centers)).alias("y")
        return placed.select("node", y, F.inline(F.array(*values)))


def _range_totals(cells: DataFrame) -> pd.DataFrame:
    """Each range's sums and extremes, with the running totals up to its end."""
    y = F.col("y")
    totals = (
        cells.groupBy("node", "position", "range")
        .agg(
            F.count(F.lit(1)).alias("cnt"), F.sum("y").alias("s"), F.sum(y * y).alias("s2"),
            F.min("value").alias("first_value"), F.max("value").alias("value"),
            F.min("y").alias("least"), F.max("y").alias("most"),
        )
        .toPandas()
        .sort_values(["node", "position", "range"], ignore_index=True)
    )
    groups = totals.groupby(["node", "position"], sort=False)
    for c in ("cnt", "s", "s2"):
        totals[f"cum_{c}"] = groups[c].cumsum()
        totals[f"tot_{c}"] = groups[c].transform("sum")
    totals["next_value"] = groups["first_value"].shift(-1)
    return totals


def _least_inside(t: pd.DataFrame) -> np.ndarray:
    """A lower bound on the score of any split inside each range.

    With ``k`` of the range's rows and their label sum ``t`` on the left, the score falls as
    ``(S + t)^2 / (N + k)`` plus the same term of the right side grows, which is a convex
    function of ``k`` and ``t``.  Its maximum over a polygon that holds all possible pairs lies at
    a corner.  Two polygons are used: one from the range's least and greatest label, one from
    the spread of its labels.
    """
    n, s, low, high = (t[c].to_numpy(float) for c in ("cnt", "s", "least", "most"))
    left_n, left_s = t["cum_cnt"].to_numpy(float) - n, t["cum_s"].to_numpy() - s
    all_n, all_s = t["tot_cnt"].to_numpy(float), t["tot_s"].to_numpy()

    def reached(k: np.ndarray | float, total: np.ndarray | float, empty_side: float) -> np.ndarray:
        sides = ((left_n + k, left_s + total), (all_n - left_n - k, all_s - left_s - total))
        return sum(np.where(count > 0, value**2 / np.where(count > 0, count, 1), empty_side) for count, value in sides)

    width = np.where(high > low, high - low, 1)
    most_low, most_high = (n * high - s) / width, (s - n * low) / width
    corners = [(0, 0), (n, s), (most_low, most_low * low), (most_high, most_high * high)]
    by_extremes = np.max([reached(k, total, 0) for k, total in corners], axis=0)
    spread = np.sqrt(np.maximum(0, n * t["s2"].to_numpy() - s**2)) / 2
    by_spread = np.max([reached(k, total + side * spread, np.inf) for k, total in ((0, 0), (n, s)) for side in (-1, 1)], axis=0)
    return (t["tot_s2"].to_numpy() - np.minimum(by_extremes, by_spread)) / all_n


def _splits_between(t: pd.DataFrame, features: Sequence[str], centers: Mapping[int, float], min_instances: int) -> pd.DataFrame:
    """The legal splits at the ends of ranges, with the fields of a candidate."""
    t = t[t["next_value"].notna() & (t["cum_cnt"] >= min_instances) & (t["tot_cnt"] - t["cum_cnt"] >= min_instances)]
    middle, centre = (t["value"] + t["next_value"]) / 2, t["node"].map(centers)
    right = {c: t[f"tot_{c}"] - t[f"cum_{c}"] for c in ("cnt", "s", "s2")}
    left_sse, right_sse = t["cum_s2"] - t["cum_s"] ** 2 / t["cum_cnt"], right["s2"] - right["s"] ** 2 / right["cnt"]
    return pd.DataFrame({
        "node": t["node"], "position": t["position"], "threshold": middle.where(middle < t["next_value"], t["value"]),
        "feature": t["position"].map(dict(enumerate(features, 1))), "left_rows": t["cum_cnt"], "right_rows": right["cnt"],
        "score": (left_sse + right_sse) / t["tot_cnt"], "left_mean": centre + t["cum_s"] / t["cum_cnt"],
        "right_mean": centre + right["s"] / right["cnt"], "left_sse": left_sse, "right_sse": right_sse,
    })


def _splits_inside(ranges: pd.DataFrame, cells: DataFrame, features: Sequence[str], centers: Mapping[int, float], min_instances: int) -> DataFrame:
    """The legal splits between neighbouring values of the same range."""
    keys = ["node", "position", "range"]
    before = pd.DataFrame({f"before_{c}": ranges[f"cum_{c}"] - ranges[c] for c in ("cnt", "s", "s2")})
    small = cells.sparkSession.createDataFrame(pd.concat([ranges[[*keys, "tot_cnt", "tot_s", "tot_s2"]], before], axis=1))
    y, carried = F.col("y"), small.columns[len(keys) :]
    values = cells.join(F.broadcast(small), keys).groupBy(*keys, "value", *carried).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("y").alias("s"), F.sum(y * y).alias("s2")
    )
    order = Window.partitionBy(*keys).orderBy("value")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = values.select(
        "node", "position", "value", "tot_cnt", "tot_s", "tot_s2", F.lead("value").over(order).alias("next_value"),
        *[(F.col(f"before_{c}") + F.sum(c).over(upto)).alias(f"cum_{c}") for c in ("cnt", "s", "s2")],
    )
    columns = _candidate_columns(features, centers)
    return running.where(_legal(min_instances)).select(*[columns[c].alias(c) for c in ("node", *WINNER_FIELDS)])


def best_level_splits(
    ranged: RangedRows,
    node: Column,
    centers: Mapping[int, float],
    min_instances: int = 1,
    tolerance: float = TIE_TOLERANCE,
) -> list[dict]:
    """Size, mean and best legal split of each node in ``centers`` (its rough mean label).

    ``node`` gives a row's node.  Returns for each node with rows ``node, pure, rows, mean, sse`` and
    the fields of the winning split, None where no split is legal; equal scores are resolved as in
    :func:`best_splits`.  At most ``NODES_AT_ONCE`` nodes are searched in one pass, which bounds the
    table of ranges that the driver weighs.
    """
    if len(centers) > NODES_AT_ONCE:
        names = sorted(centers)
        parts = [names[i : i + NODES_AT_ONCE] for i in range(0, len(names), NODES_AT_ONCE)]
        return [r for part in parts for r in best_level_splits(ranged, node, {i: centers[i] for i in part}, min_instances, tolerance)]
    cells = ranged.cells(node, centers)
    totals = _range_totals(cells)
    found = _splits_between(totals, ranged.features, centers, min_instances)
    best = totals["node"].map(found.groupby("node")["score"].min())
    slack = 2 * tolerance * best.abs() + 1e-12 * totals["tot_s2"] / totals["tot_cnt"]
    could_win = best.isna() | (_least_inside(totals) <= best + slack)
    open_ranges = totals[could_win & (totals["first_value"] < totals["value"])]
    if len(open_ranges):
        inside = _splits_inside(open_ranges, cells, ranged.features, centers, min_instances).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            winners = best_splits(inside, tolerance, len(centers)).toPandas()
        finally:
            inside.unpersist()
        found = pd.concat([found, winners[found.columns]]) if len(found) else winners
    out = []
    for name, t in totals[totals["position"] == 1].groupby("node"):
        rows, s, s2 = int(t["tot_cnt"].iloc[0]), float(t["tot_s"].iloc[0]), float(t["tot_s2"].iloc[0])
        own = found[found["node"] == name]
        own = own[own["score"] <= own["score"].min() + tolerance * abs(own["score"].min())].sort_values(["position", "threshold"])
        winner = own.iloc[0] if len(own) else None
        out.append({
            "node": int(name), "pure": t["least"].min() == t["most"].max(), "rows": rows, "mean": centers[name] + s / rows,
            "sse": s2 - s**2 / rows, **{c: None if winner is None else winner[c] for c in WINNER_FIELDS},
        })
    return out
