"""Regression trees: exact variance-reduction trees and Spark's binned trees.

Both kinds end up as a :class:`RegressionTree`: a node table numbered like a heap
(root 1, children ``2i`` and ``2i + 1``, rows with ``x <= threshold`` go left) and a
prediction expression built from it, so scoring never leaves the JVM.

The exact tree considers every threshold between adjacent distinct values of every
feature.  It grows one level at a time: all open nodes of a level are searched together
(see :mod:`ridgeway.operators.splits`), and only one winning split per node reaches the
driver.  The number of passes therefore follows the tree's depth, not its nodes or rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.operators.splits import RANGES, RangedRows, best_level_splits

NODE_TABLE_SCHEMA = (
    "node_id bigint, depth int, is_leaf boolean, feature string, threshold double, "
    "rows bigint, prediction double"
)


@dataclass(frozen=True)
class TreeNode:
    node_id: int
    depth: int
    is_leaf: bool
    feature: str | None
    position: int | None
    threshold: float | None
    rows: int
    prediction: float
    sse: float


@dataclass(frozen=True)
class RegressionTree:
    """A fitted regression tree over named numeric features."""

    features: tuple[str, ...]
    nodes: tuple[TreeNode, ...]
    params: Mapping[str, object] = field(default_factory=dict)

    def node(self, node_id: int) -> TreeNode:
        return self._by_id()[node_id]

    def _by_id(self) -> dict[int, TreeNode]:
        return {n.node_id: n for n in self.nodes}

    def expression(self, columns: Mapping[str, Column] | None = None) -> Column:
        """The tree as a nested ``CASE WHEN``; null when any of the model's features is null."""
        cols = {f: (columns[f] if columns and f in columns else F.col(f)) for f in self.features}
        by_id = self._by_id()

        def build(i: int) -> Column:
            n = by_id[i]
            if n.is_leaf:
                return F.lit(float(n.prediction))
            return F.when(cols[n.feature] <= F.lit(float(n.threshold)), build(2 * i)).otherwise(
                build(2 * i + 1)
            )

        expr = build(1)
        any_null = None
        for f in self.features:
            test = cols[f].isNull()
            any_null = test if any_null is None else any_null | test
        return F.when(any_null, F.lit(None).cast("double")).otherwise(expr)

    def predict(self, df: DataFrame, output: str = "prediction", columns: Mapping[str, Column] | None = None) -> DataFrame:
        return df.withColumn(output, self.expression(columns))

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """``node_id, depth, is_leaf, feature, threshold, rows, prediction``, ordered by node id."""
        rows = [
            (n.node_id, n.depth, n.is_leaf, n.feature, n.threshold, n.rows, float(n.prediction))
            for n in sorted(self.nodes, key=lambda n: n.node_id)
        ]
        return spark.createDataFrame(rows, NODE_TABLE_SCHEMA)

    def importances(self) -> list[float]:
        """Impurity importance per feature, normalised to sum to 1 (all 0 if no gain)."""
        by_id = self._by_id()
        gains = [0.0] * len(self.features)
        for n in self.nodes:
            if n.is_leaf:
                continue
            gain = n.sse - by_id[2 * n.node_id].sse - by_id[2 * n.node_id + 1].sse
            gains[self.features.index(n.feature)] += max(gain, 0.0)
        total = sum(gains)
        return [g / total if total > 0 else 0.0 for g in gains]

    def importances_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f, i + 1, float(v)) for i, (f, v) in enumerate(zip(self.features, self.importances()))]
        return spark.createDataFrame(rows, "feature string, position int, importance double")

    def summary(self) -> dict[str, int]:
        return {
            "depth": max(n.depth for n in self.nodes),
            "nodes": len(self.nodes),
            "leaves": sum(1 for n in self.nodes if n.is_leaf),
            "features": len(self.features),
        }


def score_by_id(
    df: DataFrame,
    tree: RegressionTree,
    id_col: str = "id",
    output: str = "trip_duration",
    columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One ``(id, prediction)`` row per input row; no row is filtered, and a row
    with a missing feature gets a null prediction."""
    return tree.predict(df, output, columns).select(id_col, output)


def preview_predictions(
    df: DataFrame,
    tree: RegressionTree,
    label: str,
    n: int = 10,
    order_by: Sequence[str] | None = None,
    id_col: str = "id",
) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (default the id) with their features as
    an array, the actual label and the tree's prediction, for inspection.  Only the
    top ``n`` rows of each task are kept before the final merge."""
    keys = list(order_by) if order_by else [id_col]
    feats = F.array(*[F.col(f).cast("double") for f in tree.features]).alias("features")
    return (
        tree.predict(df)
        .select(id_col, feats, F.col(label).cast("double").alias("actual"), "prediction", *[k for k in keys if k != id_col])
        .orderBy(*keys)
        .limit(n)
        .select(id_col, "features", "actual", "prediction")
    )


# ---------------------------------------------------------------------------
# Exact trees
# ---------------------------------------------------------------------------


def _route(splits: Mapping[int, tuple[str, float]], node_id: int = 1) -> Column:
    """Node reached by a row when following ``splits`` from ``node_id``."""
    if node_id not in splits:
        return F.lit(node_id).cast("long")
    feature, threshold = splits[node_id]
    return F.when(F.col(feature) <= F.lit(threshold), _route(splits, 2 * node_id)).otherwise(
        _route(splits, 2 * node_id + 1)
    )


def fit_exact_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int = 5,
    min_instances: int = 1,
    ranges: int = RANGES,
) -> RegressionTree:
    """Grow an exact variance-reduction regression tree.

    A node becomes a leaf at ``max_depth``, when its labels are all equal, or when
    no split leaves ``min_instances`` rows on each side; otherwise it takes the
    best split even when the gain is zero.  Leaves predict their rows' mean label.
    Feature values must not be null.

    The training rows are persisted once.  Each level routes them with an expression built
    from the splits chosen so far, measures its nodes and finds their best splits; only one
    row per node reaches the driver.  Nodes at
    the maximum depth take their sizes and sums from their parent's split.  The
    rows' lineage is a scan and filters, so recomputing a lost partition is cheap.
    ``ranges``, the value ranges that a search first weighs, changes only the cost.
    """
    min_instances = max(1, int(min_instances))
    features = list(features)
    base = RangedRows(df, features, label, ranges)
    nodes: list[TreeNode] = []
    splits: dict[int, tuple[str, float]] = {}
    try:
        if not base.n:
            raise ValueError("cannot grow a tree on no rows")
        centres = {1: float(base.mean)}
        known: dict[int, tuple[int, float, float]] = {}
        frontier = [1]
        depth = 0
        while frontier:
            if depth >= max_depth:
                for i in frontier:
                    rows, mean, sse = known[i]
                    nodes.append(TreeNode(i, depth, True, None, None, None, rows, mean, sse))
                break
            found = best_level_splits(base, _route(splits), {i: centres[i] for i in frontier}, min_instances)
            node_stats = {int(r["node"]): r for r in found}
            next_frontier = []
            for i in sorted(node_stats):
                st = node_stats[i]
                w = st if not st["pure"] and st["position"] is not None else None
                nodes.append(
                    TreeNode(
                        node_id=i,
                        depth=depth,
                        is_leaf=w is None,
                        feature=None if w is None else w["feature"],
                        position=None if w is None else int(w["position"]),
                        threshold=None if w is None else float(w["threshold"]),
                        rows=int(st["rows"]),
                        prediction=float(st["mean"]),
                        sse=max(float(st["sse"]), 0.0),
                    )
                )
                if w is None:
                    continue
                splits[i] = (w["feature"], float(w["threshold"]))
                for child, side in ((2 * i, "left"), (2 * i + 1, "right")):
                    centres[child] = float(w[f"{side}_mean"])
                    known[child] = (int(w[f"{side}_rows"]), float(w[f"{side}_mean"]), max(float(w[f"{side}_sse"]), 0.0))
                    next_frontier.append(child)
            frontier = sorted(next_frontier)
            depth += 1
    finally:
        base.unpersist()
    params = {"max_depth": max_depth, "min_instances": min_instances, "kind": "exact"}
    return RegressionTree(tuple(features), tuple(nodes), params)


# ---------------------------------------------------------------------------
# Binned trees (Spark ML)
# ---------------------------------------------------------------------------


def _from_spark_node(jnode, node_id: int, depth: int, features: Sequence[str], out: list[TreeNode]) -> None:
    rows = int(jnode.impurityStats().count())
    pred = float(jnode.prediction())
    sse = float(jnode.impurity()) * rows
    if jnode.getClass().getSimpleName() == "InternalNode":
        split = jnode.split()
        idx = int(split.featureIndex())
        out.append(TreeNode(node_id, depth, False, features[idx], idx + 1, float(split.threshold()), rows, pred, sse))
        _from_spark_node(jnode.leftChild(), 2 * node_id, depth + 1, features, out)
        _from_spark_node(jnode.rightChild(), 2 * node_id + 1, depth + 1, features, out)
    else:
        out.append(TreeNode(node_id, depth, True, None, None, None, rows, pred, sse))


def fit_binned_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int = 5,
    min_instances: int = 5,
    max_bins: int = 32,
    seed: int = 42,
) -> RegressionTree:
    """Spark ML's regression tree: at most ``max_bins`` candidate thresholds per
    feature, no split without positive gain.  The fitted tree (at most a few dozen
    nodes) is read into a node table."""
    features = list(features)
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        df.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_label"))
    ).select("_features", "_label")
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = DecisionTreeRegressor(
            featuresCol="_features",
            labelCol="_label",
            maxDepth=max_depth,
            minInstancesPerNode=min_instances,
            maxBins=max_bins,
            seed=seed,
        ).fit(assembled)
    finally:
        assembled.unpersist()
    out: list[TreeNode] = []
    _from_spark_node(model._java_obj.rootNode(), 1, 0, features, out)
    params = {"max_depth": max_depth, "min_instances": min_instances, "max_bins": max_bins, "kind": "binned"}
    return RegressionTree(tuple(features), tuple(out), params)
