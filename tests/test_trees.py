import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeway.operators.splits import RangedRows, best_level_splits, best_splits, split_candidates
from ridgeway.operators.trees import fit_binned_tree, fit_exact_tree


def brute_force_tree(X, y, max_depth, min_instances):
    """Exact variance-reduction tree grown node by node with NumPy, for comparison."""
    nodes = {}

    def grow(idx, node_id, depth):
        ys = y[idx]
        nodes[node_id] = {"rows": len(idx), "prediction": float(ys.mean()), "depth": depth}
        if depth >= max_depth or ys.min() == ys.max():
            return
        best = None
        for f in range(X.shape[1]):
            xs = X[idx, f]
            values = np.unique(xs)
            for a, b in zip(values[:-1], values[1:]):
                mid = (a + b) / 2
                t = a if mid >= b else mid
                left = xs <= t
                nl, nr = left.sum(), (~left).sum()
                if nl < min_instances or nr < min_instances:
                    continue
                score = (((ys[left] - ys[left].mean()) ** 2).sum() + ((ys[~left] - ys[~left].mean()) ** 2).sum()) / len(ys)
                if best is None or score < best[0] * (1 - 1e-9) - 1e-12:
                    best = (score, f, t)
        if best is None:
            return
        _, f, t = best
        nodes[node_id].update(feature=f, threshold=t)
        left = X[idx, f] <= t
        grow(idx[left], 2 * node_id, depth + 1)
        grow(idx[~left], 2 * node_id + 1, depth + 1)

    grow(np.arange(len(y)), 1, 0)
    return nodes


def _frame(spark, X, y):
    names = [f"f{j}" for j in range(X.shape[1])]
    rows = [tuple(float(v) for v in X[i]) + (float(y[i]),) for i in range(len(y))]
    return spark.createDataFrame(rows, ", ".join(f"{n} double" for n in names) + ", y double"), names


def test_best_split_small_cases(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 7), [10, 10, 10, 20, 20, 50])], "x double, y double")
    expected = {1: (5.5, 14.0, 50.0), 2: (4.5, 12.5, 35.0), 3: (3.5, 10.0, 30.0)}
    for m, (t, lm, rm) in expected.items():
        r = best_splits(split_candidates(df, ["x"], "y", m)).first()
        assert (r["threshold"], r["left_mean"], r["right_mean"]) == pytest.approx((t, lm, rm))
    assert best_splits(split_candidates(df, ["x"], "y", 4)).count() == 0


def test_xor_is_fitted_exactly_even_at_zero_first_gain(spark):
    rows = [(0.0, 0.0, 0.0), (0.0, 1.0, 1.0), (1.0, 0.0, 1.0), (1.0, 1.0, 0.0)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    tree = fit_exact_tree(df, ["a", "b"], "y", max_depth=2, min_instances=1)
    assert len(tree.nodes) == 7
    assert tree.node(1).feature == "a"
    preds = [r["prediction"] for r in tree.predict(df).orderBy("a", "b").collect()]
    assert preds == [0.0, 1.0, 1.0, 0.0]
    binned = fit_binned_tree(df, ["a", "b"], "y", max_depth=2, min_instances=1)
    assert len(binned.nodes) == 1


@pytest.mark.parametrize("ranges", [1024, 7, 2])
def test_exact_tree_matches_brute_force(spark, ranges):
    rng = np.random.default_rng(7)
    n = 300
    X = np.column_stack([
        rng.integers(0, 6, n).astype(float),
        np.round(rng.normal(0, 1, n), 2),
        rng.integers(0, 3, n).astype(float),
    ])
    y = np.round(3 * X[:, 0] + 10 * (X[:, 1] > 0.3) + rng.normal(0, 1, n), 0)
    df, names = _frame(spark, X, y)
    tree = fit_exact_tree(df, names, "y", max_depth=3, min_instances=5, ranges=ranges)
    expected = brute_force_tree(X, y, 3, 5)
    got = {nd.node_id: nd for nd in tree.nodes}
    assert set(got) == set(expected)
    for i, e in expected.items():
        g = got[i]
        assert g.rows == e["rows"] and g.depth == e["depth"]
        assert g.prediction == pytest.approx(e["prediction"])
        if "feature" in e:
            assert g.feature == names[e["feature"]]
            assert g.threshold == pytest.approx(e["threshold"])
        else:
            assert g.is_leaf


def test_tree_laws_and_null_prediction(spark):
    rng = random.Random(2)
    rows = [(float(rng.randint(0, 9)), float(rng.random()), float(rng.randint(0, 100))) for _ in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    tree = fit_exact_tree(df, ["a", "b"], "y", max_depth=4, min_instances=5)
    by_id = {n.node_id: n for n in tree.nodes}
    for n in tree.nodes:
        assert n.depth <= 4
        if not n.is_leaf:
            assert by_id[2 * n.node_id].rows + by_id[2 * n.node_id + 1].rows == n.rows
            assert min(by_id[2 * n.node_id].rows, by_id[2 * n.node_id + 1].rows) >= 5
    s = tree.summary()
    assert s["leaves"] == (s["nodes"] + 1) // 2
    scored = tree.predict(df)
    per_leaf = scored.groupBy("prediction").agg(F.avg("y").alias("m")).collect()
    for r in per_leaf:
        assert r["m"] == pytest.approx(r["prediction"])
    imp = tree.importances()
    assert all(v >= 0 for v in imp) and sum(imp) == pytest.approx(1.0)
    with_null = spark.createDataFrame([(None, 0.5, 1.0)], "a double, b double, y double")
    assert tree.predict(with_null).first()["prediction"] is None


def test_binned_tree_laws(spark):
    rng = random.Random(4)
    rows = [(float(rng.randint(0, 30)), float(rng.random()), float(rng.randint(0, 100))) for _ in range(400)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    tree = fit_binned_tree(df, ["a", "b"], "y", max_depth=5, min_instances=5, max_bins=32)
    by_id = {n.node_id: n for n in tree.nodes}
    for n in tree.nodes:
        assert n.depth <= 5
        if n.is_leaf:
            assert n.rows >= 5
        else:
            assert by_id[2 * n.node_id].rows + by_id[2 * n.node_id + 1].rows == n.rows
    for r in tree.predict(df).groupBy("prediction").agg(F.avg("y").alias("m")).collect():
        assert r["m"] == pytest.approx(r["prediction"])


def test_best_splits_of_long_skewed_columns(spark):
    """The bounded search finds what listing all splits finds, from a small part of the values."""
    rng = np.random.default_rng(9)
    n = 20_000
    X = np.column_stack([np.exp(rng.normal(0, 2, n)), rng.random(n), np.where(rng.random(n) < 0.5, 0.0, rng.random(n))])
    y = np.round(100 * (X[:, 0] > 3) + np.exp(rng.normal(0, 1, n)), 3)
    df, names = _frame(spark, X, y)
    df = df.withColumn("node", F.when(F.col("f1") < 0.1, 2).otherwise(3).cast("long")).persist()
    expected = {r["node"]: r for r in best_splits(split_candidates(df, names, "y", 20, node="node")).collect()}
    ranged = RangedRows(df, names, "y", ranges=64)
    node = F.when(F.col("f1") < 0.1, 2).otherwise(3).cast("long")
    found = {r["node"]: r for r in best_level_splits(ranged, node, {2: 30.0, 3: 30.0}, 20)}
    assert set(found) == {2, 3}
    for i, e in expected.items():
        assert (found[i]["feature"], found[i]["threshold"], found[i]["left_rows"]) == (e["feature"], e["threshold"], e["left_rows"])
        assert found[i]["score"] == pytest.approx(e["score"])
    ranged.unpersist()
    df.unpersist()
