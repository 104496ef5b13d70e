"""Laws of the end-to-end jobs on the small table set and on the odd-rows copy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeway.operators.features import TREE_FEATURES
from ridgeway.plans import card, trip, workflows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    from conftest import data_root

    return f"{data_root()}/{request.param}"


def test_fraud_classifiers_report_consistent_metrics(spark, folder):
    ml = workflows.fraud_logistic_ml(spark, folder).first()
    assert ml["weighted_recall"] == pytest.approx(ml["accuracy"])
    # The area is null exactly when the few test rows lack a class.
    _, split = workflows.balanced_cards(card.addressed_cards(spark, folder), *workflows.ML_SPLIT)
    if split.where("split = 'test'").select("Class").distinct().count() < 2:
        assert ml["score_auc"] is None
    else:
        assert 0.0 <= ml["score_auc"] <= 1.0
    lb = workflows.fraud_logistic_lbfgs(spark, folder).first()
    assert lb["weighted_recall"] == pytest.approx(lb["accuracy"])
    rows = workflows.fraud_variant_comparison(spark, folder).collect()
    assert {r["variant"] for r in rows} == {"ml", "lbfgs", "gradient_descent"}
    assert len({r["test_rows"] for r in rows}) == 1
    for r in rows:
        assert r["weighted_recall"] == pytest.approx(r["accuracy"])


def test_trip_reports_partition_rows(spark, folder):
    cleaned = trip.cleaned_trip_rows(spark, folder).count()
    report = {r["split"]: r for r in trip.trip_regression_report(spark, folder).collect()}
    assert report["train"]["rows"] + report["validation"]["rows"] == cleaned
    folds = trip.trip_tree_cross_validation(spark, folder).collect()
    assert sum(r["validation_rows"] for r in folds) == cleaned
    assert trip.trip_random_split(spark, folder).count() == cleaned
    variants = workflows.trip_variant_comparison(spark, folder).collect()
    assert len({r["validation_rows"] for r in variants}) == 1


def test_request_scoring_keeps_every_request(spark, folder):
    requests = spark.read.parquet(f"{folder}/trip_requests.parquet")
    out = trip.trip_request_predictions(spark, folder)
    assert out.count() == requests.count()
    assert sorted(r["id"] for r in out.select("id").collect()) == sorted(r["id"] for r in requests.select("id").collect())
    missing = requests.filter(
        F.col("pickup_datetime").isNull()
        | F.col("pickup_longitude").isNull()
        | F.col("pickup_latitude").isNull()
        | F.col("dropoff_longitude").isNull()
        | F.col("dropoff_latitude").isNull()
    ).count()
    assert out.filter(F.col("trip_duration").isNull()).count() == missing
    cv = workflows.trip_duration_cross_validated(spark, folder)
    assert cv.count() == requests.count()


def test_preview_rows_come_from_held_out_trips(spark, folder):
    rows = trip.split_rows(trip.cleaned_trip_rows(spark, folder)).filter("split = 'validation'")
    held = {r["id"]: r for r in rows.collect()}
    preview = trip.trip_prediction_preview(spark, folder).collect()
    assert len(preview) == min(10, len(held))
    for r in preview:
        assert r["id"] in held
        assert r["actual"] == float(held[r["id"]]["trip_duration"])
        assert r["features"] == pytest.approx([float(held[r["id"]][f]) for f in TREE_FEATURES])


def test_card_samples_are_sub_bags(spark, folder):
    base = card.cards(spark, folder)
    under = card.card_undersample(spark, folder)
    labelled = card.labelled_cards(base)
    assert under.filter("Class = 1").count() == labelled.filter("Class = 1").count()
    assert under.exceptAll(labelled).count() == 0
    sample = card.card_bernoulli_sample(spark, folder)
    assert sample.exceptAll(base).count() == 0


def _numpy_tree(X, y, max_depth, min_instances):
    """Exact variance-reduction tree with NumPy prefix sums, for comparison."""
    nodes = {}

    def grow(idx, node_id, depth):
        ys = y[idx]
        nodes[node_id] = (len(idx), float(ys.mean()))
        if depth >= max_depth or ys.min() == ys.max():
            return
        best = None
        n = len(idx)
        for f in range(X.shape[1]):
            order = np.argsort(X[idx, f], kind="stable")
            xs, yy = X[idx, f][order], ys[order] - ys.mean()
            c1, c2 = np.cumsum(yy), np.cumsum(yy * yy)
            cut = np.nonzero(xs[1:] != xs[:-1])[0]
            nl = cut + 1
            ok = (nl >= min_instances) & (n - nl >= min_instances)
            cut, nl = cut[ok], nl[ok]
            if len(cut) == 0:
                continue
            sl, s2l = c1[cut], c2[cut]
            sr, s2r = c1[-1] - sl, c2[-1] - s2l
            score = ((s2l - sl * sl / nl) + (s2r - sr * sr / (n - nl))) / n
            k = int(np.argmin(score))
            if best is None or score[k] < best[0] * (1 - 1e-9):
                a, b = xs[cut[k]], xs[cut[k] + 1]
                mid = (a + b) / 2
                best = (score[k], f, a if mid >= b else mid)
        if best is None:
            return
        _, f, t = best
        left = X[idx, f] <= t
        nodes[node_id] += (f, t)
        grow(idx[left], 2 * node_id, depth + 1)
        grow(idx[~left], 2 * node_id + 1, depth + 1)

    grow(np.arange(len(y)), 1, 0)
    return nodes


def test_exact_tree_on_cleaned_trips_matches_numpy(spark, small_dir):
    rows = trip.cleaned_trip_rows(spark, small_dir)
    data = rows.select(*TREE_FEATURES, "trip_duration").collect()
    X = np.array([[float(r[f]) for f in TREE_FEATURES] for r in data])
    y = np.array([float(r["trip_duration"]) for r in data])
    expected = _numpy_tree(X, y, 5, 5)
    tree = trip.exact_tree(rows)
    got = {n.node_id: n for n in tree.nodes}
    assert set(got) == set(expected)
    for i, e in expected.items():
        assert got[i].rows == e[0]
        assert got[i].prediction == pytest.approx(e[1])
        if len(e) > 2:
            assert got[i].feature == TREE_FEATURES[e[2]]
            assert got[i].threshold == pytest.approx(e[3])


def test_threshold_report_is_monotone(spark, folder):
    rows = sorted(workflows.fraud_threshold_report(spark, folder).collect(), key=lambda r: r["threshold"])
    assert len(rows) == 9
    counts = [r["predicted_positive"] for r in rows]
    assert counts == sorted(counts, reverse=True)
    recalls = [r["recall"] for r in rows]
    assert recalls == sorted(recalls, reverse=True)


def test_error_by_vendor_covers_validation_rows(spark, folder):
    rows = trip.split_rows(trip.cleaned_trip_rows(spark, folder)).filter("split = 'validation'").count()
    by_vendor = trip.trip_exact_tree_error_by_vendor(spark, folder).collect()
    assert sum(r["rows"] for r in by_vendor) == rows


def test_variant_comparison_computes_features_once_for_all_fences(spark, small_dir, monkeypatch):
    kept = []
    remove = workflows.remove_outliers

    def watched(df, *args):
        kept.append(df)
        assert df.storageLevel.useMemory
        return remove(df, *args)

    monkeypatch.setattr(workflows, "remove_outliers", watched)
    workflows.trip_variant_comparison(spark, small_dir)
    assert len(kept) == 1 and not kept[0].storageLevel.useMemory
