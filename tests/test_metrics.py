import itertools
import random

import pytest

from ridgeway.operators.metrics import classification_metrics, regression_metrics, score_auc


def test_classification_small_case(spark):
    scores = [(1, 0.9), (1, 0.8), (1, 0.4), (0, 0.7), (0, 0.6), (0, 0.4), (0, 0.2), (0, 0.1)]
    rows = [(y, s, 1 if s > 0.5 else 0) for y, s in scores]
    df = spark.createDataFrame(rows, "y int, s double, p int")
    m = classification_metrics(df, "y", "p").first()
    assert m["accuracy"] == pytest.approx(0.625)
    assert m["weighted_precision"] == pytest.approx(0.65625)
    assert m["weighted_recall"] == pytest.approx(0.625)
    assert m["weighted_f1"] == pytest.approx(0.630952, abs=1e-6)
    assert m["hard_label_auc"] == pytest.approx(0.633333, abs=1e-6)
    a = score_auc(df, "y", "s").first()
    assert a["auc"] == pytest.approx(0.833333, abs=1e-6)
    assert (a["positives"], a["negatives"]) == (3, 5)


def test_score_auc_matches_pair_count(spark):
    rng = random.Random(9)
    rows = [(rng.randint(0, 1), float(rng.randint(0, 20))) for _ in range(300)]
    df = spark.createDataFrame(rows, "y int, s double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    won = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    assert score_auc(df, "y", "s").first()["auc"] == pytest.approx(won / (len(pos) * len(neg)))


def test_score_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.5)], "y int, s double")
    assert score_auc(df, "y", "s").first()["auc"] is None


def test_regression_small_case(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 40.0)], "y double, p double")
    m = regression_metrics(df, "y", "p").first()
    assert m["mse"] == pytest.approx(4.25)
    assert m["rmse"] == pytest.approx(2.061553, abs=1e-6)
    assert m["mae"] == pytest.approx(1.75)
    assert m["r2"] == pytest.approx(0.966, abs=1e-12)


def test_r2_is_null_for_constant_labels(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "y double, p double")
    assert regression_metrics(df, "y", "p").first()["r2"] is None
