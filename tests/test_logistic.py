import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeway.operators.logistic import (
    LinearModel,
    fit_gradient_descent,
    fit_logistic,
    mean_gradient,
    mean_log_loss,
    predict,
)


def test_gradient_and_one_step_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (0.0, 3.0, -1.0)], "y double, a double, b double")
    assert mean_gradient(df, ["a", "b"], "y", [0.0, 0.0]) == pytest.approx([0.5, -0.75])
    model = fit_gradient_descent(df, ["a", "b"], "y", learning_rate=0.1, iterations=1)
    assert list(model.weights) == pytest.approx([-0.05, 0.075])


def test_gradient_descent_matches_numpy(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(0, 1, (200, 3)) * np.array([1.0, 5.0, 100.0])
    y = (X[:, 0] + 0.01 * X[:, 2] + rng.normal(0, 1, 200) > 0).astype(float)
    df = spark.createDataFrame([tuple(map(float, X[i])) + (float(y[i]),) for i in range(200)], "a double, b double, c double, y double")
    model = fit_gradient_descent(df, ["a", "b", "c"], "y", learning_rate=1e-3, iterations=20)
    w = np.zeros(3)
    for _ in range(20):
        z = np.clip(X @ w, -500, 500)
        w = w - 1e-3 * (X.T @ (1 / (1 + np.exp(-z)) - y)) / len(y)
    assert list(model.weights) == pytest.approx(list(w), rel=1e-9, abs=1e-15)


def test_threshold_half_inclusive_and_exclusive(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    zero = LinearModel(("a",), (0.0,), 0.0)
    assert predict(df, zero, inclusive=True).first()["prediction"] == 1
    assert predict(df, zero, inclusive=False).first()["prediction"] == 0


def test_library_fits_reach_a_stationary_point(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(0, 1, (400, 2))
    y = (X[:, 0] - 0.5 * X[:, 1] + rng.normal(0, 1.5, 400) > 0.3).astype(float)
    df = spark.createDataFrame([(float(X[i, 0]), float(X[i, 1]), float(y[i])) for i in range(400)], "a double, b double, y double")
    with_b = fit_logistic(df, ["a", "b"], "y", fit_intercept=True)
    without_b = fit_logistic(df, ["a", "b"], "y", fit_intercept=False)
    assert without_b.intercept == 0.0
    assert max(abs(g) for g in mean_gradient(df, ["a", "b"], "y", list(without_b.weights))) < 1e-3
    base_rate = float(y.mean())
    intercept_only = -(base_rate * np.log(base_rate) + (1 - base_rate) * np.log(1 - base_rate))
    assert mean_log_loss(df, with_b, "y") <= intercept_only
    assert mean_log_loss(df, without_b, "y") < np.log(2)
    scored = predict(df, with_b, inclusive=False)
    assert scored.filter((F.col("prediction") == 1) != (F.col("margin") > 0)).count() == 0
