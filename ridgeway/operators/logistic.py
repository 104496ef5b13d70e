"""Logistic models: Spark's optimisers, and plain full-batch gradient descent."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.functions.logistic import MARGIN_CLIP, linear_margin, sigmoid


@dataclass(frozen=True)
class LinearModel:
    """Weights by feature name plus an intercept."""

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float = 0.0

    def margin(self) -> Column:
        return linear_margin(list(self.features), list(self.weights), self.intercept)

    def probability(self, clip: bool = True) -> Column:
        return sigmoid(self.margin(), clip=clip)

    def as_frame(self, spark: SparkSession, with_intercept: bool = True) -> DataFrame:
        """``(term, coefficient)`` rows, the intercept first when requested."""
        rows = [("intercept", float(self.intercept))] if with_intercept else []
        rows += [(f, float(w)) for f, w in zip(self.features, self.weights)]
        return spark.createDataFrame(rows, "term string, coefficient double")


def predict(
    df: DataFrame, model: LinearModel, threshold: float = 0.5, inclusive: bool = False, clip: bool = True
) -> DataFrame:
    """Add ``margin``, ``probability`` and a 0/1 ``prediction``.

    ``inclusive=True`` maps a probability equal to the threshold to 1.
    """
    scored = df.withColumn("margin", model.margin()).withColumn(
        "probability", sigmoid(F.col("margin"), clip=clip)
    )
    p = F.col("probability")
    hit = p >= F.lit(threshold) if inclusive else p > F.lit(threshold)
    return scored.withColumn("prediction", F.when(hit, 1).otherwise(0))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _array_literal(values: Sequence[float]) -> str:
    return "array(" + ", ".join(f"{float(v)!r}D" for v in values) + ")"


def packed(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows reduced to ``x`` (the features as ``array<double>``) and ``y`` (the label as double)."""
    return df.select(
        F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
        F.col(label).cast("double").alias("y"),
    )


def packed_gradient(rows: DataFrame, weights: Sequence[float]) -> list[float]:
    """Mean of ``(sigmoid(w . x) - y) x`` over rows of a :func:`packed` frame.

    The weights enter as one array constant, which generated code refers to
    instead of inlining, so successive steps reuse the same compiled code.  The
    margin is computed once per row, then the residual, then one average per
    feature, combined per task before anything leaves the executors; only one
    number per feature reaches the driver.  Each stage is a single SQL text, so
    building a step costs three calls into the JVM however many features there are.
    """
    n = len(weights)
    z = f"aggregate(zip_with(x, {_array_literal(weights)}, (a, b) -> a * b), 0D, (s, v) -> s + v)"
    clipped = f"CASE WHEN _z > {MARGIN_CLIP}D THEN {MARGIN_CLIP}D WHEN _z < -{MARGIN_CLIP}D THEN -{MARGIN_CLIP}D ELSE _z END"
    r = (
        rows.selectExpr(f"{z} AS _z", "x", "y")
        .selectExpr(f"1.0D / (1.0D + exp(-({clipped}))) - y AS _r", "x")
        .selectExpr(*[f"avg(_r * x[{j}]) AS g{j}" for j in range(n)])
        .collect()[0]
    )
    return [float(r[j]) if r[j] is not None else 0.0 for j in range(n)]


def mean_gradient(
    df: DataFrame, features: Sequence[str], label: str, weights: Sequence[float]
) -> list[float]:
    """Mean over rows of ``(sigmoid(w . x) - y) x``, the logistic-loss gradient."""
    return packed_gradient(packed(df, features, label), weights)


def gradient_frame(
    df: DataFrame, features: Sequence[str], label: str, weights: Sequence[float] | None = None
) -> DataFrame:
    """The mean gradient as a frame ``(feature, position, gradient)`` (positions from 1)."""
    w = list(weights) if weights is not None else [0.0] * len(features)
    resid = sigmoid(linear_margin(list(features), w)) - F.col(label).cast("double")
    wide = df.select(resid.alias("_r"), *features).agg(
        *[F.avg(F.col("_r") * F.col(c)).alias(c) for c in features]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.lit(i + 1).alias("position"), F.col(c).alias("gradient"))
            for i, c in enumerate(features)
        ]
    )
    return wide.select(F.inline(pairs))


def fit_gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    learning_rate: float = 1e-4,
    iterations: int = 100,
) -> LinearModel:
    """Logistic weights by full-batch gradient descent from zero, no intercept.

    ``w <- w - rate * mean gradient`` exactly ``iterations`` times, with no scaling,
    penalty or early stop.  The training rows are packed and persisted once; each
    step is one aggregate over them whose plan does not grow.
    """
    base = packed(df, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = [0.0] * len(features)
        for _ in range(iterations):
            g = packed_gradient(base, w)
            w = [wi - learning_rate * gi for wi, gi in zip(w, g)]
    finally:
        base.unpersist()
    return LinearModel(tuple(features), tuple(w), 0.0)


def fit_logistic(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    fit_intercept: bool = True,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> LinearModel:
    """Unpenalised binomial logistic regression with Spark's quasi-Newton solver.

    With ``fit_intercept=False`` this is the two-class, no-intercept fit of the
    older RDD-based L-BFGS trainer.  The solver standardises features internally
    and reports coefficients on the original scale.
    """
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        df.select(*features, F.col(label).cast("double").alias("_label"))
    )
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        maxIter=max_iter,
        tol=tol,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=fit_intercept,
        standardization=True,
        family="binomial",
    )
    model = lr.fit(assembled)
    return LinearModel(
        tuple(features), tuple(float(x) for x in model.coefficients.toArray()), float(model.intercept)
    )


def mean_log_loss(df: DataFrame, model: LinearModel, label: str) -> float:
    """Mean logistic loss of ``model`` on ``df``, computed stably from the margin."""
    z = model.margin()
    y = F.col(label).cast("double")
    # log(1 + exp(-|z|)) + max(z, 0) - y z
    loss = F.log1p(F.exp(-F.abs(z))) + F.greatest(z, F.lit(0.0)) - y * z
    return float(df.agg(F.avg(loss)).first()[0])
