"""Classification and regression metrics, each from one aggregate pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.operators.running import ROWS_PER_BUCKET, bucket_count, cumulative_by_value


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row ``rows, tp, fp, tn, fn`` for 0/1 labels and predictions."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
    )


def classification_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Accuracy, class-weighted precision, recall and F1, and the hard-label ROC area.

    With ``n_c`` the rows of true class ``c``: the weighted value of a per-class
    metric is ``sum_c (n_c / n) metric_c``, a ratio with a zero denominator counting
    as 0.  Weighted recall always equals accuracy.  The hard-label area is
    ``(TPR + TNR) / 2``, the ROC area of 0/1 predictions.
    """
    c = confusion_counts(df, label, prediction)
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "rows"))
    n1, n0 = tp + fn, tn + fp
    prec1, prec0 = _ratio(tp, tp + fp), _ratio(tn, tn + fn)
    rec1, rec0 = _ratio(tp, n1), _ratio(tn, n0)
    f1_1 = _ratio(2 * prec1 * rec1, prec1 + rec1)
    f1_0 = _ratio(2 * prec0 * rec0, prec0 + rec0)
    w1, w0 = _ratio(n1, n), _ratio(n0, n)
    return c.select(
        F.col("rows").cast("long").alias("rows"),
        _ratio(tp + tn, n).alias("accuracy"),
        (w1 * prec1 + w0 * prec0).alias("weighted_precision"),
        (w1 * rec1 + w0 * rec0).alias("weighted_recall"),
        (w1 * f1_1 + w0 * f1_0).alias("weighted_f1"),
        ((rec1 + rec0) / 2).alias("hard_label_auc"),
    )


def score_auc(df: DataFrame, label: str, score: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Exact area under the ROC curve of a continuous score; ties earn half credit.

    ``auc = sum over scores s of pos(s) * (neg(< s) + neg(s) / 2) / (P * N)``, the
    share of (positive, negative) pairs ranked correctly.  Counts per distinct
    score are combined with a distributed running total, so no pair is formed and
    no bins are used.  One row ``positives, negatives, auc`` (auc null when a class
    is absent).
    """
    y = F.col(label)
    rows = df.filter(y.isin(0, 1))
    counted = cumulative_by_value(
        rows,
        score,
        {
            "pos": F.when(y == 1, 1).otherwise(0).cast("long"),
            "neg": F.when(y == 0, 1).otherwise(0).cast("long"),
        },
        buckets=bucket_count(rows.count(), rows_per_bucket),
    )
    below = F.col("cum_neg") - F.col("neg")
    pairs = counted.agg(
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.col("neg") / 2.0)).alias("_won"),
        F.max("tot_pos").alias("positives"),
        F.max("tot_neg").alias("negatives"),
    )
    return pairs.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        F.try_divide(
            F.col("_won"), F.col("positives").cast("double") * F.col("negatives").cast("double")
        ).alias("auc"),
    )


def precision_recall_curve(df: DataFrame, label: str, score: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """One point for each distinct score, taken as the threshold from which on rows count as positive.

    Returns ``threshold, predicted_positives, true_positives, precision, recall``; recall is null
    without positives.  Counts run from the highest score down, spread over ranges of scores,
    so that no task sees all of them.  Rows without a 0/1 label or a score are ignored.
    """
    y = F.col(label)
    rows = df.where(y.isin(0, 1)).select((-F.col(score)).alias("_below"), (y == 1).cast("long").alias("_positive"))
    counted = cumulative_by_value(
        rows,
        "_below",
        {"rows": F.lit(1).cast("long"), "positives": F.col("_positive")},
        buckets=bucket_count(rows.count(), rows_per_bucket),
    )
    return counted.select(
        (-F.col("_below")).alias("threshold"),
        F.col("cum_rows").alias("predicted_positives"),
        F.col("cum_positives").alias("true_positives"),
        (F.col("cum_positives") / F.col("cum_rows")).alias("precision"),
        F.try_divide("cum_positives", "tot_positives").alias("recall"),
        # The point before, from which the area under the curve grows to this one.
        F.try_divide(F.col("cum_positives") - F.col("positives"), F.col("cum_rows") - F.col("rows")).alias("_precision_before"),
        F.try_divide(F.col("cum_positives") - F.col("positives"), "tot_positives").alias("_recall_before"),
    )


def precision_recall_area(curve: DataFrame) -> float | None:
    """The area under a :func:`precision_recall_curve`, joined by straight lines.

    It starts at recall 0 with the precision of the highest score.  None without positives.
    """
    height = (F.col("precision") + F.coalesce("_precision_before", "precision")) / 2
    return curve.agg(F.sum((F.col("recall") - F.col("_recall_before")) * height)).first()[0]


def regression_metrics(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """``rows, mse, rmse, mae, r2`` per group ``by`` (one pass).

    ``r2 = 1 - SS_res / SS_tot`` about the group's own label mean, null when the
    labels are constant.  ``SS_tot`` comes from Spark's numerically stable
    population variance rather than from raw sums of squares.
    """
    err = F.col(prediction) - F.col(label)
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(label).alias("_var"),
    )
    return stats.select(
        *by,
        F.col("rows").cast("long").alias("rows"),
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var")).alias("r2"),
    )
