"""Card-fraud jobs over ``card_transactions``: preparation, rebalancing, a fixed
screening rule, logistic fits and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.operators.cleaning import drop_incomplete, present
from ridgeway.operators.logistic import (
    LinearModel,
    fit_gradient_descent,
    fit_logistic,
    gradient_frame,
    predict,
)
from ridgeway.operators.metrics import classification_metrics, score_auc
from ridgeway.operators.sampling import bernoulli_sample, shuffle_rows, undersample
from ridgeway.operators.stats import class_counts, fit_standardizer, standardizer_stats
from ridgeway.sources.tables import (
    CARD_COLUMNS,
    CARD_COMPONENTS,
    CARD_FEATURES,
    ROW_ADDRESS,
    read_table,
    with_row_address,
)

CARD_TABLE = "card_transactions"
# Features of the hand-written gradient-descent model: the components and the raw amount.
GD_FEATURES = [*CARD_COMPONENTS, "Amount"]
GD_LEARNING_RATE = 1e-4
GD_ITERATIONS = 100
UNDERSAMPLE_SEED = 2505
SAMPLE_SEED = 2505
SHUFFLE_SEED = 2505

# The fixed fraud-screening rule: a linear margin over seven components with
# intercept -8 (V4 + V11 - V3 - V10 - V12 - V14 - V17 - 8).
SCREEN_RULE_WEIGHTS = {"V3": -1.0, "V4": 1.0, "V10": -1.0, "V11": 1.0, "V12": -1.0, "V14": -1.0, "V17": -1.0}
SCREEN_RULE_INTERCEPT = -8.0
SCREEN_RULE = LinearModel(
    tuple(SCREEN_RULE_WEIGHTS), tuple(SCREEN_RULE_WEIGHTS.values()), SCREEN_RULE_INTERCEPT
)


def cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CARD_TABLE, CARD_COLUMNS)


def addressed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card transactions with their place in the table, since no column identifies them."""
    return with_row_address(cards(spark, data_dir))


def complete_cards(df: DataFrame) -> DataFrame:
    """Rows with a value in every column (NaN counts as missing)."""
    return drop_incomplete(df, CARD_COLUMNS)


def labelled_cards(df: DataFrame) -> DataFrame:
    """Complete rows whose class is 0 or 1."""
    return complete_cards(df).filter(F.col("Class").isin(0, 1))


def card_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card transactions with a value in every column, repeats kept."""
    return complete_cards(cards(spark, data_dir))


def card_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and normal counts among complete rows, and their ratio (the undersampling fraction)."""
    return class_counts(complete_cards(cards(spark, data_dir)), "Class")


def card_amount_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Amount standardiser fitted on complete rows: rows, mean, sample deviation."""
    return standardizer_stats(complete_cards(cards(spark, data_dir)), "Amount")


def card_amount_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows with Amount replaced by its z-score."""
    df = complete_cards(cards(spark, data_dir))
    return fit_standardizer(df, "Amount").transform(df).select(*CARD_COLUMNS)


def card_preparation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input quality before modelling: rows, incomplete and repeated rows, class
    counts and Amount statistics over complete rows."""
    df = cards(spark, data_dir)
    ok = present(df, CARD_COLUMNS)
    amount = F.when(ok, F.col("Amount"))
    distinct_rows = df.distinct().count()
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~ok, 1)).alias("incomplete"),
        F.count(F.when(ok & (F.col("Class") == 1), 1)).alias("positives"),
        F.count(F.when(ok & (F.col("Class") == 0), 1)).alias("negatives"),
        F.avg(amount).alias("amount_mean"),
        F.stddev_samp(amount).alias("amount_stddev"),
    ).select(
        F.col("rows").cast("long").alias("rows"),
        F.col("incomplete").cast("long").alias("incomplete"),
        (F.col("rows") - F.lit(distinct_rows)).cast("long").alias("repeated"),
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        "amount_mean",
        "amount_stddev",
    )


def prepared_cards(df: DataFrame) -> DataFrame:
    """Labelled rows with Amount standardised over all complete rows (any class)."""
    scaler = fit_standardizer(complete_cards(df), "Amount")
    return scaler.transform(labelled_cards(df))


def card_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 30-value vector Time, V1-V28, standardised Amount."""
    df = prepared_cards(cards(spark, data_dir))
    return df.select(
        F.col("Class").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in CARD_FEATURES]).alias("features"),
    )


def card_logistic_gradient_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean logistic-loss gradient at zero weights (V1-V28, raw Amount, no intercept)."""
    return gradient_frame(labelled_cards(cards(spark, data_dir)), GD_FEATURES, "Class")


def screened(df: DataFrame) -> DataFrame:
    """Rows scored by the fixed rule: margin, probability, prediction (probability >= 0.5)."""
    return predict(df, SCREEN_RULE, threshold=0.5, inclusive=True)


def card_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed screening rule applied to labelled rows."""
    return screened(labelled_cards(cards(spark, data_dir))).select(
        "Time", "Amount", "Class", "margin", "probability", F.col("prediction").cast("int")
    )


def card_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, weighted precision, recall, F1 and hard-label AUC of the screening rule."""
    return classification_metrics(screened(labelled_cards(cards(spark, data_dir))), "Class", "prediction")


def card_rule_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of the screening rule's probability, ties earning half credit."""
    return score_auc(screened(labelled_cards(cards(spark, data_dir))), "Class", "probability")


def card_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fraud row and a seeded random share of normal rows, equal in expectation."""
    labelled = labelled_cards(addressed_cards(spark, data_dir))
    return undersample(labelled, "Class", UNDERSAMPLE_SEED, key=[ROW_ADDRESS]).drop(ROW_ADDRESS)


def card_bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction kept independently with probability 0.01 (seeded)."""
    return bernoulli_sample(addressed_cards(spark, data_dir), 0.01, SAMPLE_SEED, key=[ROW_ADDRESS]).drop(ROW_ADDRESS)


def card_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """All transactions numbered 0 .. n-1 in a seeded random order."""
    return shuffle_rows(addressed_cards(spark, data_dir), SHUFFLE_SEED, "position", key=[ROW_ADDRESS]).drop(ROW_ADDRESS)


def gd_model(df: DataFrame) -> LinearModel:
    """100 full-batch gradient steps at rate 1e-4 from zero over labelled rows."""
    return fit_gradient_descent(labelled_cards(df), GD_FEATURES, "Class", GD_LEARNING_RATE, GD_ITERATIONS)


def fraud_gd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final weights of the gradient-descent fit, one row per feature."""
    model = gd_model(cards(spark, data_dir))
    rows = [(f, i + 1, float(w)) for i, (f, w) in enumerate(zip(model.features, model.weights))]
    return spark.createDataFrame(rows, "feature string, position int, weight double")


def fraud_gd_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the gradient-descent weights on all labelled rows (probability >= 0.5 is fraud)."""
    df = cards(spark, data_dir)
    model = gd_model(df)
    scored = predict(labelled_cards(df), model, 0.5, inclusive=True)
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("prediction") == F.col("Class"), 1)).alias("correct"),
        F.count(F.when(F.col("prediction") == 1, 1)).alias("predicted_positive"),
    ).select(
        F.col("rows").cast("long").alias("rows"),
        F.col("correct").cast("long").alias("correct"),
        F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"),
        F.col("predicted_positive").cast("long").alias("predicted_positive"),
    )


def fraud_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression with intercept over all prepared rows."""
    df = prepared_cards(cards(spark, data_dir))
    return fit_logistic(df, CARD_FEATURES, "Class", fit_intercept=True).as_frame(spark, with_intercept=True)


def fraud_lbfgs_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised two-class logistic regression without intercept over all prepared rows."""
    df = prepared_cards(cards(spark, data_dir))
    return fit_logistic(df, CARD_FEATURES, "Class", fit_intercept=False).as_frame(spark, with_intercept=False)


def card_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows scored by the fitted logistic regression (probability > 0.5 is fraud)."""
    df = prepared_cards(cards(spark, data_dir))
    model = fit_logistic(df, CARD_FEATURES, "Class", fit_intercept=True)
    return predict(df, model, 0.5, inclusive=False, clip=False).select(
        F.col("Class").cast("double").alias("label"),
        "margin",
        "probability",
        F.col("prediction").cast("int"),
    )
