"""The balanced fraud classifier in use: its precision-recall curve, other feature sets, and
the scoring of newly exported files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.operators.features import select_features
from ridgeway.operators.logistic import LinearModel, fit_logistic, predict
from ridgeway.operators.metrics import (
    classification_metrics,
    confusion_counts,
    precision_recall_area,
    precision_recall_curve,
    score_auc,
)
from ridgeway.operators.sampling import class_balance_fraction, random_split, undersample
from ridgeway.operators.stats import Standardizer, fit_standardizer
from ridgeway.plans.card import UNDERSAMPLE_SEED, addressed_cards, labelled_cards
from ridgeway.plans.lines import CARD_LINES_TABLE, line_table
from ridgeway.plans.workflows import ML_SPLIT, SPLIT_NAMES, balanced_cards, fraud_logistic_run
from ridgeway.sources.csv_lines import LINE_KEYS, labeled_line_records, quarantined_records, valid_records
from ridgeway.sources.outputs import RunOutput, job_folder
from ridgeway.sources.tables import CARD_COLUMNS, CARD_COMPONENTS, CARD_FEATURES, ROW_ADDRESS


def fraud_threshold_curve_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the balanced classifier at every probability of its test rows,
    with the area under the curve on each row."""
    weights, seed = ML_SPLIT
    _, split = balanced_cards(addressed_cards(spark, data_dir), weights, seed)
    model = fit_logistic(split.where("split = 'train'"), CARD_FEATURES, "Class", fit_intercept=True)
    scored = predict(split.where("split = 'test'"), model, clip=False)
    curve = precision_recall_curve(scored, "Class", "probability")
    area = precision_recall_area(curve)
    split.unpersist()
    columns = ["threshold", "predicted_positives", "true_positives", "precision", "recall"]
    return curve.select(*columns, F.lit(area).cast("double").alias("area"))


# Columns that each feature set is picked from.
FEATURE_SETS = {
    "all": CARD_COLUMNS,
    "without_time": [c for c in CARD_COLUMNS if c != "Time"],
    "components": [*CARD_COMPONENTS, "Class"],
}


def fraud_feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the balanced classifier with all features, without the time, and with the
    anonymised components only, on the same rows."""
    weights, seed = ML_SPLIT
    _, split = balanced_cards(addressed_cards(spark, data_dir), weights, seed)
    rows = []
    for name, columns in FEATURE_SETS.items():
        features = select_features(columns, label="Class")
        model = fit_logistic(split.where("split = 'train'"), features, "Class", fit_intercept=True)
        scored = predict(split.where("split = 'test'"), model, clip=False)
        m = classification_metrics(scored, "Class", "prediction").first()
        auc = score_auc(scored, "Class", "probability").first()["auc"]
        rows.append((name, len(features), m["rows"], m["accuracy"], auc, m["weighted_precision"], m["weighted_recall"]))
    split.unpersist()
    return spark.createDataFrame(
        rows,
        "feature_set string, features int, test_rows bigint, accuracy double, score_auc double, "
        "weighted_precision double, weighted_recall double",
    )


def model_table(spark: SparkSession, scaler: Standardizer, model: LinearModel) -> DataFrame:
    """The classifier as ``part, term, value`` rows, which :func:`loaded_model` reads."""
    rows = [("scaler", "rows", float(scaler.rows)), ("scaler", "mean", scaler.mean), ("scaler", "stddev", scaler.stddev)]
    rows += [("model", "intercept", float(model.intercept))]
    rows += [("weight", f, float(w)) for f, w in zip(model.features, model.weights)]
    return spark.createDataFrame(rows, "part string, term string, value double")


def loaded_model(table: DataFrame) -> tuple[Standardizer, LinearModel]:
    values = {(r["part"], r["term"]): r["value"] for r in table.collect()}
    weights = tuple(values["weight", f] for f in CARD_FEATURES)
    return (
        Standardizer("Amount", int(values["scaler", "rows"]), values["scaler", "mean"], values["scaler", "stddev"]),
        LinearModel(tuple(CARD_FEATURES), weights, values["model", "intercept"]),
    )


def score_card_lines(lines: DataFrame, model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Scores of all valid card lines, and the lines that are not valid with a reason.

    ``model`` is a :func:`model_table`.  A line's score depends on its own fields alone.
    """
    scaler, weights = loaded_model(model)
    records = labeled_line_records(lines, len(CARD_COLUMNS), first_feature=1)
    fields = [F.col("features")[i].alias(c) for i, c in enumerate(CARD_FEATURES)]
    payments = valid_records(records).select(*LINE_KEYS, F.col("label").cast("int").alias("label"), *fields)
    scored = predict(scaler.transform(payments), weights, clip=False)
    return scored.select(*LINE_KEYS, "label", "probability", F.col("prediction").cast("int").alias("prediction")), quarantined_records(records)


def new_file_run(spark: SparkSession, data_dir: str, output: str | None = None) -> dict[str, DataFrame]:
    """Fit and save the balanced classifier, then score the card CSV files with the saved one.

    Writes and returns the tables ``model``, ``scores``, ``quarantine`` and ``metrics``: precision and
    recall of fraud over all scored lines, and the area under their precision-recall curve.
    """
    out = RunOutput(spark, job_folder(spark, "fraud-new-file-scores", output))
    fitted = fraud_logistic_run(addressed_cards(spark, data_dir))
    tables = {"model": out.table("model", model_table(spark, fitted.scaler, fitted.model))}
    lines = line_table(spark, data_dir, CARD_LINES_TABLE).persist(StorageLevel.MEMORY_AND_DISK)
    scores, rejected = score_card_lines(lines, tables["model"])
    tables |= {"scores": out.table("scores", scores), "quarantine": out.table("quarantine", rejected)}
    lines.unpersist()
    area = precision_recall_area(precision_recall_curve(tables["scores"], "label", "probability"))
    metrics = confusion_counts(tables["scores"], "label", "prediction").select(
        "rows",
        (F.col("tp") + F.col("fn")).alias("frauds"),
        F.try_divide("tp", F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("recall"),
        F.lit(area).cast("double").alias("area"),
    )
    tables["metrics"] = out.table("metrics", metrics)
    out.publish()
    return tables


def fraud_new_file_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud probability of every payment in the card CSV files."""
    return new_file_run(spark, data_dir)["scores"]


# Upper ends of the probability classes of the calibration report.
CALIBRATION_CLASSES = [1.0, 0.1, 0.01, 0.001, 0.0001]


def fraud_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether fraud probabilities come true once they are corrected for undersampling.

    Only the training rows are balanced, so the test rows show the real fraud rate.  With a share
    ``b`` of normal payments kept, a probability ``p`` is corrected to ``b p / (b p + 1 - p)``.
    """
    weights, seed = ML_SPLIT
    labelled = labelled_cards(addressed_cards(spark, data_dir))
    rows = fit_standardizer(labelled, "Amount").transform(labelled)
    split = random_split(rows, weights, SPLIT_NAMES, seed, key=[ROW_ADDRESS]).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where("split = 'train'")
    kept = class_balance_fraction(train, "Class")[2]
    balanced = undersample(train, "Class", UNDERSAMPLE_SEED, key=[ROW_ADDRESS])
    model = fit_logistic(balanced, CARD_FEATURES, "Class", fit_intercept=True)
    p = F.col("probability")
    scored = predict(split.where("split = 'test'"), model, clip=False).withColumn("corrected", kept * p / (kept * p + 1 - p))
    upper = F.lit(CALIBRATION_CLASSES[0])
    for edge in CALIBRATION_CLASSES[1:]:
        upper = F.when(F.col("corrected") <= edge, edge).otherwise(upper)
    found = scored.groupBy(upper.alias("upper")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("Class").alias("frauds"), F.avg(p).alias("raw"), F.avg("corrected").alias("corrected")
    )
    by_class = {r["upper"]: (r["rows"], r["frauds"], r["raw"], r["corrected"], r["frauds"] / r["rows"]) for r in found.collect()}
    split.unpersist()
    return spark.createDataFrame(
        [(edge, *by_class.get(edge, (0, 0, None, None, None))) for edge in CALIBRATION_CLASSES],
        "upper double, rows bigint, frauds bigint, mean_raw double, mean_corrected double, observed_rate double",
    )
