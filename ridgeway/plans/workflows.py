"""End-to-end jobs: the three card-fraud classifiers, the three trip-duration
models, and side-by-side comparisons of each family on shared data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.operators.cleaning import keep_positive, remove_outliers, Fence
from ridgeway.operators.features import (
    BINNED_FEATURES,
    CV_FEATURES,
    TREE_FEATURES,
    complete_trips,
    with_trip_features,
)
from ridgeway.operators.logistic import LinearModel, fit_gradient_descent, fit_logistic, predict
from ridgeway.operators.metrics import classification_metrics, regression_metrics, score_auc
from ridgeway.operators.sampling import random_split, undersample
from ridgeway.operators.stats import Standardizer, fit_standardizer
from ridgeway.operators.trees import (
    RegressionTree,
    fit_binned_tree,
    fit_exact_tree,
    preview_predictions,
    score_by_id,
)
from ridgeway.operators.tuning import cross_validate_tree
from ridgeway.plans.card import GD_FEATURES, addressed_cards, labelled_cards
from ridgeway.plans.lines import (
    CARD_LINES_TABLE,
    TRIP_LINES_TABLE,
    line_table,
    request_lines,
    training_lines,
)
from ridgeway.plans.trip import (
    APPROX_FENCE_ORDER,
    EXACT_FENCE_ORDER,
    FOLDS,
    LABEL,
    MAX_BINS,
    MAX_DEPTH,
    MIN_INSTANCES,
    POSITIVE_COLUMNS,
    requests,
    score_requests,
    trips,
)
from ridgeway.sources.csv_lines import (
    LINE_KEYS,
    card_line_records,
    quarantined_records,
    trip_line_records,
    trip_request_line_records,
    valid_records,
)
from ridgeway.sources.outputs import RunOutput, job_folder
from ridgeway.sources.tables import CARD_FEATURES, ROW_ADDRESS

UNDERSAMPLE_SEED = 2505
ML_SPLIT = ([0.8, 0.2], 1234)
LBFGS_SPLIT = ([0.75, 0.25], 2505)
TRIP_SPLIT_SEED = 42
CV_SEED = 42
SPLIT_NAMES = ["train", "test"]


# ---------------------------------------------------------------------------
# Card fraud
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class FraudRun:
    scaler: Standardizer | None
    model: LinearModel
    metrics: DataFrame
    extra: dict


def balanced_cards(df: DataFrame, weights, seed) -> tuple[Standardizer, DataFrame]:
    """Labelled rows, Amount standardised (raw kept as ``raw_amount``), classes
    rebalanced by undersampling and split into ``train``/``test``.

    Both draws follow a row's address (see :func:`ridgeway.plans.card.addressed_cards`),
    so every run and every cluster gets the same rows.  The split draws are independent per row, so no shuffling sort is needed before
    it.  The frame is persisted because every model reads it.
    """
    labelled = labelled_cards(df).withColumn("raw_amount", F.col("Amount"))
    scaler = fit_standardizer(labelled, "Amount")
    balanced = undersample(scaler.transform(labelled), "Class", UNDERSAMPLE_SEED, key=[ROW_ADDRESS])
    split = random_split(balanced, weights, SPLIT_NAMES, seed, key=[ROW_ADDRESS])
    return scaler, split.persist(StorageLevel.MEMORY_AND_DISK)


def fraud_logistic_run(df: DataFrame) -> FraudRun:
    """Standardise, rebalance, split 80/20, fit logistic regression with intercept
    and report test accuracy, score AUC and weighted precision and recall."""
    weights, seed = ML_SPLIT
    scaler, split = balanced_cards(df, weights, seed)
    model = fit_logistic(split.filter(F.col("split") == "train"), CARD_FEATURES, "Class", fit_intercept=True)
    scored = predict(split.filter(F.col("split") == "test"), model, 0.5, inclusive=False, clip=False)
    m = classification_metrics(scored, "Class", "prediction").first()
    auc = score_auc(scored, "Class", "probability").first()["auc"]
    metrics = df.sparkSession.createDataFrame(
        [(m["rows"], m["accuracy"], auc, m["weighted_precision"], m["weighted_recall"])],
        "test_rows bigint, accuracy double, score_auc double, weighted_precision double, weighted_recall double",
    )
    split.unpersist()
    return FraudRun(scaler, model, metrics, {})


def fraud_logistic_ml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-fraud classifier: logistic regression with intercept on a balanced 80/20 split."""
    return fraud_logistic_run(addressed_cards(spark, data_dir)).metrics


def fraud_lbfgs_run(df: DataFrame) -> FraudRun:
    """As :func:`fraud_logistic_run` but split 75/25 and fitted without intercept;
    reports accuracy, hard-label AUC and weighted precision, recall and F1."""
    weights, seed = LBFGS_SPLIT
    scaler, split = balanced_cards(df, weights, seed)
    model = fit_logistic(split.filter(F.col("split") == "train"), CARD_FEATURES, "Class", fit_intercept=False)
    scored = predict(split.filter(F.col("split") == "test"), model, 0.5, inclusive=False, clip=False)
    metrics = classification_metrics(scored, "Class", "prediction").select(
        F.col("rows").alias("test_rows"),
        "accuracy",
        "hard_label_auc",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )
    metrics = df.sparkSession.createDataFrame(metrics.collect(), metrics.schema)
    split.unpersist()
    return FraudRun(scaler, model, metrics, {})


def fraud_logistic_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-fraud classifier without intercept on a balanced 75/25 split."""
    return fraud_lbfgs_run(addressed_cards(spark, data_dir)).metrics


def fraud_gradient_descent_run(spark: SparkSession, data_dir: str, output: str | None = None) -> FraudRun:
    """Parse raw card lines, undersample, fit 100 gradient steps and measure
    accuracy on the balanced rows (probability >= 0.5 is fraud).  Lines that cannot be
    parsed are written to the table ``quarantine``, with a reason."""
    out = RunOutput(spark, job_folder(spark, "fraud-gradient-descent", output))
    records = card_line_records(line_table(spark, data_dir, CARD_LINES_TABLE)).persist(StorageLevel.MEMORY_AND_DISK)
    valid = valid_records(records).select(
        *LINE_KEYS,
        F.col("label").cast("int").alias("Class"),
        *[F.col("features")[i].alias(c) for i, c in enumerate(GD_FEATURES)],
    )
    quarantine = out.table("quarantine", quarantined_records(records))
    # lines have a key (file, line number), so the draw is a keyed hash independent of layout
    balanced = undersample(valid, "Class", UNDERSAMPLE_SEED, key=LINE_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_gradient_descent(balanced, GD_FEATURES, "Class")
    scored = predict(balanced, model, 0.5, inclusive=True)
    metrics = out.table("metrics", scored.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(F.col("Class") == 1, 1)).cast("long").alias("positives"),
        F.avg((F.col("prediction") == F.col("Class")).cast("double")).alias("accuracy"),
    ))
    balanced.unpersist()
    records.unpersist()
    return FraudRun(None, model, metrics, {"quarantine": quarantine, "output": out.publish()})


def fraud_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-fraud classifier from raw CSV text by plain gradient descent."""
    return fraud_gradient_descent_run(spark, data_dir).metrics


def fraud_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three fraud classifiers on one balanced data set and one 80/20 split."""
    weights, seed = ML_SPLIT
    _, split = balanced_cards(addressed_cards(spark, data_dir), weights, seed)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    raw = [c if c != "Amount" else "raw_amount" for c in GD_FEATURES]
    variants = {
        "ml": (fit_logistic(train, CARD_FEATURES, "Class", fit_intercept=True), False),
        "lbfgs": (fit_logistic(train, CARD_FEATURES, "Class", fit_intercept=False), False),
    }
    gd = fit_gradient_descent(train, raw, "Class")
    variants["gradient_descent"] = (gd, True)
    rows = []
    for name, (model, inclusive) in variants.items():
        m = classification_metrics(predict(test, model, 0.5, inclusive=inclusive), "Class", "prediction").first()
        rows.append((name, m["rows"], m["accuracy"], m["weighted_precision"], m["weighted_recall"], m["weighted_f1"]))
    split.unpersist()
    return spark.createDataFrame(
        rows,
        "variant string, test_rows bigint, accuracy double, weighted_precision double, "
        "weighted_recall double, weighted_f1 double",
    )


# ---------------------------------------------------------------------------
# Trip duration
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class TripRun:
    model: RegressionTree
    fences: list[Fence]
    metrics: DataFrame
    predictions: DataFrame | None
    extra: dict


def trip_cv_run(spark: SparkSession, data_dir: str, output: str | None = None) -> TripRun:
    """Featurise (weekday Sunday 1), keep positive trips, fence duration then
    distance with sketched quartiles, choose a binned tree by 5-fold RMSE, refit on
    all rows, then score every request and write ``id,trip_duration`` as CSV.

    The train and validation metrics use a random 80/20 split of the training
    rows that the refit model has seen, so they are in-sample.
    """
    df = with_trip_features(trips(spark, data_dir), "sunday1")
    present = complete_trips(df)
    base = keep_positive(present, POSITIVE_COLUMNS)
    cleaned, fences = remove_outliers(base, APPROX_FENCE_ORDER, "approx")
    cleaned = cleaned.select("id", *CV_FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    cv = cross_validate_tree(
        cleaned,
        CV_FEATURES,
        LABEL,
        grid=[{"max_depth": MAX_DEPTH, "min_instances": MIN_INSTANCES}],
        folds=FOLDS,
        seed=CV_SEED,
        key=["id"],
        max_bins=MAX_BINS,
    )
    tree = cv.model
    split = random_split(cleaned, [0.8, 0.2], ["train", "validation"], TRIP_SPLIT_SEED, key=["id"])
    out = RunOutput(spark, job_folder(spark, "trip-duration-cross-validated", output))
    metrics = out.table("metrics", regression_metrics(tree.predict(split), LABEL, "prediction", by=["split"]))
    cleaned.unpersist()
    written = out.predictions(score_requests(requests(spark, data_dir), tree, "sunday1"), "id", LABEL)
    extra = {
        "fold_metrics": cv.fold_metrics,
        "importances": tree.importances_frame(spark),
        "summary": tree.summary(),
        "params": cv.best_params,
        "output": out.publish(),
    }
    return TripRun(tree, fences, metrics, written, extra)


def trip_duration_cross_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-duration model chosen by cross-validation; every request scored and written."""
    return trip_cv_run(spark, data_dir).predictions


def parsed_trip_lines(spark: SparkSession, data_dir: str):
    """Checked training and test lines (persisted: the fences and the fit re-read
    them), with the valid rows of each and the quarantined lines of both."""
    lines = line_table(spark, data_dir, TRIP_LINES_TABLE)
    train = trip_line_records(training_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    test = trip_request_line_records(request_lines(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    quarantine = quarantined_records(train).unionByName(quarantined_records(test))
    return valid_records(train), valid_records(test), quarantine, (train, test)


def trip_binned_run(spark: SparkSession, data_dir: str, output: str | None = None) -> TripRun:
    """From raw lines: keep positive trips, exact fences on distance then duration,
    fit a binned tree on nine features of a random 80%, evaluate on the rest and
    write the test-file predictions as one CSV file, and the rejected lines of all files to
    the table ``quarantine``."""
    out = RunOutput(spark, job_folder(spark, "trip-duration-binned-tree", output))
    train_rows, test_rows, quarantine, held = parsed_trip_lines(spark, data_dir)
    base = keep_positive(train_rows, POSITIVE_COLUMNS)
    cleaned, fences = remove_outliers(base, EXACT_FENCE_ORDER, "exact")
    split = random_split(cleaned, [0.8, 0.2], ["train", "validation"], TRIP_SPLIT_SEED, key=LINE_KEYS)
    tree = fit_binned_tree(split.filter(F.col("split") == "train"), BINNED_FEATURES, LABEL, MAX_DEPTH, MIN_INSTANCES, MAX_BINS)
    metrics = out.table("metrics", regression_metrics(tree.predict(split), LABEL, "prediction", by=["split"]))
    written = out.predictions(score_by_id(test_rows, tree, "id", LABEL), "id", LABEL, single_file=True)
    extra = {"quarantine": out.table("quarantine", quarantine)}
    for frame in held:
        frame.unpersist()
    return TripRun(tree, fences, metrics, written, extra | {"output": out.publish()})


def trip_duration_binned_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned-tree trip model from raw CSV lines; one prediction per valid test line."""
    return trip_binned_run(spark, data_dir).predictions


def trip_exact_run(spark: SparkSession, data_dir: str, output: str | None = None) -> TripRun:
    """From raw training lines: exact fences on distance then duration (no positive
    filter), an exact tree grown on a random 80%, test RMSE, MAE and R2.  Beside these ``metrics``,
    the tree's ``nodes``, ten held-out trips with their predictions (``preview``) and the rejected
    lines (``quarantine``) are written as tables."""
    out = RunOutput(spark, job_folder(spark, "trip-duration-exact-tree", output))
    train_rows, _, quarantine, held = parsed_trip_lines(spark, data_dir)
    cleaned, fences = remove_outliers(train_rows, EXACT_FENCE_ORDER, "exact")
    split = random_split(cleaned, [0.8, 0.2], ["train", "test"], TRIP_SPLIT_SEED, key=LINE_KEYS)
    tree = fit_exact_tree(split.filter(F.col("split") == "train"), TREE_FEATURES, LABEL, MAX_DEPTH, MIN_INSTANCES)
    test = tree.predict(split.filter(F.col("split") == "test"))
    metrics = regression_metrics(test, LABEL, "prediction").select(F.col("rows").alias("test_rows"), "rmse", "mae", "r2")
    preview = preview_predictions(split.filter(F.col("split") == "test"), tree, LABEL, 10, LINE_KEYS)
    tables = {"metrics": metrics, "nodes": tree.as_frame(spark), "preview": preview, "quarantine": quarantine}
    tables = {name: out.table(name, df) for name, df in tables.items()}
    for frame in held:
        frame.unpersist()
    return TripRun(tree, fences, tables["metrics"], None, tables | {"output": out.publish()})


def trip_duration_exact_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-tree trip model from raw CSV lines, evaluated on a random 20%."""
    return trip_exact_run(spark, data_dir).metrics


def trip_variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three trip trees on the same cleaned trips and 80/20 split: validation RMSE, MAE, R2."""
    df = with_trip_features(complete_trips(trips(spark, data_dir)), "monday0")
    # Persisted, as each fence reads the features several times.
    base = keep_positive(df, POSITIVE_COLUMNS).select("id", *TREE_FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    cleaned, _ = remove_outliers(base, EXACT_FENCE_ORDER, "exact")
    split = random_split(cleaned, [0.8, 0.2], ["train", "validation"], TRIP_SPLIT_SEED, key=["id"]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    split.count()
    base.unpersist()
    train = split.filter(F.col("split") == "train")
    validation = split.filter(F.col("split") == "validation")
    cv = cross_validate_tree(
        train,
        TREE_FEATURES,
        LABEL,
        grid=[{"max_depth": MAX_DEPTH, "min_instances": MIN_INSTANCES}],
        folds=FOLDS,
        seed=CV_SEED,
        key=["id"],
        max_bins=MAX_BINS,
    )
    models = {
        "cross_validated": cv.model,
        "binned": fit_binned_tree(train, BINNED_FEATURES, LABEL, MAX_DEPTH, MIN_INSTANCES, MAX_BINS),
        "exact": fit_exact_tree(train, TREE_FEATURES, LABEL, MAX_DEPTH, MIN_INSTANCES),
    }
    rows = []
    for name, tree in models.items():
        m = regression_metrics(tree.predict(validation), LABEL, "prediction").first()
        rows.append((name, m["rows"], m["rmse"], m["mae"], m["r2"]))
    split.unpersist()
    return spark.createDataFrame(
        rows, "variant string, validation_rows bigint, rmse double, mae double, r2 double"
    )


# ---------------------------------------------------------------------------
# Model diagnostics of the workflows
# ---------------------------------------------------------------------------


def trip_cv_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature in the cross-validated binned tree, with the
    tree's depth, node count and the chosen parameters on every row."""
    run = trip_cv_run(spark, data_dir)
    s = run.extra["summary"]
    p = run.extra["params"]
    imp = run.model.importances()
    rows = [
        (f, i + 1, float(v), s["depth"], s["nodes"], int(p["max_depth"]), int(p["min_instances"]))
        for i, (f, v) in enumerate(zip(run.model.features, imp))
    ]
    return spark.createDataFrame(
        rows,
        "feature string, position int, importance double, depth int, nodes bigint, "
        "max_depth int, min_instances int",
    )


def trip_cv_split_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation RMSE, MSE, MAE and R2 of the cross-validated binned tree
    (in-sample: the refit model has seen every training row)."""
    return trip_cv_run(spark, data_dir).metrics.select("split", "rows", "rmse", "mse", "mae", "r2")


def trip_binned_tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation metrics of the binned tree fitted on a random 80% of the
    cleaned trips parsed from raw CSV lines."""
    return trip_binned_run(spark, data_dir).metrics.select("split", "rows", "rmse", "mse", "mae", "r2")


def trip_exact_tree_lines_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten held-out trips of the raw-line exact-tree model, with features, actual
    duration and prediction."""
    return trip_exact_run(spark, data_dir).extra["preview"]


def fraud_logistic_ml_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted pieces of the balanced fraud classifier: Amount mean and sample
    deviation, then the intercept and 30 coefficients, as ``(term, value)``."""
    run = fraud_logistic_run(addressed_cards(spark, data_dir))
    rows = [("amount_mean", float(run.scaler.mean)), ("amount_stddev", float(run.scaler.stddev))]
    rows += [("intercept", float(run.model.intercept))]
    rows += [(f, float(w)) for f, w in zip(run.model.features, run.model.weights)]
    return spark.createDataFrame(rows, "term string, value double")


# Probability thresholds reported by the threshold report.
REPORT_THRESHOLDS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def fraud_threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the fraud class for the balanced logistic model
    on its test rows, at probability thresholds 0.1 .. 0.9 (probability above the
    threshold is fraud).  One aggregate computes the counts for every threshold."""
    weights, seed = ML_SPLIT
    _, split = balanced_cards(addressed_cards(spark, data_dir), weights, seed)
    model = fit_logistic(split.filter(F.col("split") == "train"), CARD_FEATURES, "Class", fit_intercept=True)
    scored = predict(split.filter(F.col("split") == "test"), model, 0.5, clip=False)
    y, p = F.col("Class"), F.col("probability")
    aggs = []
    for i, t in enumerate(REPORT_THRESHOLDS):
        aggs += [
            F.count(F.when((p > t) & (y == 1), 1)).alias(f"tp{i}"),
            F.count(F.when((p > t) & (y == 0), 1)).alias(f"fp{i}"),
            F.count(F.when((p <= t) & (y == 1), 1)).alias(f"fn{i}"),
        ]
    r = scored.agg(*aggs).first()
    split.unpersist()
    rows = []
    for i, t in enumerate(REPORT_THRESHOLDS):
        tp, fp, fn = r[f"tp{i}"], r[f"fp{i}"], r[f"fn{i}"]
        precision = tp / (tp + fp) if tp + fp else 0.0
        recall = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        rows.append((float(t), int(tp + fp), float(precision), float(recall), float(f1)))
    return spark.createDataFrame(
        rows, "threshold double, predicted_positive bigint, precision double, recall double, f1 double"
    )

