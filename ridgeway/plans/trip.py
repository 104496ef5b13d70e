"""Trip-duration jobs over ``taxi_trips`` and ``trip_requests``: features,
cleaning, quartiles, exact and binned regression trees, and scoring."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeway.functions.calendar import calendar_columns
from ridgeway.operators.cleaning import keep_positive, present, remove_outliers
from ridgeway.operators.drift import distribution_gaps
from ridgeway.operators.features import (
    TREE_FEATURES,
    complete_trips,
    feature_vector,
    with_distance,
    with_trip_features,
)
from ridgeway.operators.metrics import regression_metrics
from ridgeway.operators.quantiles import approx_quantiles, exact_quantiles
from ridgeway.operators.sampling import assign_folds, random_split
from ridgeway.operators.splits import RangedRows, best_level_splits, split_candidates
from ridgeway.operators.stats import label_stats
from ridgeway.operators.trees import (
    RegressionTree,
    fit_binned_tree,
    fit_exact_tree,
    preview_predictions,
    score_by_id,
)
from ridgeway.operators.tuning import cross_validate_tree, parameter_grid
from ridgeway.sources.outputs import RunOutput, job_folder
from ridgeway.sources.tables import TRIP_COORDINATES, read_table

TRIPS_TABLE = "taxi_trips"
REQUESTS_TABLE = "trip_requests"
TRIP_COLUMNS = ["id", "vendor_id", "pickup_datetime", "passenger_count", *TRIP_COORDINATES, "trip_duration"]
REQUEST_COLUMNS = ["id", "pickup_datetime", "passenger_count", *TRIP_COORDINATES]
POSITIVE_COLUMNS = ["distance_km", "passenger_count", "trip_duration"]
# Fence order of the exact programs, and of the cross-validated program.
EXACT_FENCE_ORDER = ["distance_km", "trip_duration"]
APPROX_FENCE_ORDER = ["trip_duration", "distance_km"]
MAX_DEPTH = 5
MIN_INSTANCES = 5
MAX_BINS = 32
SPLIT_SEED = 42
FOLD_SEED = 42
FOLDS = 5
LABEL = "trip_duration"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIPS_TABLE, TRIP_COLUMNS)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS_TABLE, REQUEST_COLUMNS)


def featurised(df: DataFrame, weekday_coding: str = "monday0") -> DataFrame:
    return with_trip_features(df, weekday_coding)


def cleaned_trips(df: DataFrame) -> DataFrame:
    """Complete trips with their features, inside exact 1.5 IQR fences on distance,
    then duration.  The fences become literal filters, so re-reading the result is
    a plain filtered scan."""
    kept, _ = remove_outliers(featurised(complete_trips(df)), EXACT_FENCE_ORDER, "exact")
    return kept


def cleaned_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_trips(trips(spark, data_dir))


def trip_keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with positive distance, passenger count and duration."""
    df = keep_positive(with_distance(trips(spark, data_dir)), POSITIVE_COLUMNS)
    return df.select("id", "passenger_count", "trip_duration", "distance_km")


def trip_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of duration and distance over all trips."""
    return exact_quantiles(with_distance(trips(spark, data_dir)), ["trip_duration", "distance_km"], [0.25, 0.5, 0.75])


def trip_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quartiles of duration and distance (rank error up to 5% of rows)."""
    return approx_quantiles(with_distance(trips(spark, data_dir)), ["trip_duration", "distance_km"], [0.25, 0.75], 0.05)


def trip_outlier_fences_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two exact fences of the cleaning (distance, then duration) with rows in and kept."""
    base = with_distance(complete_trips(trips(spark, data_dir)))
    kept, fences = remove_outliers(base, EXACT_FENCE_ORDER, "exact")
    final = kept.count()
    rows = []
    for i, f in enumerate(fences):
        rows_kept = fences[i + 1].rows_in if i + 1 < len(fences) else final
        rows.append((i + 1, f.column, f.rows_in, f.q1, f.q3, f.lower, f.upper, rows_kept))
    return spark.createDataFrame(
        rows,
        "step int, column string, rows_in bigint, q1 double, q3 double, lower double, upper double, rows_kept bigint",
    )


def trip_outliers_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned training trips as id, ten-value feature vector and label."""
    return cleaned_trip_rows(spark, data_dir).select(
        "id", feature_vector(TREE_FEATURES), F.col(LABEL).cast("double").alias("label")
    )


def trip_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive trips inside sketched fences on duration, then distance."""
    base = keep_positive(with_distance(trips(spark, data_dir)), POSITIVE_COLUMNS)
    kept, _ = remove_outliers(base, APPROX_FENCE_ORDER, "approx")
    return kept.select("id", "trip_duration", "distance_km")


def trip_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step: input, complete, positive, distance and duration fences."""
    df = trips(spark, data_dir)
    complete = with_distance(complete_trips(df))
    positive = keep_positive(complete, POSITIVE_COLUMNS)
    kept, fences = remove_outliers(positive, EXACT_FENCE_ORDER, "exact")
    first = df.agg(
        F.count(F.lit(1)).alias("input"),
        F.count(F.when(present(df, ["pickup_datetime", *TRIP_COORDINATES]), 1)).alias("complete"),
    ).first()
    counts = [
        ("input", first["input"]),
        ("complete", first["complete"]),
        ("positive", fences[0].rows_in),
        ("distance_fence", fences[1].rows_in),
        ("duration_fence", kept.count()),
    ]
    rows = [(name, i + 1, n) for i, (name, n) in enumerate(counts)]
    return spark.createDataFrame(rows, "step string, position int, rows bigint")


def trip_fence_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by exact and sketched fences, in both column orders, on positive trips."""
    base = keep_positive(with_distance(trips(spark, data_dir)), POSITIVE_COLUMNS)
    rows = []
    for method in ("exact", "approx"):
        for order_name, order in (("distance_first", EXACT_FENCE_ORDER), ("duration_first", APPROX_FENCE_ORDER)):
            kept, fences = remove_outliers(base, order, method)
            rows.append((method, order_name, fences[0].rows_in, kept.count()))
    return spark.createDataFrame(rows, "method string, order string, rows_in bigint, rows_kept bigint")


def trip_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup hour, weekday in both codings, month and day of year."""
    ts = F.col("pickup_datetime")
    monday0 = calendar_columns(ts, "monday0")
    return trips(spark, data_dir).select(
        "id",
        monday0["hour"].alias("hour"),
        monday0["weekday"].alias("weekday_monday0"),
        calendar_columns(ts, "sunday1")["weekday"].alias("weekday_sunday1"),
        monday0["month"].alias("month"),
        monday0["day_of_year"].alias("day_of_year"),
    )


def trip_haversine_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance between pickup and dropoff of every trip."""
    return with_distance(trips(spark, data_dir)).select("id", "distance_km")


def trip_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete trip as a ten-value feature vector and its duration; nothing fenced."""
    return featurised(complete_trips(trips(spark, data_dir))).select(
        "id", feature_vector(TREE_FEATURES), F.col(LABEL).cast("double").alias("label")
    )


def trip_label_stats_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of duration per vendor."""
    return label_stats(trips(spark, data_dir), LABEL, ["vendor_id"]).select(
        "vendor_id",
        F.col("rows").cast("long").alias("rows"),
        F.col("mean").alias("mean_duration"),
        F.col("variance").alias("var_duration"),
    )


def trip_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every legal root split of the cleaned trips, with side sizes and weighted variance."""
    return split_candidates(cleaned_trip_rows(spark, data_dir), TREE_FEATURES, LABEL, MIN_INSTANCES).select(
        "feature", "position", "threshold", "left_rows", "right_rows", "score"
    )


def trip_best_root_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best exact root split of the cleaned trips."""
    rows = RangedRows(cleaned_trip_rows(spark, data_dir), TREE_FEATURES, LABEL)
    try:
        found = best_level_splits(rows, F.lit(1).cast("long"), {1: rows.mean}, MIN_INSTANCES) if rows.n else []
    finally:
        rows.unpersist()
    columns = ["feature", "position", "threshold", "left_rows", "right_rows", "score", "left_mean", "right_mean"]
    return spark.createDataFrame(
        [
            (r["feature"], *(int(r[c]) if c in ("position", "left_rows", "right_rows") else float(r[c]) for c in columns[1:]))
            for r in found
            if r["feature"] is not None
        ],
        "feature string, position int, threshold double, left_rows bigint, right_rows bigint, score double, "
        "left_mean double, right_mean double",
    )


def exact_tree(df: DataFrame) -> RegressionTree:
    return fit_exact_tree(df, TREE_FEATURES, LABEL, MAX_DEPTH, MIN_INSTANCES)


def trip_exact_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of the exact depth-5 regression tree grown on the cleaned trips."""
    return exact_tree(cleaned_trip_rows(spark, data_dir)).as_frame(spark)


def trip_exact_tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned trip's duration beside the exact tree's prediction."""
    rows = cleaned_trip_rows(spark, data_dir)
    tree = exact_tree(rows)
    return tree.predict(rows).select("id", F.col(LABEL).cast("double").alias("label"), "prediction")


def trip_exact_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample MSE, RMSE, MAE and R2 of the exact tree."""
    rows = cleaned_trip_rows(spark, data_dir)
    tree = exact_tree(rows)
    return regression_metrics(tree.predict(rows), LABEL, "prediction").select("rows", "mse", "rmse", "mae", "r2")


def trip_exact_tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity importance of the ten features in the exact tree."""
    return exact_tree(cleaned_trip_rows(spark, data_dir)).importances_frame(spark)


def trip_exact_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, node and leaf counts, feature count and parameters of the exact tree."""
    tree = exact_tree(cleaned_trip_rows(spark, data_dir))
    s = tree.summary()
    return spark.createDataFrame(
        [(s["depth"], s["nodes"], s["leaves"], s["features"], MAX_DEPTH, MIN_INSTANCES)],
        "depth int, nodes bigint, leaves bigint, features int, max_depth int, min_instances int",
    )


def trip_binned_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node table of a binned regression tree (32 bins, depth 5, 5 rows per child)."""
    tree = fit_binned_tree(cleaned_trip_rows(spark, data_dir), TREE_FEATURES, LABEL, MAX_DEPTH, MIN_INSTANCES, MAX_BINS)
    return tree.as_frame(spark)


def trip_tree_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold RMSE of the binned tree under five-fold cross-validation."""
    result = cross_validate_tree(
        cleaned_trip_rows(spark, data_dir),
        TREE_FEATURES,
        LABEL,
        grid=[{"max_depth": MAX_DEPTH, "min_instances": MIN_INSTANCES}],
        folds=FOLDS,
        seed=FOLD_SEED,
        key=["id"],
        max_bins=MAX_BINS,
    )
    return result.fold_metrics


# Depths and least leaf sizes searched by the grid search.
GRID_DEPTHS = [3, 5, 7]
GRID_MIN_INSTANCES = [5, 50]


def trip_tree_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE of binned trees over a grid of depths and least leaf sizes on
    the cleaned trips, with the chosen point marked."""
    result = cross_validate_tree(
        cleaned_trip_rows(spark, data_dir),
        TREE_FEATURES,
        LABEL,
        grid=parameter_grid(max_depth=GRID_DEPTHS, min_instances=GRID_MIN_INSTANCES),
        folds=FOLDS,
        seed=FOLD_SEED,
        key=["id"],
        max_bins=MAX_BINS,
    )
    return result.grid_frame(spark)


def split_rows(df: DataFrame) -> DataFrame:
    """About 80% ``train`` and 20% ``validation``, drawn from the trip id."""
    return random_split(df, [0.8, 0.2], ["train", "validation"], SPLIT_SEED, key=["id"])


def trip_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned trip labelled train or validation at random (80/20)."""
    return split_rows(cleaned_trip_rows(spark, data_dir)).select("id", "split")


def trip_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned trip given one of five folds at random."""
    return assign_folds(cleaned_trip_rows(spark, data_dir), FOLDS, FOLD_SEED, key=["id"]).select("id", "fold")


def holdout_tree(spark: SparkSession, data_dir: str) -> tuple[DataFrame, RegressionTree]:
    rows = split_rows(cleaned_trip_rows(spark, data_dir))
    tree = exact_tree(rows.filter(F.col("split") == "train"))
    return rows, tree


def trip_prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten held-out trips with features, actual duration and the exact tree's prediction."""
    rows, tree = holdout_tree(spark, data_dir)
    return preview_predictions(rows.filter(F.col("split") == "validation"), tree, LABEL, 10, ["id", LABEL])


def trip_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation metrics of the exact tree grown on a random 80%."""
    rows, tree = holdout_tree(spark, data_dir)
    return regression_metrics(tree.predict(rows), LABEL, "prediction", by=["split"]).select(
        "split", "rows", "mse", "rmse", "mae", "r2"
    )


def trip_exact_tree_error_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation RMSE, MAE and R2 of the exact tree (grown on a random 80%) per
    vendor; partial aggregates per task keep a vendor holding many trips cheap."""
    rows, tree = holdout_tree(spark, data_dir)
    validation = tree.predict(rows.filter(F.col("split") == "validation"))
    return regression_metrics(validation, LABEL, "prediction", by=["vendor_id"]).select(
        "vendor_id", "rows", "rmse", "mae", "r2"
    )


def score_requests(df: DataFrame, tree: RegressionTree, weekday_coding: str = "monday0") -> DataFrame:
    """One prediction per request, none filtered; null when a feature is missing."""
    return score_by_id(with_trip_features(df, weekday_coding), tree, "id", LABEL)


def trip_request_predictions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every request scored by the exact tree, written as CSV ``id,trip_duration`` and read back.

    The predictions of the newest complete run replace earlier ones (see
    :class:`ridgeway.sources.outputs.RunOutput`).
    """
    tree = exact_tree(cleaned_trip_rows(spark, data_dir))
    out = RunOutput(spark, job_folder(spark, "trip-request-predictions", output))
    written = out.predictions(score_requests(requests(spark, data_dir), tree), "id", LABEL)
    out.publish()
    return written


def trip_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the requests' distribution of each model feature is from the training trips'."""
    gaps = distribution_gaps(featurised(trips(spark, data_dir)), featurised(requests(spark, data_dir)), TREE_FEATURES)
    return gaps.withColumnsRenamed({"column": "feature", "left_rows": "trip_rows", "right_rows": "request_rows"})


def trip_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the exact tree on each month's trips, when fences and tree know only earlier ones.

    The featurised trips are read once and kept; each month's training set is a filter on them.
    """
    month = F.trunc("pickup_datetime", "month").alias("pickup_month")
    rows = featurised(complete_trips(trips(spark, data_dir))).select(month, *TREE_FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    report = []
    try:
        months = sorted(r["pickup_month"] for r in rows.select("pickup_month").distinct().collect())
        for start in months[1:]:
            kept, fences = remove_outliers(rows.where(F.col("pickup_month") < F.lit(start)), EXACT_FENCE_ORDER, "exact")
            validation = rows.where(F.col("pickup_month") == F.lit(start))
            for fence in fences:
                validation = validation.where(fence.keep())
            tree = exact_tree(kept)
            m = regression_metrics(tree.predict(validation), LABEL, "prediction").first()
            report.append((start, tree.node(1).rows, m["rows"], m["rmse"], m["mae"], m["r2"]))
    finally:
        rows.unpersist()
    return spark.createDataFrame(report, "month date, train_rows bigint, validation_rows bigint, rmse double, mae double, r2 double")
