"""Trip durations predicted with a view of the traffic just before pickup."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridgeway.operators.features import TREE_FEATURES
from ridgeway.operators.metrics import regression_metrics
from ridgeway.operators.trees import fit_binned_tree, score_by_id
from ridgeway.plans.trip import (
    LABEL,
    MAX_BINS,
    MAX_DEPTH,
    MIN_INSTANCES,
    REQUESTS_TABLE,
    TRIP_COLUMNS,
    TRIPS_TABLE,
    cleaned_trips,
    featurised,
    split_rows,
)
from ridgeway.sources.outputs import RunOutput, job_folder
from ridgeway.sources.tables import read_table

HOUR = 3_600_000_000
TRAFFIC_FEATURES = ["recent_trips", "recent_speed_kmh"]


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds since 1970 of a time without a zone, whatever the session's zone."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (days * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def recent_traffic(finished: DataFrame, pickups: DataFrame) -> DataFrame:
    """``recent_trips`` and ``recent_speed_kmh`` for each distinct time in ``pickups``.

    ``finished`` has ``pickup_datetime``, ``dropoff_datetime`` and ``distance_km``.  What counts are trips
    that ended in the 60 minutes before a pickup: their number, and their distance over their
    hours (null without any).

    Each pickup looks at two points of a running total, now and an hour earlier.  Totals run within
    overlapping spans of two hours, one for each hour of pickups, so tasks share the work and
    each trip is copied once.
    """
    ended = wall_clock_micros(F.col("dropoff_datetime"))
    sums = {"trips": F.lit(1).cast("long"), "micros": ended - wall_clock_micros(F.col("pickup_datetime")), "km": F.col("distance_km")}
    events = finished.select(ended.alias("at"), *[c.alias(n) for n, c in sums.items()]).groupBy("at").agg(*[F.sum(n).alias(n) for n in sums])
    hour = F.floor(F.col("at") / HOUR)
    events = events.withColumn("span", F.explode(F.array(hour, hour + 1))).withColumn("asks", F.lit(None).cast("timestamp_ntz"))
    times = pickups.select(F.col("pickup_datetime").alias("asks")).where("asks IS NOT NULL").distinct()
    now = wall_clock_micros(F.col("asks"))
    asked = times.select("asks", F.floor(now / HOUR).alias("span"), F.explode(F.array(now, now - HOUR)).alias("at"))
    # At equal times a question comes first: trips ending at that moment do not count as before it.
    order = Window.partitionBy("span").orderBy("at", F.isnull("asks"))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = events.unionByName(asked, allowMissingColumns=True).select(
        "asks", "at", *[F.coalesce(F.sum(n).over(upto), F.lit(0)).alias(n) for n in sums]
    )
    change = {n: F.max_by(n, "at") - F.min_by(n, "at") for n in sums}
    found = running.where("asks IS NOT NULL").groupBy("asks").agg(*[c.alias(n) for n, c in change.items()])
    speed = F.when(F.col("trips") > 0, F.try_divide("km", F.col("micros") / HOUR))
    return found.select(F.col("asks").alias("pickup_datetime"), F.col("trips").alias("recent_trips"), speed.alias("recent_speed_kmh"))


def traffic_run(spark: SparkSession, data_dir: str, output: str | None = None) -> dict[str, DataFrame]:
    """Fit the binned tree with traffic features and score every request.

    Writes and returns ``predictions``, and ``metrics``: validation RMSE with and without the traffic.
    """
    out = RunOutput(spark, job_folder(spark, "trip-traffic-predictions", output))
    cleaned = cleaned_trips(read_table(spark, data_dir, TRIPS_TABLE, [*TRIP_COLUMNS, "dropoff_datetime"]))
    requests = featurised(read_table(spark, data_dir, REQUESTS_TABLE))
    finished = cleaned.where("dropoff_datetime > pickup_datetime").dropDuplicates(["id"])
    pickups = cleaned.select("pickup_datetime").union(requests.select("pickup_datetime"))
    traffic = out.table("traffic", recent_traffic(finished, pickups))

    known = F.coalesce("recent_speed_kmh", F.lit(0.0))
    rows = cleaned.join(traffic, "pickup_datetime").withColumn("recent_speed_kmh", known)
    rows = split_rows(rows.select("id", *TREE_FEATURES, *TRAFFIC_FEATURES, LABEL)).persist(StorageLevel.MEMORY_AND_DISK)
    train, validation = (rows.where(F.col("split") == part) for part in ("train", "validation"))
    report = []
    for name, features in (("without traffic", TREE_FEATURES), ("with traffic", [*TREE_FEATURES, *TRAFFIC_FEATURES])):
        tree = fit_binned_tree(train, features, LABEL, MAX_DEPTH, MIN_INSTANCES, MAX_BINS)
        m = regression_metrics(tree.predict(validation), LABEL, "prediction").first()
        report.append((name, m["rows"], m["rmse"]))
    tree = fit_binned_tree(rows, [*TREE_FEATURES, *TRAFFIC_FEATURES], LABEL, MAX_DEPTH, MIN_INSTANCES, MAX_BINS)
    rows.unpersist()

    asked = requests.join(traffic, "pickup_datetime", "left")
    speed = F.when(F.col("pickup_datetime").isNotNull(), known)
    scored = score_by_id(asked.withColumn("seen", F.struct("id", *TRAFFIC_FEATURES)).withColumn("recent_speed_kmh", speed), tree, "seen", LABEL)
    tables = {
        "predictions": out.table("predictions", scored.select("seen.*", LABEL)),
        "metrics": out.table("metrics", spark.createDataFrame(report, "features string, rows bigint, rmse double")),
    }
    out.publish()
    return tables


def trip_traffic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's predicted duration, and the traffic that the prediction saw."""
    return traffic_run(spark, data_dir)["predictions"]
