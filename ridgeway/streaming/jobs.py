"""Streaming versions of the jobs.

Each library function takes the arriving rows (a streaming DataFrame) and the
folders to write, and returns the running query.  The ``(spark, data_dir)``
functions at the end run one over a data folder until all present files are
processed, in fresh folders under the session's checkpoint folder, and read the
result back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeway.operators.cleaning import Fence, present, remove_outliers
from ridgeway.operators.features import TREE_FEATURES, complete_trips, with_trip_features
from ridgeway.operators.trees import RegressionTree
from ridgeway.plans.card import screened
from ridgeway.plans.lines import TRAIN_PREFIX, TRIP_LINES_TABLE, TRIP_PARSED_COLUMNS, line_table, training_lines
from ridgeway.plans.trip import EXACT_FENCE_ORDER, LABEL, cleaned_trip_rows, exact_tree, score_requests
from ridgeway.session import fresh_path, join_small
from ridgeway.sources.csv_lines import (
    card_line_records,
    file_headers,
    quarantined_records,
    trip_line_records,
    valid_records,
)
from ridgeway.sources.tables import (
    CARD_COLUMNS,
    CARD_TRANSACTIONS_SCHEMA,
    CSV_LINES_SCHEMA,
    TAXI_TRIPS_SCHEMA,
    TRIP_REQUESTS_SCHEMA,
)
from ridgeway.streaming.sinks import (
    append_files,
    arriving_files,
    fan_out,
    latest_batch,
    read_batches,
    write_batch,
)

QUARANTINE_SCHEMA = "source_file string, line_no bigint, line string, reason string"


# ---------------------------------------------------------------------------
# Stateless streams
# ---------------------------------------------------------------------------


def trip_feature_query(trips: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each arriving trip's calendar features and distance to ``output``.

    Every row counts however late it is: nothing is aggregated by time, so no
    watermark is needed and no row is dropped.
    """
    featured = with_trip_features(trips, "monday0").select(
        "id", "hour", "weekday", "month", "day_of_year", "distance_km"
    )
    return append_files(featured, output, checkpoint, available_now)


def card_screen_query(
    cards: DataFrame, scored_output: str, rejected_output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score arriving card payments with the fixed screening rule.

    Complete rows with class 0 or 1 go to ``scored_output``; the others to
    ``rejected_output`` as they came.
    """
    ok = present(cards, CARD_COLUMNS) & F.col("Class").isin(0, 1)

    def scored(batch: DataFrame, _: int) -> DataFrame:
        return screened(batch.filter(ok)).select(
            "Time", "Amount", "Class", "margin", "probability", F.col("prediction").cast("int")
        )

    def rejected(batch: DataFrame, _: int) -> DataFrame:
        return batch.filter(~F.coalesce(ok, F.lit(False)))

    return fan_out(cards, {scored_output: scored, rejected_output: rejected}, checkpoint, available_now)


def request_scoring_query(
    requests: DataFrame, tree: RegressionTree, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Score arriving trip requests with a tree fitted beforehand; one row per request."""
    return append_files(score_requests(requests, tree, "monday0"), output, checkpoint, available_now)


def trip_error_query(
    trips: DataFrame, tree: RegressionTree, fences: Sequence[Fence], output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the error of a fitted tree for each pickup day while finished trips arrive.

    Rows with one id are one trip and count once.  No trip is too late to count, so the ids
    seen are kept as state without end; for long streams, choose Spark's RocksDB state store,
    which keeps them on disk.  Every batch writes the whole table of days, which is small, to
    ``output``; :func:`latest_batch` reads the newest.
    """
    inside = F.lit(True)
    for fence in fences:
        inside = inside & fence.keep()
    once = complete_trips(trips).dropDuplicates(["id"])
    error = F.when(F.col("inside"), F.col("prediction") - F.col("trip_duration"))
    daily = (
        tree.predict(with_trip_features(once, "monday0"))
        .withColumn("inside", inside)
        .groupBy(F.to_date("pickup_datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(~F.col("inside")).alias("outliers"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
        )
    )
    writer = daily.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: write_batch(batch, output, batch_id))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------------------
# Raw CSV lines
# ---------------------------------------------------------------------------


def line_ingest_query(
    lines: DataFrame,
    classify: Callable[[DataFrame, DataFrame], DataFrame],
    folder: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest arriving CSV lines into ``folder/valid`` and ``folder/quarantine``.

    A line is checked as soon as its file's header (line 0) is known: header
    copies are dropped, the rest parsed or quarantined by ``classify(lines,
    headers)``.  Lines that arrive before their file's header wait in
    ``folder/pending`` and are checked in the batch that brings the header;
    :func:`ingested_lines` shows the result for files whose header never came.  Every
    table is written per batch with :func:`write_batch`, so a replayed batch
    replaces its own output and a restart neither loses nor repeats a line.
    """
    headers_path = f"{folder}/headers"
    pending_path = f"{folder}/pending"
    valid_path = f"{folder}/valid"
    quarantine_path = f"{folder}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            arrived = file_headers(batch)
            write_batch(arrived, headers_path, batch_id)
            headers = read_batches(spark, headers_path, "source_file string, line string", upto=batch_id)
            header_files = headers.select("source_file")
            ready = join_small(batch, header_files, "source_file", "left_semi")
            if not arrived.isEmpty():
                pending = read_batches(spark, pending_path, CSV_LINES_SCHEMA, before=batch_id)
                ready = ready.unionByName(join_small(pending, arrived.select("source_file"), "source_file", "left_semi"))
            early = join_small(batch, header_files, "source_file", "left_anti")
            records = classify(ready, headers).persist()
            write_batch(valid_records(records), valid_path, batch_id)
            write_batch(quarantined_records(records), quarantine_path, batch_id)
            write_batch(early, pending_path, batch_id)
            records.unpersist()
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_lines(
    spark: SparkSession, classify: Callable[[DataFrame, DataFrame], DataFrame], folder: str, valid_schema: str
) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined lines of all input so far, as the batch job would find them.

    Lines still waiting for their file's header are checked on reading, as lines of a file
    without one.  Nothing is written, so a header that comes later still counts.
    """
    headers = read_batches(spark, f"{folder}/headers", "source_file string, line string")
    pending = read_batches(spark, f"{folder}/pending", CSV_LINES_SCHEMA)
    waiting = classify(join_small(pending, headers.select("source_file"), "source_file", "left_anti"), headers)
    valid = read_batches(spark, f"{folder}/valid", valid_schema)
    quarantine = read_batches(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
    return valid.unionByName(valid_records(waiting)), quarantine.unionByName(quarantined_records(waiting))


# ---------------------------------------------------------------------------
# Runs over a data folder
# ---------------------------------------------------------------------------


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def trip_feature_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurise taxi trips as their files arrive; the appended rows, read back."""
    out, ckpt = fresh_path(spark, "trip-feature-stream"), fresh_path(spark, "trip-feature-stream-ckpt")
    source = arriving_files(spark, data_dir, "taxi_trips*.parquet", TAXI_TRIPS_SCHEMA)
    _await(trip_feature_query(source, out, ckpt))
    return spark.read.parquet(out).select("id", "hour", "weekday", "month", "day_of_year", "distance_km")


def card_rule_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score card payments with the screening rule as their files arrive; scored rows read back."""
    base = fresh_path(spark, "card-rule-score-stream")
    scored, rejected = f"{base}/scored", f"{base}/rejected"
    source = arriving_files(spark, data_dir, "card_transactions*.parquet", CARD_TRANSACTIONS_SCHEMA)
    _await(card_screen_query(source, scored, rejected, f"{base}/checkpoint"))
    return read_batches(
        spark,
        scored,
        "Time double, Amount double, Class int, margin double, probability double, prediction int",
    )


def card_lines_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest card CSV lines as they arrive; the parsed valid lines, read back."""
    base = fresh_path(spark, "card-lines-ingest")
    source = arriving_files(spark, data_dir, "card_csv_lines*.parquet", CSV_LINES_SCHEMA)
    _await(line_ingest_query(source, card_line_records, base, f"{base}/checkpoint"))
    schema = "source_file string, line_no bigint, label double, features array<double>"
    return ingested_lines(spark, card_line_records, base, schema)[0]


def trip_lines_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest training-layout trip CSV lines as they arrive; the parsed valid lines, read back."""
    base = fresh_path(spark, "trip-lines-ingest")
    source = arriving_files(spark, data_dir, "trip_csv_lines*.parquet", CSV_LINES_SCHEMA).filter(
        F.col("source_file").startswith(TRAIN_PREFIX)
    )
    _await(line_ingest_query(source, trip_line_records, base, f"{base}/checkpoint"))
    schema = (
        "source_file string, line_no bigint, id string, pickup_datetime timestamp_ntz, passenger_count int, "
        "pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double, "
        "trip_duration double, hour int, weekday int, month int, day_of_year int, distance_km double"
    )
    return ingested_lines(spark, trip_line_records, base, schema)[0].select(*TRIP_PARSED_COLUMNS)


def trip_request_stream_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score trip requests as they arrive with an exact tree trained in batch beforehand."""
    tree = exact_tree(cleaned_trip_rows(spark, data_dir))
    out, ckpt = fresh_path(spark, "trip-request-stream"), fresh_path(spark, "trip-request-stream-ckpt")
    source = arriving_files(spark, data_dir, "trip_requests*.parquet", TRIP_REQUESTS_SCHEMA)
    _await(request_scoring_query(source, tree, out, ckpt))
    return spark.read.parquet(out).select("id", "trip_duration")


def trip_error_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error of the exact tree, grown on the training CSV lines, on trips as they arrive."""
    lines = training_lines(line_table(spark, data_dir, TRIP_LINES_TABLE))
    # The fences and the tree read the rows many times; parsing them costs more than keeping them.
    rows = valid_records(trip_line_records(lines)).select(*TREE_FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept, fences = remove_outliers(rows, EXACT_FENCE_ORDER, "exact")
        tree = exact_tree(kept)
    finally:
        rows.unpersist()
    base = fresh_path(spark, "trip-error-stream")
    source = arriving_files(spark, data_dir, "taxi_trips*.parquet", TAXI_TRIPS_SCHEMA)
    _await(trip_error_query(source, tree, fences, f"{base}/days", f"{base}/checkpoint"))
    return latest_batch(spark, f"{base}/days", "day date, trips bigint, outliers bigint, rmse double, mae double, bias double")
