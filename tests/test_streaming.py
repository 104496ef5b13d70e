"""Streaming jobs: restarts neither lose nor repeat rows, and the final result
equals the batch job over the same rows."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridgeway.operators.cleaning import remove_outliers
from ridgeway.operators.features import complete_trips, with_trip_features
from ridgeway.operators.trees import fit_exact_tree
from ridgeway.plans import card
from ridgeway.plans.trip import score_requests
from ridgeway.sources.csv_lines import card_line_records, quarantined_records, trip_line_records, valid_records
from ridgeway.sources.tables import (
    CARD_TRANSACTIONS_SCHEMA,
    CSV_LINES_SCHEMA,
    TAXI_TRIPS_SCHEMA,
    TRIP_REQUESTS_SCHEMA,
)
from ridgeway.streaming import jobs
from ridgeway.streaming.jobs import (
    card_screen_query,
    line_ingest_query,
    request_scoring_query,
    trip_error_query,
    trip_feature_query,
)
from ridgeway.streaming.sinks import arriving_files, latest_batch, read_batches, write_batch


def _land(table: pa.Table, folder: str, name: str, parts: list[slice]) -> list[str]:
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(part.start, part.stop - part.start), path)
        paths.append(path)
    return paths


def _halves(n, k=4):
    step = (n + k - 1) // k
    return [slice(i, min(n, i + step)) for i in range(0, n, step)]


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_trip_features_survive_restart(spark, small_dir, scratch):
    table = pq.read_table(f"{small_dir}/taxi_trips.parquet")
    parts = _halves(table.num_rows)
    landing = os.path.join(scratch, "landing")
    _land(table, landing, "taxi_trips", parts[:2])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    source = arriving_files(spark, landing, "taxi_trips*.parquet", TAXI_TRIPS_SCHEMA)
    trip_feature_query(source, out, ckpt).awaitTermination()
    # more files arrive while the job is down; the restart resumes from the checkpoint
    for i, part in enumerate(parts[2:], start=2):
        pq.write_table(table.slice(part.start, part.stop - part.start), os.path.join(landing, f"taxi_trips-{i:03d}.parquet"))
    source = arriving_files(spark, landing, "taxi_trips*.parquet", TAXI_TRIPS_SCHEMA)
    trip_feature_query(source, out, ckpt).awaitTermination()
    got = spark.read.parquet(out).select("id", "hour", "weekday", "month", "day_of_year", "distance_km")
    batch = with_trip_features(spark.read.parquet(f"{small_dir}/taxi_trips.parquet")).select(
        "id", "hour", "weekday", "month", "day_of_year", "distance_km"
    )
    assert got.count() == table.num_rows
    assert _bag(got) == _bag(batch)


def test_card_screening_splits_rows_and_survives_restart(spark, odd_dir, scratch):
    table = pq.read_table(f"{odd_dir}/card_transactions.parquet")
    parts = _halves(table.num_rows, 3)
    landing = os.path.join(scratch, "landing")
    _land(table, landing, "card_transactions", parts[:1])
    scored, rejected, ckpt = (os.path.join(scratch, x) for x in ("scored", "rejected", "ckpt"))
    src = arriving_files(spark, landing, "card_transactions*.parquet", CARD_TRANSACTIONS_SCHEMA)
    card_screen_query(src, scored, rejected, ckpt).awaitTermination()
    for i, part in enumerate(parts[1:], start=1):
        pq.write_table(table.slice(part.start, part.stop - part.start), os.path.join(landing, f"card_transactions-{i:03d}.parquet"))
    src = arriving_files(spark, landing, "card_transactions*.parquet", CARD_TRANSACTIONS_SCHEMA)
    card_screen_query(src, scored, rejected, ckpt).awaitTermination()
    out = read_batches(spark, scored, "Time double, Amount double, Class int, margin double, probability double, prediction int")
    side = read_batches(spark, rejected, CARD_TRANSACTIONS_SCHEMA)
    assert out.count() + side.count() == table.num_rows
    assert out.filter(F.col("Class").isNull() | ~F.col("Class").isin(0, 1)).count() == 0


def test_replayed_batch_replaces_its_own_output(spark, scratch):
    path = os.path.join(scratch, "t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(df, path, 0)
    write_batch(df, path, 1)
    write_batch(df, path, 1)
    assert sorted(r["x"] for r in read_batches(spark, path, "x int").collect()) == [1, 1, 2, 2]


def _reordered_lines(table: pa.Table) -> list[pa.Table]:
    """The line table cut into pieces, the header lines of every file moved to the
    last piece so that data lines arrive before their file's header."""
    header = pa.compute.equal(table["line_no"], 0)
    heads = table.filter(header)
    body = table.filter(pa.compute.invert(header))
    n = body.num_rows
    cut = [body.slice(0, n // 3), body.slice(n // 3, n // 3), body.slice(2 * (n // 3))]
    return cut + [heads]


@pytest.mark.parametrize("one_run", [False, True])
@pytest.mark.parametrize("kind", ["card", "trip"])
def test_line_ingest_holds_lines_until_header_and_restarts(spark, medium_dir, scratch, kind, one_run):
    name = "card_csv_lines" if kind == "card" else "trip_csv_lines"
    classify = card_line_records if kind == "card" else trip_line_records
    table = pq.read_table(f"{medium_dir}/{name}.parquet")
    if kind == "trip":
        table = table.filter(pa.compute.starts_with(table["source_file"], "train-"))
    pieces = _reordered_lines(table)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    folder, ckpt = os.path.join(scratch, "ingest"), os.path.join(scratch, "ckpt")
    if one_run:
        # every piece is present at the start and becomes its own micro-batch
        for i, piece in enumerate(pieces):
            pq.write_table(piece, os.path.join(landing, f"{name}-{i:03d}.parquet"))
        src = arriving_files(spark, landing, f"{name}*.parquet", CSV_LINES_SCHEMA, files_per_batch=1)
        line_ingest_query(src, classify, folder, ckpt).awaitTermination()
    else:
        # pieces arrive while the job is stopped; each restart resumes from the checkpoint
        for i, piece in enumerate(pieces):
            pq.write_table(piece, os.path.join(landing, f"{name}-{i:03d}.parquet"))
            src = arriving_files(spark, landing, f"{name}*.parquet", CSV_LINES_SCHEMA)
            line_ingest_query(src, classify, folder, ckpt).awaitTermination()
    lines = spark.read.parquet(f"{medium_dir}/{name}.parquet")
    if kind == "trip":
        lines = lines.filter(F.col("source_file").startswith("train-"))
    expected = valid_records(classify(lines))
    valid_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in expected.schema.fields)
    got = read_batches(spark, f"{folder}/valid", valid_schema)
    assert got.count() == expected.count()
    assert _bag(got.select("source_file", "line_no")) == _bag(expected.select("source_file", "line_no"))
    quarantined = read_batches(spark, f"{folder}/quarantine", "source_file string, line_no bigint, line string, reason string")
    expected_bad = quarantined_records(classify(lines))
    assert _bag(quarantined.select("source_file", "line_no")) == _bag(expected_bad.select("source_file", "line_no"))


def test_request_scoring_stream_gives_one_row_per_request(spark, small_dir, scratch):
    trips = with_trip_features(spark.read.parquet(f"{small_dir}/taxi_trips.parquet")).dropna()
    tree = fit_exact_tree(trips, ["hour", "distance_km"], "trip_duration", max_depth=2, min_instances=5)
    table = pq.read_table(f"{small_dir}/trip_requests.parquet")
    landing = os.path.join(scratch, "landing")
    _land(table, landing, "trip_requests", _halves(table.num_rows, 2))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    src = arriving_files(spark, landing, "trip_requests*.parquet", TRIP_REQUESTS_SCHEMA)
    request_scoring_query(src, tree, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    batch = score_requests(spark.read.parquet(f"{small_dir}/trip_requests.parquet"), tree)
    assert got.count() == table.num_rows
    assert _bag(got.select("id", "trip_duration")) == _bag(batch)


def test_daily_errors_count_each_trip_once(spark, small_dir, scratch):
    """Trips in another order, repeated across files and with a stop in between, give the same days."""
    table = pq.read_table(f"{small_dir}/taxi_trips.parquet")
    rows = complete_trips(spark.read.parquet(f"{small_dir}/taxi_trips.parquet"))
    kept, fences = remove_outliers(with_trip_features(rows, "monday0"), ["distance_km", "trip_duration"])
    tree = fit_exact_tree(kept, ["hour", "distance_km"], "trip_duration", max_depth=2, min_instances=5)
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "out", "ckpt"))
    order = table.take(pa.array(sorted(range(table.num_rows), key=lambda i: i * 7919 % 1009)))
    half = table.num_rows // 2
    for i, part in enumerate((slice(0, half + 90), slice(half, table.num_rows))):
        os.makedirs(landing, exist_ok=True)
        pq.write_table(order.slice(part.start, part.stop - part.start), f"{landing}/taxi_trips-{i}.parquet")
        source = arriving_files(spark, landing, "taxi_trips*.parquet", TAXI_TRIPS_SCHEMA)
        trip_error_query(source, tree, fences, out, ckpt).awaitTermination()
    schema = "day date, trips bigint, outliers bigint, rmse double, mae double, bias double"
    found = latest_batch(spark, out, schema).toPandas().set_index("day").sort_index()
    trips = tree.predict(with_trip_features(rows, "monday0")).toPandas().drop_duplicates("id")
    trips["inside"] = trips["distance_km"].between(fences[0].lower, fences[0].upper) & trips["trip_duration"].between(fences[1].lower, fences[1].upper)
    days = trips.groupby(trips["pickup_datetime"].dt.date)
    error = (trips["prediction"] - trips["trip_duration"]).where(trips["inside"]).groupby(trips["pickup_datetime"].dt.date)
    assert found["trips"].tolist() == days.size().tolist()
    assert found["outliers"].tolist() == (days.size() - days["inside"].sum()).tolist()
    assert found["bias"].tolist() == pytest.approx(error.mean().tolist(), nan_ok=True)
    assert found["rmse"].tolist() == pytest.approx((error.apply(lambda e: (e**2).mean()) ** 0.5).tolist(), nan_ok=True)


def test_training_lines_of_the_error_stream_are_parsed_once(spark, small_dir, monkeypatch):
    kept = []

    def watched(rows, *args):
        kept.append((rows, rows.storageLevel.useMemory))
        return remove_outliers(rows, *args)

    monkeypatch.setattr(jobs, "remove_outliers", watched)
    assert jobs.trip_error_stream(spark, small_dir).count() > 0
    assert [in_memory for _, in_memory in kept] == [True]
    assert not kept[0][0].storageLevel.useMemory
