"""Streaming sources and exactly-once sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
# Spark skips files older than this beside the newest one; by default, those of last week.
OLDEST_FILE = "36500d"


def arriving_files(
    spark: SparkSession, folder: str, pattern: str, schema: str, files_per_batch: int = 64
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream.

    ``pattern`` matches files, or tables that are folders of files; their parts may land over
    time.  Files are taken oldest first, at most ``files_per_batch`` per micro-batch, which
    bounds the size of a batch; the file source records which files each batch
    read, so a restart resumes exactly where the last committed batch ended.  A file
    counts however old it is when it lands.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", OLDEST_FILE)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_files(df: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to Parquet files in ``output``.

    The file sink commits each batch in its own log, so readers of ``output`` see
    every batch exactly once even if the query stopped half-way through one.
    """
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(output)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``path`` as partition ``batch_id``.

    Dynamic partition overwrite replaces only that batch's partition, so a batch
    replayed after a failure replaces its own earlier attempt instead of adding
    rows twice.
    """
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def fan_out(
    df: DataFrame,
    outputs: Mapping[str, Callable[[DataFrame, int], DataFrame]],
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run a stream whose every micro-batch feeds several tables.

    ``outputs`` maps a folder to a function of ``(batch, batch_id)`` returning the
    rows for it.  Each batch is persisted while its outputs are written, and each
    output is written with :func:`write_batch`, which makes the whole stream
    exactly-once per folder.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for path, make in outputs.items():
                write_batch(make(batch, batch_id), path, batch_id)
        finally:
            batch.unpersist()

    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_batches(
    spark: SparkSession,
    path: str,
    schema: str,
    before: int | None = None,
    upto: int | None = None,
) -> DataFrame:
    """Rows written by :func:`write_batch` under ``path`` (none if nothing was written
    yet), optionally only those of batches ``< before`` or ``<= upto``; the batch
    column is dropped.  The filter on the partition column prunes whole folders."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path)
    if before is not None:
        df = df.filter(F.col(BATCH_COLUMN) < before)
    if upto is not None:
        df = df.filter(F.col(BATCH_COLUMN) <= upto)
    return df.drop(BATCH_COLUMN)


def latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that the newest batch wrote under ``path`` with :func:`write_batch`."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(path)
    newest = df.agg(F.max(BATCH_COLUMN)).first()[0]
    return df.where(F.col(BATCH_COLUMN) == F.lit(newest)).drop(BATCH_COLUMN)
