"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridgeway.session import fresh_path

# Folders that this process wrote and may delete again.
_own_folders: set[str] = set()
# Tells Spark to delete a query's shuffle files as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared work folder and read it back.

    This ends the lineage: a lost executor costs a reread, not a recomputation.  What the
    executors shuffled for the table is deleted once it is written.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    _own_folders.add(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`written` returned, once nothing reads them any more."""
    for table in tables:
        # Folders have unique names, while Spark may write the way to them differently.
        read = {file.split("/")[-2] for file in table.inputFiles()}
        for path in [p for p in _own_folders if p.split("/")[-1] in read]:
            folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
            _own_folders.remove(path)
