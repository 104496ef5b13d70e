"""The Parquet tables the jobs read, and their column lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Card payments: seconds since the first payment, 28 anonymised components, the
# amount and the 0/1 fraud class, in file order.
CARD_COMPONENTS = [f"V{i}" for i in range(1, 29)]
CARD_FEATURES = ["Time", *CARD_COMPONENTS, "Amount"]
CARD_COLUMNS = [*CARD_FEATURES, "Class"]

# Pick-up and drop-off fixes in degrees, longitude first.
TRIP_COORDINATES = [
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table ``name`` from ``base_dir``, keeping only ``columns`` when given.

    Selecting early lets the Parquet scan read just those columns.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


# A row's place in its table, where no column identifies it.
ROW_ADDRESS = "row_address"


def with_row_address(df: DataFrame, name: str = ROW_ADDRESS) -> DataFrame:
    """Add each row's file name and its number in that file.

    Parquet files tell both, however they are split among tasks, so this serves as a key
    for repeatable draws even where rows repeat.  ``df`` must be a Parquet table that has
    only been filtered or had columns selected.  Files of one table need different names,
    which is what Spark gives them.
    """
    return df.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias(name))


# Declared layouts of the tables, for streaming reads (which do not infer).
TAXI_TRIPS_SCHEMA = (
    "id string, vendor_id int, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "passenger_count int, pickup_longitude double, pickup_latitude double, "
    "dropoff_longitude double, dropoff_latitude double, store_and_fwd_flag string, trip_duration int"
)
TRIP_REQUESTS_SCHEMA = (
    "id string, vendor_id int, pickup_datetime timestamp_ntz, passenger_count int, "
    "pickup_longitude double, pickup_latitude double, dropoff_longitude double, "
    "dropoff_latitude double, store_and_fwd_flag string"
)
CARD_TRANSACTIONS_SCHEMA = ", ".join(f"{c} double" for c in CARD_FEATURES) + ", Class int"
CSV_LINES_SCHEMA = "source_file string, line_no bigint, line string"
