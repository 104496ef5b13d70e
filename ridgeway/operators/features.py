"""Trip feature engineering shared by the trip-duration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.functions.calendar import calendar_columns
from ridgeway.functions.geo import haversine_km
from ridgeway.operators.cleaning import present
from ridgeway.sources.tables import TRIP_COORDINATES

# Feature order of the exact-tree program: calendar parts, passengers, the four
# coordinates, then the haversine distance.
TREE_FEATURES = [
    "hour",
    "weekday",
    "month",
    "day_of_year",
    "passenger_count",
    *TRIP_COORDINATES,
    "distance_km",
]
# The binned-tree program leaves the distance out.
BINNED_FEATURES = TREE_FEATURES[:-1]
# Feature order of the cross-validated program (weekday coded Sunday 1 .. Saturday 7).
CV_FEATURES = [
    *TRIP_COORDINATES,
    "day_of_year",
    "weekday",
    "hour",
    "month",
    "distance_km",
    "passenger_count",
]


def select_features(
    columns,
    label: str | None = None,
    prefix: str | None = None,
    include=(),
    exclude=(),
) -> list[str]:
    """Feature column names, in table order.

    ``columns`` is a DataFrame or a list of names.  With ``prefix`` only names
    starting with it are taken; otherwise every column but ``label``.  ``include``
    adds names (kept in table order), ``exclude`` removes them.
    """
    names = list(columns.columns) if isinstance(columns, DataFrame) else list(columns)
    if prefix is not None:
        picked = [c for c in names if c.startswith(prefix)]
    else:
        picked = [c for c in names if c != label]
    extra = set(include)
    picked = [c for c in names if c in set(picked) | extra]
    return [c for c in picked if c not in set(exclude)]


def calendar_features(df: DataFrame, ts: str = "pickup_datetime", weekday: str = "monday0") -> DataFrame:
    """Add ``hour, weekday, month, day_of_year`` of the wall-clock time column ``ts``."""
    return df.withColumns(calendar_columns(F.col(ts), weekday))


def assemble_features(df: DataFrame, columns, output: str = "features") -> DataFrame:
    """Add ``output``: the given numeric columns, in order, as one ``array<double>``."""
    return df.withColumn(output, F.array(*[F.col(c).cast("double") for c in columns]))


def with_distance(df: DataFrame, output: str = "distance_km") -> DataFrame:
    return df.withColumn(output, haversine_km(*TRIP_COORDINATES))


def with_trip_features(df: DataFrame, weekday_coding: str = "monday0", ts: str = "pickup_datetime") -> DataFrame:
    """Add ``hour, weekday, month, day_of_year`` of the pickup and ``distance_km``."""
    cal = calendar_columns(F.col(ts), weekday_coding)
    return df.withColumns({**cal, "distance_km": haversine_km(*TRIP_COORDINATES)})


def complete_trips(df: DataFrame) -> DataFrame:
    """Trips with a pickup time and all four coordinates (NaN counts as missing)."""
    return df.filter(present(df, ["pickup_datetime", *TRIP_COORDINATES]))


def feature_vector(columns, output: str = "features"):
    """The given feature columns as one ``array<double>``."""
    return F.array(*[F.col(c).cast("double") for c in columns]).alias(output)
