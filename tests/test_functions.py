import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ridgeway.functions.calendar import calendar_columns
from ridgeway.functions.geo import haversine_km
from ridgeway.functions.logistic import sigmoid
from ridgeway.functions.random import seeded_uniform


def test_haversine_known_distances(spark):
    rows = [(0.0, 0.0, 0.0, 1.0), (0.0, 60.0, 1.0, 60.0), (0.0, 0.0, 180.0, 0.0), (None, 0.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "lon1 double, lat1 double, lon2 double, lat2 double")
    got = [r[0] for r in df.select(haversine_km("lon1", "lat1", "lon2", "lat2")).collect()]
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(55.596934, abs=1e-6)
    assert got[2] == pytest.approx(20015.086796, abs=1e-6)
    assert got[3] is None


def test_haversine_never_nan_near_antipodes(spark):
    df = spark.createDataFrame([(0.0, 0.0, 180.0, 1e-300), (-180.0, -90.0, 180.0, 90.0)], "a double, b double, c double, d double")
    for (v,) in df.select(haversine_km("a", "b", "c", "d")).collect():
        assert not math.isnan(v)


@pytest.mark.parametrize(
    "ts, expected",
    [
        (datetime(2016, 3, 14, 17, 24, 55), (17, 0, 2, 3, 74)),
        (datetime(2016, 1, 3, 0, 0, 0), (0, 6, 1, 1, 3)),
        (datetime(2016, 12, 31, 23, 59, 59), (23, 5, 7, 12, 366)),
    ],
)
def test_calendar_parts_in_both_codings(spark, ts, expected):
    df = spark.createDataFrame([(ts,)], "ts timestamp_ntz")
    m = calendar_columns(F.col("ts"), "monday0")
    s = calendar_columns(F.col("ts"), "sunday1")
    r = df.select(m["hour"], m["weekday"], s["weekday"], m["month"], m["day_of_year"]).first()
    assert tuple(r) == expected


def test_calendar_null_time_gives_nulls(spark):
    df = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    cols = calendar_columns(F.col("ts"))
    assert all(v is None for v in df.select(*cols.values()).first())


def test_sigmoid_is_clipped_and_null_safe(spark):
    df = spark.createDataFrame([(0.0,), (1000.0,), (-1000.0,), (None,)], "z double")
    got = [r[0] for r in df.select(sigmoid(F.col("z"))).collect()]
    assert got[0] == 0.5
    assert got[1] == pytest.approx(1.0)
    assert got[2] == pytest.approx(1 / (1 + math.exp(500)))
    assert got[3] is None


def test_seeded_uniform_depends_on_key_not_partitioning(spark):
    df = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    a = {r["k"]: r["u"] for r in df.select("k", seeded_uniform(7, "t", "k").alias("u")).collect()}
    b = {
        r["k"]: r["u"]
        for r in df.repartition(13).select("k", seeded_uniform(7, "t", "k").alias("u")).collect()
    }
    assert a == b
    values = list(a.values())
    assert all(0.0 <= v < 1.0 for v in values)
    assert abs(sum(values) / len(values) - 0.5) < 0.05
