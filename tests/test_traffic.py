from datetime import datetime, timedelta
import random

import pytest

from ridgeway.plans.traffic import recent_traffic, traffic_run


def test_traffic_equals_looking_at_every_trip(spark):
    """Made-up trips around the end of daylight saving, with ends and pickups at the same moment."""
    rng = random.Random(6)
    start = datetime(2016, 3, 13, 0, 30)
    moments = [start + timedelta(minutes=5 * rng.randint(0, 60), microseconds=rng.choice([0, 0, 1])) for _ in range(300)]
    trips = [(m, m + timedelta(minutes=rng.choice([5, 30, 55])), round(rng.random() * 9, 3)) for m in moments]
    asked = [t[0] for t in trips[:150]] + [None, start - timedelta(days=9)]
    finished = spark.createDataFrame(trips, "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, distance_km double")
    pickups = spark.createDataFrame([(a,) for a in asked], "pickup_datetime timestamp_ntz")
    found = {r.pickup_datetime: r for r in recent_traffic(finished, pickups).collect()}
    assert set(found) == set(asked) - {None}
    for at, r in found.items():
        recent = [t for t in trips if at - timedelta(hours=1) <= t[1] < at]
        assert r.recent_trips == len(recent)
        hours = sum((t[1] - t[0]).total_seconds() for t in recent) / 3600
        assert r.recent_speed_kmh == (pytest.approx(sum(t[2] for t in recent) / hours) if recent else None)


def test_every_request_is_answered(spark, odd_dir, scratch):
    tables = traffic_run(spark, odd_dir, scratch)
    requests = spark.read.parquet(f"{odd_dir}/trip_requests.parquet").toPandas()
    rows = tables["predictions"].toPandas()
    assert sorted(rows["id"]) == sorted(requests["id"])
    assert rows["recent_trips"].isna().sum() == requests["pickup_datetime"].isna().sum()
    needed = ["pickup_datetime", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]
    assert rows["trip_duration"].isna().sum() == requests[needed].isna().any(axis=1).sum()
    assert {r["features"] for r in tables["metrics"].collect()} == {"with traffic", "without traffic"}
