import pytest

from ridgeway.plans import trip


def test_monthly_backtest_ignores_later_trips(spark, small_dir, scratch):
    months = trip.trip_monthly_backtest(spark, small_dir).orderBy("month").collect()
    table = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    table.where("pickup_datetime < '2016-04-01' OR pickup_datetime IS NULL").write.parquet(f"{scratch}/taxi_trips.parquet")
    earlier = trip.trip_monthly_backtest(spark, scratch).orderBy("month").collect()
    assert len(months) == 5 and earlier == months[:2]
    rows = trip.featurised(trip.complete_trips(trip.trips(spark, small_dir))).toPandas()
    train = rows[rows.pickup_datetime < "2016-02-01"]
    for column in trip.EXACT_FENCE_ORDER:
        low, high = train[column].quantile([0.25, 0.75])
        train = train[train[column].between(low - 1.5 * (high - low), high + 1.5 * (high - low))]
    assert months[0].train_rows == len(train)
