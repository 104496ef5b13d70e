import math

import pytest
from pyspark.sql import functions as F

from ridgeway.operators.sampling import (
    assign_folds,
    bernoulli_sample,
    random_split,
    shuffle_rows,
    undersample,
)
from ridgeway.sources.tables import ROW_ADDRESS, with_row_address


@pytest.fixture()
def labelled(spark):
    # 2% positives with a few exact repeats
    rows = [(float(i % 97), 1 if i % 50 == 0 else 0) for i in range(5000)]
    rows += rows[:20]
    return spark.createDataFrame(rows, "x double, Class int")


def test_undersample_keeps_every_positive_and_balances(labelled):
    out = undersample(labelled, "Class", 2505)
    n1 = labelled.filter("Class = 1").count()
    n0 = labelled.filter("Class = 0").count()
    assert out.filter("Class = 1").count() == n1
    kept0 = out.filter("Class = 0").count()
    p = n1 / n0
    assert abs(kept0 - n0 * p) <= 4 * math.sqrt(n0 * p * (1 - p)) + 1
    again = undersample(labelled, "Class", 2505)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))


def test_undersample_needs_both_classes(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0)], "x double, Class int")
    with pytest.raises(ValueError):
        undersample(df, "Class", 1)


def test_bernoulli_sample_size_and_repeatability(labelled):
    n = labelled.count()
    a = bernoulli_sample(labelled, 0.1, 7)
    assert abs(a.count() - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, bernoulli_sample(labelled, 0.1, 7).collect()))


def test_random_split_is_disjoint_exhaustive_and_keyed(spark):
    df = spark.range(4000).withColumn("id", F.concat(F.lit("id"), F.col("id").cast("string")))
    a = random_split(df, [0.8, 0.2], ["train", "validation"], 42, key=["id"])
    b = random_split(df.repartition(7), [0.8, 0.2], ["train", "validation"], 42, key=["id"])
    ma = {r["id"]: r["split"] for r in a.collect()}
    mb = {r["id"]: r["split"] for r in b.collect()}
    assert ma == mb and len(ma) == 4000
    v = sum(1 for s in ma.values() if s == "validation")
    assert abs(v - 800) <= 4 * math.sqrt(0.16 * 4000) + 1


def test_folds_cover_every_row_once(spark):
    df = spark.range(3000).withColumn("id", F.col("id").cast("string"))
    out = assign_folds(df, 5, 42, key=["id"])
    counts = {r["fold"]: r["count"] for r in out.groupBy("fold").count().collect()}
    assert set(counts) == {0, 1, 2, 3, 4}
    assert sum(counts.values()) == 3000
    assert all(abs(c - 600) <= 4 * math.sqrt(0.16 * 3000) + 1 for c in counts.values())


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 37])
def test_shuffle_numbers_rows_densely(labelled, rows_per_bucket):
    out = shuffle_rows(labelled, 2505, rows_per_bucket=rows_per_bucket)
    positions = sorted(r["position"] for r in out.select("position").collect())
    n = labelled.count()
    assert positions == list(range(n))
    assert sorted(map(tuple, out.drop("position").collect())) == sorted(map(tuple, labelled.collect()))
    again = {tuple(r)[:-1] + (r["position"],) for r in shuffle_rows(labelled, 2505, rows_per_bucket=rows_per_bucket).collect()}
    assert again == {tuple(r)[:-1] + (r["position"],) for r in out.collect()}


@pytest.fixture()
def table_with_repeats(spark, scratch):
    """A Parquet table of several row groups in which most rows repeat."""
    path = f"{scratch}/repeats.parquet"
    rows = spark.range(40_000).select((F.col("id") % 50).cast("double").alias("x"), (F.col("id") % 40 == 0).cast("int").alias("Class"))
    rows.coalesce(2).write.option("parquet.block.size", 4096).option("parquet.page.size", 1024).parquet(path)
    return path


def test_draws_by_row_address_ignore_file_splits(spark, table_with_repeats):
    """The same rows are drawn, and get the same positions, however files are split among tasks."""

    def drawn():
        rows = with_row_address(spark.read.parquet(table_with_repeats))
        key = [ROW_ADDRESS]
        return rows.rdd.getNumPartitions(), [
            sorted(map(tuple, frame.collect()))
            for frame in (
                bernoulli_sample(rows, 0.05, 3, key),
                undersample(rows, "Class", 3, key),
                random_split(rows, [0.8, 0.2], ["a", "b"], 3, key),
                shuffle_rows(rows, 3, rows_per_bucket=9000, key=key),
            )
        ]

    option = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(option)
    parts, whole = drawn()
    try:
        spark.conf.set(option, "2000")
        small_parts, split = drawn()
    finally:
        spark.conf.set(option, before)
    assert small_parts > parts and whole == split


def test_shuffle_by_row_address_scatters_repeats(spark, table_with_repeats):
    rows = with_row_address(spark.read.parquet(table_with_repeats))
    order = [r.x for r in shuffle_rows(rows, 3, key=[ROW_ADDRESS]).orderBy("position").collect()]
    neighbours = sum(a == b for a, b in zip(order, order[1:]))
    assert abs(neighbours - 800) < 6 * math.sqrt(800)
