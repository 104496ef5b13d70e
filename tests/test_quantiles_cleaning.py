import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridgeway.operators.cleaning import drop_incomplete, keep_positive, remove_outliers
from ridgeway.operators import quantiles
from ridgeway.operators.quantiles import approx_quantiles, exact_quantiles
from ridgeway.operators.running import cumulative_by_value


def _values(spark, xs, name="x"):
    return spark.createDataFrame([(float(v) if v is not None else None,) for v in xs], f"{name} double")


def test_drop_incomplete_treats_nan_as_missing(spark):
    df = _values(spark, [1.0, None, float("nan")])
    assert drop_incomplete(df).count() == 1


def test_quartiles_and_fence_small_case(spark):
    df = _values(spark, list(range(1, 10)) + [14.5])
    q = {r["p"]: r["value"] for r in exact_quantiles(df, ["x"], [0.25, 0.75]).collect()}
    assert q == {0.25: 3.25, 0.75: 7.75}
    kept, fences = remove_outliers(df, ["x"], "exact")
    assert (fences[0].lower, fences[0].upper) == (-3.5, 14.5)
    assert kept.count() == 10


def test_exact_and_sketched_fences_differ_as_expected(spark):
    df = _values(spark, list(range(1, 10)) + [15])
    kept, _ = remove_outliers(df, ["x"], "exact")
    assert kept.count() == 9
    kept_approx, fences = remove_outliers(df, ["x"], "approx")
    assert (fences[0].q1, fences[0].q3) == (3.0, 8.0)
    assert kept_approx.count() == 10


def test_fence_order_matters(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 9.0), (100.0, 10.0)], "a double, b double")
    assert remove_outliers(df, ["a", "b"])[0].count() == 3
    assert remove_outliers(df, ["b", "a"])[0].count() == 4


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 7])
def test_exact_quantiles_match_numpy_with_repeats(spark, rows_per_bucket):
    rng = random.Random(3)
    xs = [rng.choice([1.0, 2.0, 2.0, 5.5]) if rng.random() < 0.4 else rng.gauss(0, 10) for _ in range(501)]
    xs += [None, None]
    df = _values(spark, xs)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r["p"]: r for r in exact_quantiles(df, ["x"], probs, rows_per_bucket=rows_per_bucket).collect()}
    arr = np.array([x for x in xs if x is not None])
    for p in probs:
        assert got[p]["value"] == pytest.approx(float(np.percentile(arr, p * 100)), rel=1e-12, abs=1e-12)
        assert got[p]["n"] == len(arr)


def test_running_totals_agree_across_bucket_counts(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b"]), float(rng.randint(0, 60)), 1) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    expected = {}
    for g in ("a", "b"):
        vals = sorted({v for gg, v, _ in rows if gg == g})
        total = sum(1 for gg, _, _ in rows if gg == g)
        for i, v in enumerate(vals):
            cum = sum(1 for gg, vv, _ in rows if gg == g and vv <= v)
            nxt = vals[i + 1] if i + 1 < len(vals) else None
            expected[(g, v)] = (cum, total, nxt)
    for buckets in (1, 3, 16):
        out = cumulative_by_value(df, "v", {"c": F.col("w").cast("long")}, by=["g"], buckets=buckets, groups_bound=2)
        got = {(r["g"], r["v"]): (r["cum_c"], r["tot_c"], r["next_value"]) for r in out.collect()}
        assert got == expected


def test_sketched_quartiles_meet_rank_bound(spark):
    rng = random.Random(11)
    xs = [rng.expovariate(1.0) for _ in range(3000)]
    df = _values(spark, xs)
    arr = np.sort(np.array(xs))
    n = len(arr)
    for r in approx_quantiles(df, ["x"], [0.25, 0.75], 0.05).collect():
        below = int(np.sum(arr <= r["value"]))
        above = int(np.sum(arr >= r["value"]))
        assert below >= (r["p"] - 0.05) * n
        assert above >= (1 - r["p"] - 0.05) * n
        assert r["n"] == n


def test_keep_positive_rejects_null_and_nan(spark):
    df = spark.createDataFrame([(1.0, 1), (0.0, 1), (None, 1), (float("nan"), 1), (2.0, 0)], "d double, p int")
    assert keep_positive(df, ["d", "p"]).count() == 1


def _numpy_quantiles(df, probs):
    columns = {c: np.array([r[0] for r in df.select(c).collect() if r[0] is not None], float) for c in df.columns}
    return {(c, p): float(np.percentile(x, 100 * p)) for c, x in columns.items() for p in probs}


@pytest.fixture(scope="module")
def long_columns(spark):
    """Skewed, constant, repeated and mostly null columns of 60,000 rows."""
    u = F.rand(11)
    return spark.range(0, 60_000, 1, 6).select(
        F.exp(8 * u).alias("skewed"),
        F.lit(4.5).alias("constant"),
        F.floor(3 * u).cast("double").alias("repeated"),
        F.when(F.col("id") % 1000 == 0, -F.col("id").cast("double")).alias("rare"),
    ).persist()


def test_quantiles_of_long_columns_equal_numpy(long_columns):
    probs = [0.0, 0.25, 0.333, 0.75, 1.0]
    got = {(r["column"], r["p"]): r["value"] for r in exact_quantiles(long_columns, long_columns.columns, probs).collect()}
    assert got == pytest.approx(_numpy_quantiles(long_columns, probs), rel=1e-12)


def test_missed_brackets_are_widened(long_columns, monkeypatch):
    """A sketch that is off by far costs further passes, not the result."""
    sketch = quantiles._sketched_brackets

    def shifted(*args):
        return {c: (n, [[(a * 1.5, b * 1.5) for a, b in level] for level in levels]) for c, (n, levels) in sketch(*args).items()}

    monkeypatch.setattr(quantiles, "_sketched_brackets", shifted)
    df = long_columns.select("skewed", "rare")
    got = {(r["column"], r["p"]): r["value"] for r in exact_quantiles(df, df.columns, [0.25, 0.6]).collect()}
    assert got == pytest.approx(_numpy_quantiles(df, [0.25, 0.6]), rel=1e-12)


def test_only_values_near_the_quantiles_are_sorted(long_columns):
    n, levels = quantiles._sketched_brackets(long_columns, ["skewed"], [0.25, 0.75])["skewed"]
    folded = long_columns.select(quantiles._folded(F.col("skewed"), levels[0]).alias("x"))
    assert folded.distinct().count() < 0.01 * n
