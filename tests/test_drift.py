import numpy as np
import pytest

from ridgeway.operators.drift import distribution_gaps
from ridgeway.operators.features import TREE_FEATURES
from ridgeway.plans import trip


def slow_gap(a, b):
    """Compare the shares at every value that occurs."""
    if not len(a) or not len(b):
        return None
    x = np.union1d(a, b)
    return float(np.abs(np.searchsorted(np.sort(a), x, "right") / len(a) - np.searchsorted(np.sort(b), x, "right") / len(b)).max())


def frame(spark, columns):
    rows = [tuple(None if v is None else float(v) for v in r) for r in zip(*columns)]
    return spark.createDataFrame(rows, ", ".join(f"c{i} double" for i in range(len(columns))))


@pytest.mark.parametrize("ranges", [2, 16, 1024])
def test_gaps_of_made_up_columns(spark, ranges):
    rng = np.random.default_rng(1)
    n, m = 3000, 700
    a = [rng.normal(0, 1, n), np.exp(rng.normal(0, 3, n)), rng.integers(0, 3, n), np.full(n, 2.0), [None] * n, [None, 1.0] * (n // 2)]
    b = [rng.normal(0.1, 1, m), np.exp(rng.normal(0, 2.9, m)), rng.integers(0, 4, m), np.full(m, 2.0), np.ones(m), [1.0, None] * (m // 2)]
    present = [[np.array([v for v in c if v is not None], float) for c in side] for side in (a, b)]
    left, right = frame(spark, a), frame(spark, b)
    got = distribution_gaps(left, right, left.columns, ranges).collect()
    assert [(r.left_rows, r.right_rows) for r in got] == [(len(x), len(y)) for x, y in zip(*present)]
    assert [r.max_gap for r in got] == pytest.approx([slow_gap(x, y) for x, y in zip(*present)])
    swapped = distribution_gaps(right, left, left.columns, ranges).collect()
    assert [r.max_gap for r in swapped] == [r.max_gap for r in got]


def test_trips_and_requests(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        sides = [trip.featurised(read(spark, folder)).select(*TREE_FEATURES).toPandas() for read in (trip.trips, trip.requests)]
        got = {r.feature: r for r in trip.trip_request_drift(spark, folder).collect()}
        assert [got[f].position for f in TREE_FEATURES] == list(range(1, 11))
        for f in TREE_FEATURES:
            a, b = (side[f].dropna().to_numpy(float) for side in sides)
            assert (got[f].trip_rows, got[f].request_rows) == (len(a), len(b))
            assert got[f].max_gap == pytest.approx(slow_gap(a, b), abs=1e-12)
