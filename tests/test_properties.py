"""Property tests: results do not depend on how the work is cut into value ranges."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridgeway.operators.quantiles import exact_quantiles
from ridgeway.operators.running import cumulative_by_value

values = st.lists(
    st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(xs=values, rows_per_bucket=st.integers(1, 80))
def test_exact_quantiles_equal_numpy(spark, xs, rows_per_bucket):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    present = np.array([x for x in xs if x is not None])
    got = {r["p"]: r for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75], rows_per_bucket=rows_per_bucket).collect()}
    if len(present) == 0:
        assert got == {}
        return
    for p in (0.25, 0.5, 0.75):
        assert got[p]["n"] == len(present)
        assert got[p]["value"] == pytest.approx(float(np.percentile(present, 100 * p)), rel=1e-12, abs=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30)), min_size=1, max_size=80),
    buckets=st.integers(1, 9),
)
def test_running_totals_equal_brute_force(spark, rows, buckets):
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double")
    out = cumulative_by_value(df, "v", {"c": F.lit(1).cast("long")}, by=["g"], buckets=buckets, groups_bound=3)
    got = {(r["g"], r["v"]): (r["c"], r["cum_c"], r["tot_c"], r["next_value"]) for r in out.collect()}
    expected = {}
    for g in {g for g, _ in rows}:
        vals = sorted({float(v) for gg, v in rows if gg == g})
        for i, v in enumerate(vals):
            expected[(g, v)] = (
                sum(1 for gg, vv in rows if gg == g and vv == v),
                sum(1 for gg, vv in rows if gg == g and vv <= v),
                sum(1 for gg, _ in rows if gg == g),
                vals[i + 1] if i + 1 < len(vals) else None,
            )
    assert got == expected
