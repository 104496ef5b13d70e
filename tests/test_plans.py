"""Plan checks: the heavy jobs stay in the JVM, push filters and column choices
into the Parquet scan, and never sort row-sized data in one unpartitioned window."""

import contextlib
import io
import re

import pytest

from ridgeway.operators.metrics import score_auc
from ridgeway.plans import card, trip


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def top_level_lists(text: str) -> list[str]:
    """Contents of the top-level ``[...]`` groups of a plan argument string."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                out.append(text[start:i])
    return out


def assert_windows_partitioned(text: str) -> None:
    # Formatted window arguments are "[functions], [partition keys], [order keys]".
    for args in re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", text, flags=re.S):
        lists = top_level_lists(args)
        partition_keys = lists[1] if len(lists) >= 2 else ""
        # the only unpartitioned windows allowed run over per-bucket totals
        assert partition_keys.strip() != "" or "_b" in args, args


@pytest.mark.parametrize(
    "job", [trip.trip_split_candidates, trip.trip_best_root_split, card.card_shuffle], ids=lambda j: j.__name__
)
def test_row_sized_windows_are_partitioned(spark, small_dir, job):
    assert_windows_partitioned(plan_text(job(spark, small_dir)))


def test_roc_area_splits_scores_into_ranges(spark):
    rows = [(i % 2, float(i % 97)) for i in range(500)]
    df = spark.createDataFrame(rows, "y int, s double")
    out = score_auc(df, "y", "s", rows_per_bucket=20)
    text = plan_text(out)
    assert "_bucket" in text
    assert_windows_partitioned(text)
    full = score_auc(df, "y", "s").first()["auc"]
    assert out.first()["auc"] == pytest.approx(full)


def test_distance_reads_only_coordinates(spark, small_dir):
    text = plan_text(trip.trip_haversine_km(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<(.*)>", text).group(1)
    names = {f.split(":")[0] for f in schema.split(",")}
    assert names == {"id", "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"}


def test_fences_reach_the_scan(spark, small_dir):
    text = plan_text(trip.trip_outliers_exact(spark, small_dir))
    pushed = re.search(r"PushedFilters: \[(.*)\]", text).group(1)
    assert "trip_duration" in pushed and "GreaterThanOrEqual" in pushed and "LessThanOrEqual" in pushed
    assert "IsNotNull(pickup_datetime)" in pushed
