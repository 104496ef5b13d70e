import math
import random

import pytest

from ridgeway.operators.metrics import precision_recall_area, precision_recall_curve
from ridgeway.plans import fraud_scoring


def slow_curve(rows):
    """Count all rows at or above each distinct score."""
    positives = sum(y for y, _ in rows)
    points, area, before = [], 0.0, None
    for t in sorted({s for _, s in rows}, reverse=True):
        above = [y for y, s in rows if s >= t]
        precision, recall = sum(above) / len(above), sum(above) / positives if positives else None
        points.append((t, len(above), sum(above), precision, recall))
        if positives:
            p0, r0 = before or (precision, 0.0)
            area += (recall - r0) * (precision + p0) / 2
            before = precision, recall
    return points, area if positives else None


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 20])
def test_curve_equals_counting(spark, rows_per_bucket):
    rng = random.Random(8)
    for positives in (0.3, 0.0):
        rows = [(int(rng.random() < positives), rng.choice([0.0, 0.5, 1.0, round(rng.random(), 2)])) for _ in range(300)]
        df = spark.createDataFrame(rows, "y int, s double")
        curve = precision_recall_curve(df, "y", "s", rows_per_bucket)
        points, area = slow_curve(rows)
        found = sorted((tuple(r)[:5] for r in curve.collect()), reverse=True)
        assert found == [pytest.approx(p) if p[4] is not None else p for p in points]
        assert precision_recall_area(curve) == (None if area is None else pytest.approx(area))


def test_threshold_curve_of_the_classifier(spark, medium_dir):
    rows = sorted(fraud_scoring.fraud_threshold_curve_exact(spark, medium_dir).collect(), reverse=True)
    assert len({r["area"] for r in rows}) == 1 and 0 < rows[0]["area"] <= 1
    assert rows[-1]["recall"] == 1
    for column in ("predicted_positives", "true_positives"):
        values = [r[column] for r in rows]
        assert values == sorted(values)


def test_feature_sets_share_their_rows(spark, medium_dir):
    rows = {r["feature_set"]: r for r in fraud_scoring.fraud_feature_set_comparison(spark, medium_dir).collect()}
    assert {k: r["features"] for k, r in rows.items()} == {"all": 30, "without_time": 29, "components": 28}
    assert len({r["test_rows"] for r in rows.values()}) == 1
    assert all(r["weighted_recall"] == pytest.approx(r["accuracy"]) for r in rows.values())


def header_copies(text):
    return sum(line.removesuffix("\r") == text[source, 0].removesuffix("\r") for (source, _), line in text.items())


def test_calibration_classes_cover_the_test_rows(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        rows = fraud_scoring.fraud_probability_calibration(spark, folder).collect()
        assert [r["upper"] for r in rows] == fraud_scoring.CALIBRATION_CLASSES
        assert sum(r["rows"] for r in rows) > 0
        for r in rows:
            if r["rows"]:
                assert r["mean_corrected"] <= r["mean_raw"] + 1e-12 and r["mean_corrected"] <= r["upper"]
            else:
                assert (r["mean_raw"], r["observed_rate"]) == (None, None)
