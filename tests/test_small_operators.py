import pytest
from pyspark.sql import functions as F

from ridgeway.operators.cleaning import filter_class
from ridgeway.operators.features import assemble_features, calendar_features, select_features
from ridgeway.operators.stats import class_counts, label_stats, standardize
from ridgeway.operators.trees import fit_exact_tree, preview_predictions, score_by_id


def test_select_features_by_prefix_or_label(spark):
    cols = ["Time", "V1", "V2", "Amount", "Class"]
    assert select_features(cols, prefix="V") == ["V1", "V2"]
    assert select_features(cols, prefix="V", include=["Amount"]) == ["V1", "V2", "Amount"]
    assert select_features(cols, label="Class") == ["Time", "V1", "V2", "Amount"]
    assert select_features(cols, label="Class", exclude=["Time"]) == ["V1", "V2", "Amount"]


def test_filter_class_and_counts(spark):
    df = spark.createDataFrame([(1,), (0,), (0,), (2,), (None,)], "Class int")
    assert filter_class(df, "Class", 0).count() == 2
    r = class_counts(df, "Class").first()
    assert (r["positives"], r["negatives"], r["other"], r["ratio"]) == (1, 2, 2, 0.5)
    none = class_counts(spark.createDataFrame([(1,)], "Class int"), "Class").first()
    assert none["ratio"] is None


def test_standardize_small_cases(spark):
    df = spark.createDataFrame([(10.0, 5.0), (20.0, 5.0), (30.0, 5.0)], "a double, b double")
    out, fitted = standardize(df, ["a", "b"])
    assert sorted(r["a"] for r in out.collect()) == pytest.approx([-1.0, 0.0, 1.0])
    assert {r["b"] for r in out.collect()} == {0.0}
    assert fitted["a"].stddev == pytest.approx(10.0)


def test_label_stats_population_variance(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (2, 5.0)], "g int, y double")
    got = {r["g"]: (r["rows"], r["mean"], r["variance"]) for r in label_stats(df, "y", ["g"]).collect()}
    assert got == {1: (2, 15.0, 25.0), 2: (1, 5.0, 0.0)}


def test_calendar_and_assembly(spark):
    df = spark.createDataFrame([("2016-03-14 17:24:55", 2.0)], "t string, x double").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    out = assemble_features(calendar_features(df, "t", "sunday1"), ["hour", "weekday", "x"]).first()
    assert out["features"] == [17.0, 2.0, 2.0]


def test_scoring_and_preview_keep_rows(spark):
    rows = [(f"id{i}", float(i % 7), float(10 * (i % 7) + i % 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, x double, y double")
    tree = fit_exact_tree(df, ["x"], "y", max_depth=2, min_instances=3)
    scored = score_by_id(df.union(spark.createDataFrame([("idn", None, 0.0)], "id string, x double, y double")), tree, "id", "pred")
    assert scored.count() == 61
    assert scored.filter("id = 'idn'").first()["pred"] is None
    preview = preview_predictions(df, tree, "y", n=10).collect()
    assert len(preview) == 10
    assert [r["id"] for r in preview] == sorted(r[0] for r in rows)[:10]


def test_parameter_grid_and_grid_choice(spark):
    from ridgeway.operators.tuning import cross_validate_tree, parameter_grid

    grid = parameter_grid(max_depth=[1, 3], min_instances=[2])
    assert grid == [{"max_depth": 1, "min_instances": 2}, {"max_depth": 3, "min_instances": 2}]
    rows = [(f"id{i}", float(i % 13), float((i % 13) ** 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, x double, y double")
    cv = cross_validate_tree(df, ["x"], "y", grid, folds=3, seed=1, key=["id"])
    table = {r["max_depth"]: r for r in cv.grid_frame(spark).collect()}
    assert table[3]["mean_rmse"] < table[1]["mean_rmse"]
    assert table[3]["chosen"] and not table[1]["chosen"]
    assert cv.best_params == {"max_depth": 3, "min_instances": 2}
    folds = cv.fold_metrics.collect()
    assert sum(r["validation_rows"] for r in folds) == 300
