"""K-fold cross-validation of binned regression trees."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.operators.metrics import regression_metrics
from ridgeway.operators.sampling import assign_folds
from ridgeway.operators.trees import RegressionTree, fit_binned_tree


def parameter_grid(**choices: Sequence[object]) -> list[dict[str, object]]:
    """Every combination of the given parameter lists, in the order given.

    ``parameter_grid(max_depth=[3, 5], min_instances=[5])`` gives two points.
    """
    names = list(choices)
    return [dict(zip(names, values)) for values in product(*(choices[n] for n in names))]


@dataclass(frozen=True)
class CrossValidation:
    fold_metrics: DataFrame  # fold, validation_rows, rmse for the chosen parameters
    average_rmse: Mapping[int, float]  # grid index -> mean fold RMSE
    best_params: Mapping[str, object]
    model: RegressionTree  # refit on all rows with the chosen parameters
    grid: Sequence[Mapping[str, object]] = ()

    def grid_frame(self, spark) -> DataFrame:
        """One row per grid point: its parameters, mean fold RMSE and whether it was chosen."""
        best = min(self.average_rmse, key=self.average_rmse.get)
        rows = [
            (i, int(p["max_depth"]), int(p["min_instances"]), float(self.average_rmse[i]), i == best)
            for i, p in enumerate(self.grid)
        ]
        return spark.createDataFrame(
            rows, "point int, max_depth int, min_instances int, mean_rmse double, chosen boolean"
        )


def cross_validate_tree(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[Mapping[str, object]],
    folds: int = 5,
    seed: int = 42,
    key: Sequence[str] | None = None,
    max_bins: int = 32,
) -> CrossValidation:
    """Pick tree parameters by mean fold RMSE, then refit on every row.

    ``grid`` is a list of parameter points (see :func:`parameter_grid`); ties go to
    the earlier point.  Each row gets one fold at random.  For every grid point and fold a binned tree
    is fitted on the other folds and scored on the fold; all folds' predictions
    are evaluated in one grouped pass.
    """
    with_folds = assign_folds(df, folds, seed, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_point = []
        for params in grid:
            scored = []
            for k in range(folds):
                tree = fit_binned_tree(
                    with_folds.filter(F.col("fold") != k),
                    features,
                    label,
                    max_depth=int(params["max_depth"]),
                    min_instances=int(params["min_instances"]),
                    max_bins=max_bins,
                    seed=seed,
                )
                scored.append(tree.predict(with_folds.filter(F.col("fold") == k), "_pred"))
            metrics = regression_metrics(reduce(DataFrame.unionByName, scored), label, "_pred", by=["fold"])
            table = metrics.select(
                F.col("fold").cast("int").alias("fold"),
                F.col("rows").alias("validation_rows"),
                "rmse",
            ).orderBy("fold")
            rows = table.collect()
            mean_rmse = sum(r["rmse"] for r in rows) / len(rows) if rows else float("inf")
            per_point.append((params, mean_rmse, rows))
        best_index = min(range(len(per_point)), key=lambda i: per_point[i][1])
        best_params, _, best_rows = per_point[best_index]
        model = fit_binned_tree(
            df,
            features,
            label,
            max_depth=int(best_params["max_depth"]),
            min_instances=int(best_params["min_instances"]),
            max_bins=max_bins,
            seed=seed,
        )
    finally:
        with_folds.unpersist()
    spark = df.sparkSession
    fold_metrics = spark.createDataFrame(
        [(int(r["fold"]), int(r["validation_rows"]), float(r["rmse"])) for r in best_rows],
        "fold int, validation_rows bigint, rmse double",
    )
    return CrossValidation(
        fold_metrics, {i: p[1] for i, p in enumerate(per_point)}, dict(best_params), model, list(grid)
    )
