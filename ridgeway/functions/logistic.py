"""Linear scores and the logistic link."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Margins are clipped to this range before exponentiation.
MARGIN_CLIP = 500.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def linear_margin(features: Sequence, weights: Sequence[float], intercept: float = 0.0) -> Column:
    """``intercept + sum_j w_j * x_j`` with the weights inlined as literals.

    ``features`` are column names or Columns.  Inlining keeps the expression inside
    whole-stage code generation; the weights of a model are few, so the plan stays
    small.
    """
    if len(features) != len(weights):
        raise ValueError(f"{len(features)} features but {len(weights)} weights")
    total = F.lit(float(intercept))
    for c, w in zip(features, weights):
        total = total + _col(c) * F.lit(float(w))
    return total


def clip_margin(z: Column, bound: float = MARGIN_CLIP) -> Column:
    """``z`` clipped to ``[-bound, bound]``; null stays null."""
    return F.when(z > bound, F.lit(bound)).when(z < -bound, F.lit(-bound)).otherwise(z)


def sigmoid(z: Column, clip: bool = True) -> Column:
    """``1 / (1 + exp(-z))``, by default with ``z`` clipped to [-500, 500]."""
    zz = clip_margin(z) if clip else z
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-zz))
