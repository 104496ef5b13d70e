"""Reject documents whose text statistics are outliers for their language and source.

Fixed rules come first.  The rest is judged by robust distances: for every language
and source, the minimum-covariance-determinant estimate finds the centre and spread of
the most concentrated half of the documents, and a document far from it is rejected.
Junk in a source therefore neither shifts nor widens what counts as usual there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeway.llm.storage import written
from ridgeway.llm.text_arrays import BYTE_CODES, WHITE_SPACE, span_hashes, spans, text_slices, window_hashes

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Statistics of a document that are compared within its language and source, each on a
# scale on which ordinary documents spread evenly.
STATISTICS = {
    "length": "ln(1 + n_words)",
    "word_length": "ln(word_chars / n_words)",
    "symbols": "sqrt(n_symbols / word_chars)",
    "dup_lines": "sqrt(n_dup_lines / n_words)",
    "repeats": "sqrt(n_repeat_words / n_words)",
}
# Least standard deviation of each statistic: a source whose documents all agree in one
# does not thereby reject every document that differs slightly.
LEAST_SPREAD = {"length": 0.5, "word_length": 0.05, "symbols": 0.05, "dup_lines": 0.03, "repeats": 0.1}
STEPS = 6
# The variances of the closest half of a five-dimensional normal sample are this much too small.
HALF_SPREAD = 1.92
# Squared distances in such a sample exceed this once in 100,000 times (chi-square, 5 degrees of freedom).
CUTOFF = 30.86


def _equal_before(keys: np.ndarray) -> np.ndarray:
    """Marks entries equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return again


def count_batch(text: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of each text, one row per text."""
    out = np.zeros((len(text), len(COUNTS)), np.int64)
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    for row, data, offsets in text_slices(text):
        n = len(offsets) - 1
        counts = out[row : row + n]

        def per_text(positions: np.ndarray) -> np.ndarray:
            return np.bincount(np.searchsorted(offsets, positions, "right") - 1, minlength=n)

        is_word = ~WHITE_SPACE[data]
        starts, ends = spans(is_word, offsets)
        owner = np.searchsorted(offsets, starts, "right") - 1
        counts[:, 0] = np.bincount(owner, minlength=n)
        counts[:, 1] = per_text(np.flatnonzero(is_word & ((data & 0xC0) != 0x80)))
        counts[:, 2] = per_text(np.flatnonzero(is_symbol[data]))

        codes = BYTE_CODES[data]
        lines, line_ends = spans(data != 10, offsets)
        with_word = np.searchsorted(starts, line_ends) > np.searchsorted(ends, lines, "right")
        lines, line_ends = lines[with_word], line_ends[with_word]
        line_owner = np.searchsorted(offsets, lines, "right") - 1
        salt = BYTE_CODES[0] * np.arange(1, n + 1, dtype=np.uint64)
        again = _equal_before(span_hashes(codes, lines, line_ends) ^ salt[line_owner])
        counts[:, 3] = np.bincount(line_owner[again], minlength=n)

        triples = window_hashes(span_hashes(codes, starts, ends), 3)
        whole = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, int)
        keys = triples[whole] ^ salt[owner[whole]]
        _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = whole[times[inverse] > 1]
        marked = np.zeros(len(owner), bool)
        for i in range(3):
            marked[repeated + i] = True
        counts[:, 4] = np.bincount(owner[marked], minlength=n)
    return out


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the ``COUNTS`` of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_batch(batch.column("text"))
            columns = [batch.column(c) for c in ("doc_id", "lang", "source")]
            yield pa.RecordBatch.from_arrays(
                [*columns, *(pa.array(c) for c in counts.T)], names=["doc_id", "lang", "source", *COUNTS]
            )

    kept = docs.select("doc_id", "lang", "source", "text")
    types = ", ".join(f"{name} {kind}" for name, kind in kept.dtypes if name != "text")
    return kept.mapInArrow(count, f"{types}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def squared_distance(values: list[Column], centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance; ``precision`` is the inverse covariance, row by row."""
    size = len(values)
    off = [v - centre[i] for i, v in enumerate(values)]
    return sum(
        (precision[i * size + j] * off[i] * off[j] * (1 if i == j else 2) for i in range(size) for j in range(i, size)),
        F.lit(0.0),
    )


def _moments(names: list[str]) -> list[Column]:
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    return [
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.avg(a) for a in names]).alias("centre"),
        F.array(*[F.covar_pop(a, b) for a, b in pairs]).alias("spread"),
    ]


def _with_precision(moments: DataFrame, floor: np.ndarray) -> DataFrame:
    """Turn each group's covariance into its inverse, with ``floor`` as least variances."""
    size = len(floor)
    upper = np.triu_indices(size)

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = np.zeros((len(batch), size, size))
            if len(batch):
                matrices[:, upper[0], upper[1]] = np.stack(batch["spread"].to_numpy())
            matrices = np.maximum(matrices, matrices.transpose(0, 2, 1)) + np.minimum(
                np.triu(matrices, 1), 0
            ) + np.minimum(np.triu(matrices, 1), 0).transpose(0, 2, 1)
            matrices *= HALF_SPREAD
            # Only what a variance lacks is added, as more would hide outliers.
            lacking = np.maximum(floor - np.diagonal(matrices, axis1=1, axis2=2), 1e-3 * floor)
            inverse = np.linalg.inv(matrices + lacking[:, :, None] * np.eye(size))
            yield batch[["kind", "centre"]].assign(precision=list(inverse.reshape(len(batch), -1)))

    return moments.select("kind", "centre", "spread").mapInPandas(
        invert, "kind string, centre array<double>, precision array<double>"
    )


def robust_estimates(rows: DataFrame, floor: dict[str, float], core: float = 0.5, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimates of each ``kind``.

    ``rows`` has ``kind`` and the columns named in ``floor``.  Starting from medians,
    every step refits centre and covariance to the ``core`` share of rows that lie
    closest, which never raises the determinant.  Returns ``kind``, ``centre``,
    ``precision`` and ``median``, the median squared distance, which scales distances.
    """
    names = list(floor)
    least = np.array([floor[c] ** 2 for c in names])
    values = [F.col(c) for c in names]
    middle = F.array(*[F.percentile_approx(c, F.lit(0.5)) for c in names]).alias("centre")
    wide = F.array(*[F.lit(float(x)) for x in np.diag(1 / least).ravel()])
    estimate = written(rows.groupBy("kind").agg(middle).withColumn("precision", wide), "robust-start")
    for _ in range(steps):
        far = rows.join(estimate, "kind").withColumn("far", squared_distance(values, F.col("centre"), F.col("precision")))
        far = far.select("kind", *names, "far")
        edge = far.groupBy("kind").agg(F.percentile_approx("far", F.lit(core)).alias("edge"))
        nearest = far.join(edge, "kind").where(F.col("far") <= F.col("edge"))
        estimate = written(_with_precision(nearest.groupBy("kind").agg(*_moments(names)), least), "robust-step")
    far = rows.join(estimate, "kind").select(
        "kind", squared_distance(values, F.col("centre"), F.col("precision")).alias("far")
    )
    return estimate.join(far.groupBy("kind").agg(F.percentile_approx("far", F.lit(0.5)).alias("median")), "kind")


def judge_quality(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Counts and verdict for each of ``docs`` (``doc_id``, ``lang``, ``source``, ``text``).

    ``base_failed`` marks texts of under 50 words or with over half of their words in
    repeated three-word windows.  The others are ``kept`` unless their squared robust
    distance exceeds ``cutoff``, by default the chi-square quantile that one in 100,000
    normally spread documents exceeds.  Estimates use every document that passes the rules.

    Null and empty texts have zero counts and fail the rules.  A null language or source
    is a group of its own.  A group of few documents is judged by the least spreads, so
    that a single document is always kept.  Repeated rows count each, other columns are
    ignored, and an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = written(
        text_counts(docs)
        .withColumn("kind", F.to_json(F.struct("lang", "source")))
        .withColumn("base_failed", failed),
        "quality-counts",
    )
    judged = counts.withColumns({c: F.when(~F.col("base_failed"), F.expr(e)) for c, e in STATISTICS.items()})
    estimates = robust_estimates(judged.where("NOT base_failed").select("kind", *STATISTICS), LEAST_SPREAD)
    distance = squared_distance([F.col(c) for c in STATISTICS], F.col("centre"), F.col("precision"))
    # Half of a five-dimensional normal sample lies within a squared distance of 4.35.
    scaled = distance / F.greatest(F.lit(1.0), F.col("median") / 4.35)
    return judged.join(estimates, "kind", "left").select(
        "doc_id",
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(scaled <= cutoff, F.lit(True))).alias("kept"),
        F.when(~F.col("base_failed"), scaled).alias("distance"),
    )
