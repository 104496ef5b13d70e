"""Remove passages that an earlier document already has.

Passages are compared at growing lengths, as in prefix doubling.  Each string of ``width``
bytes is first known by the least of its short seeds, and neighbouring strings with the
same seed form a run.  Runs whose seed stands in one document only are unique and drop
out.  Equal runs share all their strings, so only the first of them goes on.  Where one
seed stands in different runs, these are compared again by longer seeds, and at last by
whole strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.llm.storage import discard, written
from ridgeway.llm.text_arrays import BYTE_CODES, SLICE_BYTES, mix, text_slices

WIDTH = 50
# Lengths at which strings are compared; those of ``WIDTH`` bytes follow.
SEEDS = (24, 37)
# Turns in which all runs are shuffled, to bound the disk that this takes.
SHUFFLED_PARTS = 5
# Odd, and 5 modulo 8, so that its powers repeat as late as possible.
BASE = 0x9E3779B97F4A7C15
RUNS = "place bigint, text_key bigint, start bigint, n bigint, seed bigint, run bigint"


class SubstringHasher:
    """Hashes any substrings of byte arrays, keeping the powers that this takes."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if size >= len(self._up):
            steps = np.full(max(size, 2 * len(self._up)) + 1, BASE, np.uint64)
            steps[0] = 1
            self._up = np.cumprod(steps)
            steps[1:] = pow(BASE, -1, 1 << 64)
            self._down = np.cumprod(steps)

    def over(self, data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function from starts and ends in ``data`` to hashes."""
        self._grow(len(data))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * self._up[: len(data)])])
        return lambda starts, ends: mix((sums[ends] - sums[starts]) * self._down[starts])


def least_seeds(seeds: np.ndarray, count: int) -> np.ndarray:
    """Where the least of each ``count`` consecutive seeds stands, the first if tied."""
    at, value, have = np.arange(len(seeds)), seeds, 1
    while have < count:
        step = min(have, count - have)
        later = value[step:] < value[:-step]
        at, value = np.where(later, at[step:], at[:-step]), np.where(later, value[step:], value[:-step])
        have += step
    return at


def seed_runs(
    hasher: SubstringHasher, data: np.ndarray, offsets: np.ndarray, width: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Runs of string starts with one seed: text, start there, number, seed hash and run hash."""
    if len(data) < width:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashed = hasher.over(data)
    starts = np.arange(len(data) - seed + 1)
    seeds = hashed(starts, starts + seed)
    at = least_seeds(seeds, width - seed + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(at)]
    inside = np.arange(len(at)) + width <= offsets[text + 1]
    first = np.ones(len(at), bool)
    first[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(first & inside)
    # A run ends before the next one or where its text has no further whole string.
    n = np.minimum(np.append(np.flatnonzero(first), len(at))[np.cumsum(first)[begin]], offsets[text[begin] + 1] - width + 1) - begin
    run = hashed(begin, begin + n - 1 + width)
    return text[begin], begin - offsets[text[begin]], n, seeds[at[begin]], mix(run + n.astype(np.uint64))


def open_ranges(
    texts: pa.Array, runs: pa.ListArray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of all ``runs`` of strings in ``texts``, many texts at once.

    Yields bytes, offsets, and the row and place in its text of each range between offsets.
    """
    texts = texts.cast(pa.large_string())
    begun = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :]
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    rows = np.repeat(np.arange(len(runs)), pc.list_value_length(runs).to_numpy())
    starts, counts = (runs.flatten().field(name).to_numpy() for name in ("start", "n"))
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], (starts + counts)[order]
    apart = (starts[1:] != ends[:-1]) | (rows[1:] != rows[:-1])
    first, last = np.append(True, apart), np.append(apart, True)
    rows, starts, ends = rows[first], starts[first], ends[last] + width - 1
    total = np.append(0, np.cumsum(ends - starts))
    low = 0
    while low < len(rows):
        high = max(low + 1, int(np.searchsorted(total, total[low] + SLICE_BYTES, "right")) - 1)
        some = slice(low, high)
        joined = np.concatenate([data[s:e] for s, e in zip(begun[rows[some]] + starts[some], begun[rows[some]] + ends[some])])
        yield joined, total[low : high + 1] - total[low], rows[some], starts[some]
        low = high


def _runs(texts: DataFrame, width: int, seed: int) -> DataFrame:
    """The runs of whole texts, or of the strings that ``open`` lists for each text."""
    parts = "open" in texts.columns

    def ranges(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Bytes, offsets, and the row and place in its text of each range between offsets."""
        if not parts:
            for row, data, offsets in text_slices(batch.column(2)):
                yield data, offsets, row + np.arange(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
            return
        yield from open_ranges(batch.column(2), batch.column(3), width)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SubstringHasher()
        for batch in batches:
            places, keys = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for data, offsets, rows, begun in ranges(batch):
                part, start, n, least, run = seed_runs(hasher, data, offsets, width, seed)
                row = rows[part]
                columns = [places[row], keys[row], begun[part] + start, n, least.view(np.int64), run.view(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["place", "text_key", "start", "n", "seed", "run"]
                )

    return texts.mapInArrow(scan, RUNS)


def _piece_arrays(runs: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """``start`` and ``n`` of a list of runs."""
    if runs.values is None:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return runs.values.field("start").to_numpy(), runs.values.field("n").to_numpy()


def _cutter(width: int):
    @F.arrow_udf("struct<kept: binary, n_removed: bigint, n_spans: bigint>")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for t, r in zip(text, runs):
            whole = (t.as_py() or "").encode()
            starts, counts = _piece_arrays(r)
            if not len(starts):
                out.append({"kept": whole, "n_removed": 0, "n_spans": 0})
                continue
            data = np.frombuffer(whole, np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + counts - 1 + width, -1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append({"kept": data[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": spans})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return cut


def _shared_runs(runs: DataFrame) -> DataFrame:
    """``runs`` whose seed also stands in another document."""
    met = []
    # In parts, so that only a share of the runs and of their seeds lies in shuffle files at a time.
    for i in range(SHUFFLED_PARTS):
        part = runs.where(F.pmod("seed", F.lit(SHUFFLED_PARTS)) == i)
        seeds = part.groupBy("seed").agg(F.min("place").alias("low"), F.max("place").alias("high"))
        # Written first, so that its shuffle files are gone when the runs are shuffled.
        shared = written(seeds.where("low < high").select("seed"), "shared-seeds")
        # Hashing the few shared seeds saves sorting all runs.
        met.append(written(part.join(shared.hint("shuffle_hash"), "seed"), "shared-runs"))
        discard(shared)
    discard(runs)
    return reduce(DataFrame.union, met)


def _repeated_runs(runs: DataFrame) -> DataFrame:
    """Runs that share their seed with another document's and may share strings with it.

    ``first`` is the first place of an equal run.  Where it is the run's own place, other
    runs have the same seed, and their strings are still to be compared.
    """
    met = _shared_runs(runs)
    kinds = met.groupBy("seed", "run").agg(F.min("place").alias("first"))
    several = kinds.groupBy("seed").agg((F.count(F.lit(1)) > 1).alias("several"))
    judged = met.join(kinds.join(several, "seed").drop("seed"), "run").where("first < place OR several")
    repeated = written(judged.select("place", "text_key", "start", "n", "first"), "repeated-runs")
    discard(met)
    return repeated


def remove_repeated_spans(docs: DataFrame, width: int = WIDTH, seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Cut from each of ``docs`` (``doc_id``, ``text``) what an earlier document has.

    A byte goes if a string of ``width`` bytes covers it that also starts in a document
    with a smaller ``doc_id``.  Strings are judged on the input.  Returns the columns of
    ``docs`` and ``spans``: a struct of ``kept`` (the other bytes), ``n_removed`` and
    ``n_spans`` (runs of removed bytes).

    Null texts count as empty, and nothing is removed from texts below ``width`` bytes.
    A null ``doc_id`` comes after all others.  Rows with the same id do not affect each
    other.  An empty table gives an empty result.
    """
    keys = ["place", "text_key"]
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("place")
    own = docs.select(F.struct(*docs.columns).alias("doc"), place, F.xxhash64("text").alias("text_key"))
    texts = own.select(*keys, "doc.text")
    # Equal rows have equal runs, so each finds the runs of all.
    pieces = F.collect_set(F.struct("start", "n"))
    compared, repeated = texts, None
    for seed in [*seeds, width]:
        runs = _repeated_runs(written(_runs(compared, width, seed), "runs"))
        found = runs.where("first < place")
        repeated = found if repeated is None else repeated.union(found)
        compared = texts.join(runs.where("first = place").groupBy(*keys).agg(pieces.alias("open")), keys)
    marks = repeated.groupBy(*keys).agg(pieces.alias("runs"))
    return own.join(marks, keys, "left").select("doc.*", _cutter(width)("doc.text", "runs").alias("spans"))
