"""Remove runs of words that an earlier document already has, with suffix automata.

A passage of ``width`` words is known by its seed: the least hash among its shorter word
sequences.  Equal passages have equal seeds, so a passage whose seed stands in one document
only is unique.  The texts around each shared seed form a reference shard.  A shard's
suffix automaton grows document by document, and each document streams through it before
it is added: wherever the longest match that ends at a word has ``width`` words, an
earlier document has that passage.  Shards too large for one automaton are settled by
comparing each of their passages as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeway.llm.hot_keys import join_unique
from ridgeway.llm.span_dedup import least_seeds
from ridgeway.llm.storage import written
from ridgeway.llm.text_arrays import BYTE_CODES, WHITE_SPACE, mix, span_hashes, spans, text_slices, window_hashes

WIDTH = 50
SEED = 16
# Different texts around one seed that an automaton holds at most.
SHARD_TEXTS = 1000
# Odd, and 5 modulo 8, so that their powers repeat as late as possible.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
KEYS = ["place", "text_key"]
RUNS = "place bigint, text_key bigint, start bigint, n bigint, seed bigint, run_a bigint, run_b bigint"
PASSAGES = "place bigint, text_key bigint, start bigint, n bigint, run_a bigint, run_b bigint"
SHARDS = "seed bigint, place bigint, text_key bigint, start bigint, words array<bigint>"
FOUND = "place bigint, text_key bigint, start bigint, n bigint"


class SuffixAutomaton:
    """All word sequences of the texts added so far."""

    def __init__(self) -> None:
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self._next.append(after)
        self._length.append(length)
        self._link.append(link)
        return len(self._next) - 1

    def _target(self, state: int, word: int) -> int:
        """The state for ``state`` and ``word`` that holds no longer sequences; split off if need be."""
        old = self._next[state][word]
        if self._length[old] == self._length[state] + 1:
            return old
        new = self._state(self._length[state] + 1, dict(self._next[old]), self._link[old])
        self._link[old] = new
        while state >= 0 and self._next[state].get(word) == old:
            self._next[state][word] = new
            state = self._link[state]
        return new

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self._next[last]:
                last = self._target(last, word)
                continue
            new, state = self._state(self._length[last] + 1, {}, 0), last
            while state >= 0 and word not in self._next[state]:
                self._next[state][word] = new
                state = self._link[state]
            if state >= 0:
                self._link[new] = self._target(state, word)
            last = new

    def matches(self, words: list[int]) -> Iterator[int]:
        """For each word, the length of the longest known sequence that ends with it."""
        after, link = self._next, self._link
        state = length = 0
        for word in words:
            while state and word not in after[state]:
                state = link[state]
                length = self._length[state]
            if word in after[state]:
                state = after[state][word]
                length += 1
            yield length


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and where each text's words start."""
    starts, ends = spans(~WHITE_SPACE[data], offsets)
    return span_hashes(BYTE_CODES[data], starts, ends), np.searchsorted(starts, offsets)


def _range_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Two independent 64-bit hashes of ``words[start:end]`` for each range."""
    out = []
    for base in BASES:
        up = np.cumprod(np.append(np.uint64(1), np.full(len(words), base, np.uint64)))
        down = np.cumprod(np.append(np.uint64(1), np.full(len(words), pow(base, -1, 1 << 64), np.uint64)))
        sums = np.append(np.uint64(0), np.cumsum(mix(words ^ np.uint64(base)) * up[:-1]))
        out.append(mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)).view(np.int64))
    return out


def _seed_runs(words: np.ndarray, bounds: np.ndarray, width: int, seed: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with one seed: text, first passage, number, seed and run hashes."""
    if len(words) < width:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    seeds = window_hashes(words, seed)
    at = least_seeds(seeds, width - seed + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(at)]
    first = np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))
    begin = np.flatnonzero(first)
    last = np.minimum(np.append(begin[1:], len(at)), bounds[text[begin] + 1] - width + 1)
    begin, last = begin[last > begin], last[last > begin]
    return text[begin], begin - bounds[text[begin]], last - begin, seeds[at[begin]].view(np.int64), *_range_hashes(words, begin, last + width - 1)


def _batch(schema: str, columns: list[np.ndarray]) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def _runs(texts: DataFrame, width: int, seed: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            for row, data, offsets in text_slices(batch.column(2)):
                text, *run = _seed_runs(*_word_hashes(data, offsets), width, seed)
                yield _batch(RUNS, [*(k[row + text] for k in keys), *run])

    return texts.mapInArrow(scan, RUNS)


def _around_runs(texts: DataFrame, open_runs: DataFrame) -> DataFrame:
    """``texts`` with the list ``runs`` of what is still to be compared in them."""
    runs = open_runs.groupBy(*KEYS).agg(F.collect_set(F.struct("start", "n", "seed")).alias("runs"))
    return texts.join(runs, KEYS).select(*KEYS, "text", "runs")


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, list[dict]]]:
    """Each text's keys, word hashes and runs."""
    for place, key, text, runs in zip(*batch.columns):
        for _, data, offsets in text_slices(pa.array([text.as_py()])):
            yield place.as_py(), key.as_py(), _word_hashes(data, offsets)[0], runs.as_py()


def _shard_texts(texts: DataFrame, open_runs: DataFrame, width: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SHARDS.split(", ")]
        for batch in batches:
            for place, key, words, runs in _pieces(batch):
                parts = [words[r["start"] : r["start"] + r["n"] - 1 + width].view(np.int64) for r in runs]
                columns = [[r["seed"] for r in runs], [place] * len(runs), [key] * len(runs), [r["start"] for r in runs]]
                arrays = [*(pa.array(c, pa.int64()) for c in columns), pa.array(parts, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return _around_runs(texts, open_runs).mapInArrow(cut, SHARDS)


def _matched_in_shards(shards: DataFrame, width: int) -> DataFrame:
    """Passages that a text of an earlier document in the same shard has."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = at = automaton = None
        waiting: list[list[int]] = []
        for batch in batches:
            found: list[tuple[int, int, int, int]] = []
            for seed, place, key, start, words in zip(*(c.to_pylist() for c in batch.columns)):
                if seed != shard:
                    shard, at, automaton, waiting = seed, place, SuffixAutomaton(), []
                elif place != at:
                    for text in waiting:
                        automaton.add(text)
                    at, waiting = place, []
                lengths = automaton.matches(words)
                found += [(place, key, start + i - width + 1, 1) for i, n in enumerate(lengths) if n >= width]
                waiting.append(words)
            yield _batch(FOUND, list(np.array(found, np.int64).reshape(-1, 4).T))

    return shards.repartition("seed").sortWithinPartitions("seed", "place").mapInArrow(match, FOUND)


def _matched_as_wholes(texts: DataFrame, open_runs: DataFrame, width: int) -> DataFrame:
    """Passages of ``open_runs`` that an earlier document has, by comparing all of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, key, words, runs in _pieces(batch):
                starts = np.concatenate([np.arange(r["start"], r["start"] + r["n"]) for r in runs])
                same = np.ones(len(starts), np.int64)
                yield _batch(PASSAGES, [same * place, same * key, starts, same, *_range_hashes(words, starts, starts + width)])

    passages = written(_around_runs(texts, open_runs).mapInArrow(cut, PASSAGES), "passages")
    return _later_than_first(passages).where("first < place").select(*KEYS, "start", "n")


def _later_than_first(runs: DataFrame) -> DataFrame:
    """``runs`` with ``first``, the first place of an equal run."""
    kinds = runs.groupBy("run_a", "run_b").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("uses"))
    return join_unique(runs, written(kinds, "passage-kinds"), ["run_a", "run_b"], "uses").drop("uses")


def _repeated_passages(texts: DataFrame, width: int, seed: int, shard_texts: int) -> DataFrame:
    """``place``, ``text_key``, ``start`` and ``n`` of passages that earlier documents have."""
    runs = written(_runs(texts, width, seed), "passage-runs")
    seeds = runs.groupBy("seed").agg(F.min("place").alias("low"), F.max("place").alias("high"), F.count(F.lit(1)).alias("uses"))
    shared = written(seeds.where("low < high").select("seed", "uses"), "shared-seeds")
    met = written(join_unique(runs, shared, ["seed"], "uses").drop("uses"), "shared-runs")
    judged = written(_later_than_first(met), "judged-runs")
    # A run equal to an earlier one is repeated as a whole.  Of the others, those that share
    # their seed with a different run are compared word by word.
    others = judged.where("first = place")
    sizes = others.groupBy("seed").agg(F.count(F.lit(1)).alias("uses"), (F.min("run_a") < F.max("run_a")).alias("differ"))
    compared = written(join_unique(others, written(sizes, "shard-sizes").where("differ"), ["seed"], "uses"), "open-runs")
    shards = _shard_texts(texts, compared.where(F.col("uses") <= shard_texts), width)
    return (
        judged.where("first < place").select(*KEYS, "start", "n")
        .union(_matched_in_shards(shards, width))
        .union(_matched_as_wholes(texts, compared.where(F.col("uses") > shard_texts), width))
    )


def _cutter(width: int):
    @F.arrow_udf("struct<kept: string, n_words: bigint, n_removed: bigint>")
    def cut(text: pa.Array, passages: pa.Array) -> pa.Array:
        out = []
        for t, found in zip(text, passages):
            words = (t.as_py() or "").encode().split()
            n_words = len(words)
            if found.values is not None:
                starts, counts = (found.values.field(name).to_numpy() for name in ("start", "n"))
                edges = np.zeros(n_words + 1, np.int64)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + counts - 1 + width, -1)
                words = list(compress(words, np.cumsum(edges)[:-1] == 0))
            out.append({"kept": b" ".join(words).decode(), "n_words": n_words, "n_removed": n_words - len(words)})
        return pa.array(out, pa.struct([("kept", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return cut


def remove_repeated_passages(
    docs: DataFrame, width: int = WIDTH, seed: int = SEED, shard_texts: int = SHARD_TEXTS
) -> DataFrame:
    """Cut from each of ``docs`` (``doc_id``, ``text``) the passages that an earlier document has.

    A word goes if a run of ``width`` words covers it that also starts in a document with a
    smaller ``doc_id``.  Words are separated by ASCII white space and compared as they are;
    passages are judged on the input.  Returns the columns of ``docs`` and ``passages``: a
    struct of ``kept`` (the other words, joined by single spaces), ``n_words`` and ``n_removed``.

    ``seed`` is the length of the word sequences by which passages find each other.  It and
    ``shard_texts``, the most texts that one automaton holds, change only the cost.

    Null texts have no words.  Texts below ``width`` words stay whole.  A null ``doc_id``
    comes after all others, and rows with the same id do not affect each other.  A column of
    ``docs`` named ``passages`` is replaced.  An empty table gives an empty result.
    """
    docs = docs.drop("passages")
    place = F.coalesce("doc_id", F.lit((1 << 63) - 1)).cast("long").alias("place")
    own = docs.select(F.struct(*docs.columns).alias("doc"), place, F.xxhash64("text").alias("text_key"))
    found = _repeated_passages(own.select(*KEYS, "doc.text"), width, seed, shard_texts)
    marks = found.groupBy(*KEYS).agg(F.collect_set(F.struct("start", "n")).alias("found"))
    return own.join(marks, KEYS, "left").select("doc.*", _cutter(width)("doc.text", "found").alias("passages"))
