"""Join texts that share most of their word n-grams.

Every text gets one MinHash prefix in each tree of an LSH forest.  In each tree, texts
with a common prefix meet the prefix's leader, first at full depth and then at ever
shorter prefixes, down to the depth at which the trees together reach the target recall.
Pairs found so are verified on their exact n-gram sets, and verified links form classes.

Texts that met in no tree, or only a leader unlike them, may still resemble each other.
So all texts are joined by their rarest n-grams: two similar texts must share one near the
start of their n-grams in order of frequency, while the n-grams of a common template
come late.  First, in a few turns, each text is compared with one member of the main class
around each of its n-grams, at a cost in proportion to the texts.  What this joins needs no
more comparing.  Then all pairs that still are in different classes are compared, so that
no similar pair is left apart.

Similar texts are always in one class, so links are counted within classes.  A large class is
dealt into blocks, and each pair of blocks is compared at once by a matrix product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeway.llm.storage import discard, written
from ridgeway.llm.text_arrays import BYTE_CODES, LOWER, WHITE_SPACE, mix, span_hashes, spans, text_slices, window_hashes

WORDS = 5
TREES = 12
DEPTH = 6
# Counters among which n-grams are spread to tell rare ones from common ones.
COUNTERS = 1 << 20
# Counters that are shuffled as one value, and where each of them stops.
COUNTERS_AT_ONCE = 1 << 12
MOST_COUNTED = (1 << 32) - 1
# Turns in which texts are compared with single members of other classes before all pairs are.
HEAD_TURNS = 2
# Most texts and bytes of text in a block of a large class, about.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 1 << 24
# Columns of a matrix of texts and n-grams that are multiplied at once.
COLUMNS_AT_ONCE = 4096
# 64-bit words of the parity bits that a text has in place of its n-grams.
PARITY = [f"parity{i}" for i in range(8)]
# Allowance for rounding when shares of n-grams are compared.
ROUNDING = 1e-6


def least_depth(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which a pair of this similarity meets in some tree often enough."""
    enough = [d for d in range(1, depth + 1) if 1 - (1 - similarity**d) ** trees >= recall]
    return max(enough, default=1)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, and the text of each; a shorter text is one n-gram."""
    starts, ends = spans(~WHITE_SPACE[data], offsets)
    hashes = span_hashes(BYTE_CODES[LOWER[data]], starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    windows = window_hashes(hashes, words)
    inside = text[: len(windows)] == text[words - 1 :][: len(windows)]
    counts = np.bincount(text, minlength=len(offsets) - 1)
    begun = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = [window_hashes(hashes[begun[i] : begun[i] + counts[i]], int(counts[i]))[0] for i in short]
    found = np.concatenate([windows[inside], np.array(whole, np.uint64)])
    owner = np.concatenate([text[: len(windows)][inside], short])
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def forest_keys(hashes: np.ndarray, owner: np.ndarray, depths: range) -> tuple[np.ndarray, np.ndarray]:
    """Per text with n-grams, a hash of its prefix for each tree and depth."""
    texts, begun = np.unique(owner, return_index=True)
    seeds = mix(np.arange(1, TREES * depths[0] + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    keys = []
    for tree in range(TREES):
        prefix = np.full(len(texts), tree + 1, np.uint64)
        for depth in range(1, depths[0] + 1):
            seed = seeds[tree * depths[0] + depth - 1]
            least = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), begun)
            prefix = mix(prefix * np.uint64(31) + least)
            if depth in depths:
                keys.append(prefix)
    return texts, np.stack(keys, axis=1)


def _prefixes(texts: DataFrame, words: int, depths: range) -> DataFrame:
    """``node``, ``prefix`` and ``turn``, by which the leaders differ from tree to tree."""
    turns = np.repeat(np.arange(TREES), len(depths)).astype(np.int64) * 0x1F3D5B79A2C4E687 % (1 << 62) * 2 + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, owner = shingles(data, offsets, words)
                if len(owner):
                    found, keys = forest_keys(hashes, owner, depths)
                    columns = [np.repeat(nodes[row + found], len(turns)), keys.ravel().view(np.int64), np.tile(turns, len(found))]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["node", "prefix", "turn"])

    return texts.select("node", "text").mapInArrow(scan, "node bigint, prefix bigint, turn bigint")


def _similar(words: int, similarity: float):
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        known: dict[str, np.ndarray] = {}

        def grams(text: str) -> np.ndarray:
            if text not in known:
                if len(known) > 64:
                    known.clear()
                data = np.frombuffer(text.encode(), np.uint8)
                known[text] = np.unique(shingles(data, np.array([0, len(data)]), words)[0])
            return known[text]

        out = []
        for x, y in zip(a, b):
            left, right = grams(x.as_py()), grams(y.as_py())
            both = len(np.intersect1d(left, right, assume_unique=True))
            out.append(both >= similarity * (len(left) + len(right) - both))
        return pa.array(out, pa.bool_())

    return similar


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node that links (``a``, ``b``) lead to.

    Turns of large and small stars hang every node onto a smaller neighbour until only
    stars are left, which takes about as many turns as the logarithm of the longest path.
    """

    def hung(pairs: DataFrame, larger_only: bool) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        joined = pairs.join(least, "a")
        below = joined.where("b > a" if larger_only else "b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        return below if larger_only else below.union(least.select("a", F.col("root").alias("b")))

    state, seen, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), None, []
    while True:
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hung(both, True).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        state = written(hung(large.where("a <> b").distinct(), False).where("a <> b").distinct(), "stars")
        discard(*before)
        before = [state]
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def text_node(docs: DataFrame) -> DataFrame:
    """Add ``node``: a hash of ``text``, null without any word."""
    return docs.withColumn("node", F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("text")))


def _distinct_shingles(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different n-grams, in order of text."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _gram_counts(texts: DataFrame, words: int) -> np.ndarray:
    """In how many texts the n-grams of each counter stand; never too low for any of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                hashes, _ = _distinct_shingles(*shingles(data, offsets, words))
                total += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        blocks = np.minimum(total, MOST_COUNTED).astype("<u4").reshape(-1, COUNTERS_AT_ONCE)
        used = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([blocks[i].tobytes() for i in used], pa.binary())], names=["block", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS_AT_ONCE, np.int64)
        for counts in parts["counts"]:
            total += np.frombuffer(counts.as_py(), "<u4")
        summed = np.minimum(total, MOST_COUNTED).astype("<u4").tobytes()
        return pa.table({"block": parts["block"][:1], "counts": pa.array([summed], pa.binary())})

    columns = "block int, counts binary"
    # Written first, so that its shuffle files are gone when the texts are scanned again.
    kept = written(texts.select("text").mapInArrow(count, columns).groupBy("block").applyInArrow(add, columns), "gram-counts")
    table = kept.toArrow()
    discard(kept)
    counts = np.zeros((COUNTERS // COUNTERS_AT_ONCE, COUNTERS_AT_ONCE), np.uint32)
    for block, found in zip(table["block"].to_pylist(), table["counts"].to_pylist()):
        counts[block] = np.frombuffer(found, "<u4")
    counts = counts.ravel()
    # Every task gets a copy, so it is as narrow as the counts allow.
    return counts.astype(np.min_scalar_type(counts.max()))


def _rarest_grams(texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The n-grams of each text, rarest first, of which a similar text no shorter or longer shares one.

    Returns ``gram``, ``node``, ``place`` in the order and ``size``, the text's n-grams.
    """
    counts = _gram_counts(texts, words)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, owner = _distinct_shingles(*shingles(data, offsets, words))
                times = counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.lexsort((hashes, times, owner))
                hashes, times = hashes[order], times[order]
                sizes = np.bincount(owner, minlength=len(offsets) - 1)
                size = sizes[owner]
                place = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
                kept = (place <= size * (1 - similarity) + ROUNDING) & (times > 1)
                columns = [hashes[kept].view(np.int64), nodes[row + owner[kept]], place[kept], size[kept]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["gram", "node", "place", "size"])

    return texts.select("node", "text").mapInArrow(scan, "gram bigint, node bigint, place bigint, size bigint")


def _grams_between_classes(grams: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows of ``grams`` whose n-gram stands in texts of more than one class."""
    same = Window.partitionBy("gram")
    shared = written(grams.withColumn("other", F.min("node").over(same) != F.max("node").over(same)).where("other").drop("other"), "rarest-grams")
    placed = shared.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.withColumn("apart", F.min("root").over(same) != F.max("root").over(same)).where("apart")
    found = written(apart.select(grams.columns), "open-grams")
    discard(shared)
    return found


def _with_parity(grams: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Add ``PARITY``: for each bit, whether an odd number of the text's n-grams fall on it.

    Two texts differ in at least as many n-grams as they differ in bits.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch.column(1)):
                hashes, owner = _distinct_shingles(*shingles(data, offsets, words))
                if len(owner):
                    # In order of hash, the n-grams of a word stand together.
                    word = owner * len(PARITY) + (hashes >> np.uint64(61)).astype(np.int64)
                    filled, begun = np.unique(word, return_index=True)
                    bits = np.zeros((len(offsets) - 1) * len(PARITY), np.uint64)
                    bits[filled] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes & np.uint64(63)), begun)
                    columns = [nodes[row : row + len(offsets) - 1], *bits.view(np.int64).reshape(-1, len(PARITY)).T.copy()]
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["node", *PARITY])

    parity = texts.select("node", "text").mapInArrow(scan, "node bigint, " + ", ".join(f"{c} bigint" for c in PARITY))
    return written(grams.join(parity, "node"), "parity")


def _near(other: Callable[[str], str], similarity: float) -> Column:
    """Whether two texts may be similar, by their sizes and parity bits; ``other`` names the second one's columns."""
    size, size_b = F.col("size"), F.col(other("size"))
    bits = reduce(Column.__add__, [F.bit_count(F.col(c).bitwiseXOR(F.col(other(c)))) for c in PARITY])
    return (F.least(size, size_b) + ROUNDING >= F.greatest(size, size_b) * similarity) & (
        bits <= (size + size_b) * ((1 - similarity) / (1 + similarity)) + ROUNDING
    )


def _pairs_with_heads(grams: DataFrame, roots: DataFrame, similarity: float, turn: int) -> DataFrame:
    """Pairs (``a``, ``b``) of texts and one member of another class for each of their rarest n-grams.

    The member differs from turn to turn.  There are no more pairs than rows in ``grams``.
    """
    placed = grams.join(roots, "node")
    head = F.min(F.struct("root", F.xxhash64("node", F.lit(turn)).alias("draw"), "node", "size", *PARITY)).alias("head")
    return (
        placed.join(placed.groupBy("gram").agg(head), "gram")
        .where((F.col("root") != F.col("head.root")) & _near("head.{}".format, similarity))
        .select(F.least("node", "head.node").alias("a"), F.greatest("node", "head.node").alias("b"))
        .distinct()
    )


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after ``links`` between nodes of different classes."""
    ends = links.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b")
    moved = connected(ends.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    joined = roots.join(moved.toDF("root", "new_root"), "root", "left")
    merged = written(joined.select("node", F.coalesce("new_root", "root").alias("root")), "roots")
    discard(roots, moved)
    return merged


def _links_between_classes(grams: DataFrame, roots: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Similar pairs (``a``, ``b``) from different classes, found by their rarest common n-gram.

    The least root of an n-gram is mostly that of its largest class.  Members of that
    class are only joined with the others, so that a large class costs no pairs.
    """
    placed = grams.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    shared = placed.groupBy("gram").agg(F.min("root").alias("main"), F.max("root").alias("last")).where("main <> last")
    members = written(
        placed.join(shared.select("gram", "main"), "gram").withColumn("in_main", F.col("root") == F.col("main")).drop("main"),
        "shared-grams",
    )
    # Of a pair, the text with fewer n-grams has the common one this early.
    early = F.col("place") <= F.col("size") * ((1 - similarity) / (1 + similarity)) + ROUNDING
    short = members.where(early).select("gram", *[F.col(c).alias(f"{c}_a") for c in ("node", "place", "size", "root", "in_main", *PARITY)])
    needed = F.col("size") + F.col("size_a")
    fits = (
        (F.col("root") != F.col("root_a"))
        & (F.struct("size_a", "node_a") < F.struct("size", "node"))
        & _near("{}_a".format, similarity)
        & (F.least(F.col("size") - F.col("place"), F.col("size_a") - F.col("place_a")) + ROUNDING >= needed * (similarity / (1 + similarity)))
    )
    joined = [short.where("NOT in_main_a").join(members, "gram"), short.where("in_main_a").join(members.where("NOT in_main"), "gram")]
    pairs = [j.where(fits).select(F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b")) for j in joined]
    tried = _compared(reduce(DataFrame.union, pairs).distinct(), texts, words, similarity)
    links = written(tried.where("similar").select("a", "b"), "more-links")
    discard(members)
    return links


def _compared(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Add ``similar`` to ``pairs`` of nodes ``a`` and ``b``."""
    return (
        pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
        .withColumn("similar", _similar(words, similarity)("text_a", "text_b"))
        .drop("text_a", "text_b")
    )


def _class_links(texts: DataFrame, roots: DataFrame, words: int, similarity: float) -> DataFrame:
    """``node``, ``root`` and ``n_links``, the number of texts similar to it, for the texts of each class."""
    members = written(
        texts.join(roots.union(roots.select("root", "root").distinct()), "node").select("node", "root", "text"), "members"
    )
    discard(texts, roots)
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).cast("int")
    sized = members.join(sizes.select("root", "n", parts.alias("parts")), "root")
    # Each text meets every block of its class.
    blocks = (
        sized.where("n > 2")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "text")
    )

    def count(table: pa.Table) -> pa.Table:
        similar = _similar_texts(table["text"].combine_chunks(), words, similarity)
        part = table["part"].to_numpy()
        if part.min() < part.max():
            similar &= part[:, None] != part
        elif table["low"][0] != table["high"][0]:
            similar[:] = False
        return pa.table({"node": table["node"], "root": table["root"], "n_links": similar.sum(axis=1)})

    counted = blocks.groupBy("root", "low", "high").applyInArrow(count, "node bigint, root bigint, n_links bigint")
    # The two texts of a class of two are linked.
    twos = sized.where("n = 2").select("node", "root", F.lit(1).cast("long").alias("n_links"))
    return counted.groupBy("node", "root").agg(F.sum("n_links").alias("n_links")).union(twos)


def _similar_texts(texts: pa.Array, words: int, similarity: float) -> np.ndarray:
    """A square table that tells which of ``texts`` are similar to which others."""
    found = []
    for row, data, offsets in text_slices(texts):
        hashes, owner = _distinct_shingles(*shingles(data, offsets, words))
        found.append((hashes, owner + row))
    hashes, owner = (np.concatenate(c) for c in zip(*found))
    sizes = np.bincount(owner, minlength=len(texts))
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    begun = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    times = np.diff(np.append(begun, len(hashes)))
    # N-grams that stand in the same texts share a column.
    places = np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), begun)
    _, first, weights = np.unique(np.where(times > 1, places, 0), return_index=True, return_counts=True)
    weights, first = weights[times[first] > 1], first[times[first] > 1]
    both = np.zeros((len(texts), len(texts)))
    for start in range(0, len(first), COLUMNS_AT_ONCE):
        grams = first[start : start + COLUMNS_AT_ONCE]
        column = np.repeat(np.arange(len(grams)), times[grams])
        entry = np.arange(len(column)) - np.repeat(np.cumsum(times[grams]) - times[grams], times[grams]) + np.repeat(begun[grams], times[grams])
        stands = np.zeros((len(texts), len(grams)), np.float32)
        stands[owner[entry], column] = 1
        both += (stands * weights[start : start + COLUMNS_AT_ONCE].astype(np.float32)) @ stands.T
    similar = both >= similarity * (sizes[:, None] + sizes - both)
    np.fill_diagonal(similar, False)
    return similar


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the different texts with words."""
    nodes = text_node(docs.select("text")).where("node IS NOT NULL")
    return written(nodes.groupBy("node").agg(F.first("text").alias("text")), "texts")


def _text_roots(texts: DataFrame, similarity: float, words: int = WORDS, recall: float = 0.995) -> DataFrame:
    """``node`` and ``root``, the least node of its class, for texts that are not the root of theirs."""
    depths = range(DEPTH, least_depth(similarity, recall) - 1, -1)
    # Written, as the leaders are found among them before they are joined with these.
    prefixes = written(_prefixes(texts, words, depths), "prefixes")
    leaders = (
        prefixes.groupBy("prefix", "turn")
        .agg(F.min(F.expr("node ^ turn")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("prefix", F.expr("first ^ turn").alias("leader"))
    )
    pairs = (
        prefixes.join(leaders, "prefix")
        .where("node <> leader")
        .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
        .distinct()
    )
    links = written(_compared(pairs, texts, words, similarity).where("similar").select("a", "b"), "links")
    discard(prefixes)
    roots = connected(links)

    rarest = _grams_between_classes(_rarest_grams(texts, words, similarity), roots)
    nodes = rarest.select("node").distinct()
    some = written(texts.join(nodes, "node", "left_semi"), "open-texts")
    grams = _with_parity(rarest, some, words)
    own = written(nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")), "roots")
    discard(rarest)
    more = []
    for turn in range(HEAD_TURNS):
        tried = _compared(_pairs_with_heads(grams, own, similarity, turn), some, words, similarity)
        found = written(tried.where("similar").select("a", "b"), "head-links")
        more.append(found)
        if found.isEmpty():
            break
        own = _merged(own, found)
    more.append(_links_between_classes(grams, own, some, words, similarity))
    discard(grams, own, some)
    added = reduce(DataFrame.union, more)
    if not added.isEmpty():
        before, roots = roots, connected(links.union(added))
        discard(before)
    discard(links, *more)
    return roots


def text_classes(docs: DataFrame, similarity: float = 0.8, words: int = WORDS, recall: float = 0.995) -> DataFrame:
    """Classes of the different texts of ``docs``: ``node``, ``root`` and ``n_links``.

    ``n_links`` is the number of different texts that are similar.  Only texts with a link to
    another one are listed.  ``recall`` is the share of barely similar pairs that should meet in
    the forest; it changes only the cost, as the others are found by their rarest n-grams.
    """
    texts = _distinct_texts(docs)
    return _class_links(texts, _text_roots(texts, similarity, words, recall), words, similarity)


def near_copy_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The class of near copies that each of ``docs`` (``doc_id``, ``text``) belongs to.

    Texts are linked if the Jaccard similarity of their sets of five-word n-grams, with
    A-Z lower-cased, is at least ``similarity``.  Returns ``doc_id``, ``class_id`` (the
    smallest ``doc_id`` of the class), ``n_copies`` (other rows with the same text) and
    ``n_links`` (different texts that the text is linked to).

    A text of fewer than five words is one n-gram.  Null texts and those without words
    are classes of their own.  Repeated rows are copies, other columns are ignored, and
    an empty table gives an empty result.
    """
    nodes = text_node(docs.select("doc_id", "text")).drop("text")
    same = nodes.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("least"), (F.count(F.lit(1)) - 1).alias("n_copies"))
    texts = written(
        same.join(text_classes(docs, similarity), "node", "left").withColumn("root", F.coalesce("root", "node")), "classes"
    )
    classes = texts.groupBy("root").agg(F.min("least").alias("class_id"))
    return nodes.join(texts.join(classes, "root"), "node", "left").select(
        "doc_id",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def without_near_copies(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one row of each class of near copies, and every row without words."""
    nodes = text_node(docs)
    texts = _distinct_texts(docs)
    others = _text_roots(texts, similarity).select("node")
    discard(texts)
    one = nodes.where("node IS NOT NULL").join(others, "node", "left_anti").dropDuplicates(["node"])
    return one.unionByName(nodes.where("node IS NULL")).select(docs.columns)
