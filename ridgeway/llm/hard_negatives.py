"""Find hard negatives for contrastive training with an inverted multi-index.

Vectors are cut in half, and each half has its own codebook.  A pair of codewords is a cell.
How well an anchor can score in a cell is bounded by its scores with both codewords and
the radii around them.  Cells are dealt to blocks, and an anchor goes only to blocks that can
hold a result.  There it visits the cells by falling bound, from a heap over the two sorted
lists of half scores, and stops once no further cell can change what it has found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeway.llm.storage import written

# Vectors that the codebooks are fitted on, and codewords of each half.
SAMPLE_ROWS = 10_000
CODEWORDS = 32
# Vectors that one task holds at a time.
BLOCK_ROWS = 16_384
# Vectors that an anchor scores before it first asks whether it is done.
FIRST_LOOK = 512

CODED = "vec_id bigint, label bigint, vector array<bigint>, width int, a int, b int, radius_a double, radius_b double"
ASKED = "block bigint, vec_id bigint, label bigint, vector array<bigint>, positives array<struct<vec_id: bigint, score: bigint>>"
FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
Books = dict[int, tuple[np.ndarray, np.ndarray]]


def _codebook(points: np.ndarray, codewords: int, rounds: int = 8) -> np.ndarray:
    """Cluster centres, started from spread-out points."""
    centres = points[:1]
    distance = ((points - centres[0]) ** 2).sum(axis=1)
    while len(centres) < codewords and distance.max() > 0:
        centres = np.vstack([centres, points[distance.argmax()]])
        distance = np.minimum(distance, ((points - centres[-1]) ** 2).sum(axis=1))
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        centres = np.stack([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[-1] // 2
    return vectors[..., :middle], vectors[..., middle:]


def fit_codebooks(sample: list[list[int]], codewords: int = CODEWORDS) -> Books:
    """Two codebooks for each vector length in ``sample``."""
    widths = {len(v) for v in sample}
    return {w: tuple(_codebook(h, codewords) for h in _halves(np.array([v for v in sample if len(v) == w], float))) for w in widths}


def _books_for(books: Books, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths that the sample missed have one cell, around zero."""
    return books.get(width) or _halves(np.zeros((1, width)))


def _by_width(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of each vector length and their matrix."""
    widths = vectors.value_lengths().to_numpy()
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        yield rows, vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), width)


def _coded(vectors: DataFrame, books: Books) -> DataFrame:
    """``vectors`` with the cell of each and its distances from both codewords."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _by_width(batch.column(2)):
                cells, radii = [], []
                for half, book in zip(_halves(matrix.astype(float)), _books_for(books, matrix.shape[1])):
                    cells.append(_nearest(half, book))
                    radii.append(np.sqrt(((half - book[cells[-1]]) ** 2).sum(axis=1)))
                extra = [np.full(len(rows), matrix.shape[1], np.int32), *(c.astype(np.int32) for c in cells), *radii]
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows)).columns, *map(pa.array, extra)],
                    ["vec_id", "label", "vector", "width", "a", "b", "radius_a", "radius_b"],
                )

    return vectors.select("vec_id", "label", "vector").mapInArrow(assign, CODED)


@dataclass(frozen=True)
class Cells:
    """All cells of one vector length: codewords, radii and the blocks they are dealt to."""

    a: np.ndarray
    b: np.ndarray
    radius_a: np.ndarray
    radius_b: np.ndarray
    block: np.ndarray
    parts: np.ndarray

    def bounds(self, anchors: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The most that each anchor can score in each cell."""
        (left, right), (book_a, book_b) = _halves(anchors), books
        upper = left @ book_a.T[:, self.a] + right @ book_b.T[:, self.b]
        upper += np.outer(np.linalg.norm(left, axis=1), self.radius_a) + np.outer(np.linalg.norm(right, axis=1), self.radius_b)
        return upper + 1e-6 * (1 + np.abs(upper))


def _deal(coded: DataFrame, block_rows: int) -> tuple[dict[int, Cells], DataFrame]:
    """Deal cells to blocks of about ``block_rows`` vectors; a larger cell gets several.

    There are at most as many cells as pairs of codewords for each vector length.
    """
    found = coded.groupBy("width", "a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("radius_a"), F.max("radius_b"))
    rows = sorted(map(tuple, found.collect()))
    dealt, block, room, before = [], -1, 0, None
    for width, a, b, n, radius_a, radius_b in rows:
        parts = -(-n // block_rows)
        if n > room or width != before:
            block, room = block + 1, block_rows
        dealt.append((width, a, b, radius_a, radius_b, block, parts))
        block, room, before = block + parts - 1, room - n if parts == 1 else 0, width
    cells = {}
    for width in {r[0] for r in rows}:
        cells[width] = Cells(*(np.array(c) for c in list(zip(*(d for d in dealt if d[0] == width)))[1:]))
    schema = "width int, a int, b int, radius_a double, radius_b double, block bigint, parts bigint"
    places = coded.sparkSession.createDataFrame(dealt, schema).drop("radius_a", "radius_b")
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return cells, coded.join(F.broadcast(places), ["width", "a", "b"]).withColumn("block", F.col("block") + part)


def _routed(anchors: DataFrame, books: Books, cells: dict[int, Cells], best: bool | None) -> DataFrame:
    """``anchors`` once for each block in which they may score ``least`` or more.

    With ``best`` only the most promising block is named; if it is False, only the others.
    """

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1024):
                batch = whole.slice(begin, 1024)
                for rows, matrix in _by_width(batch["vector"]):
                    known = cells[matrix.shape[1]]
                    upper = known.bounds(matrix.astype(float), _books_for(books, matrix.shape[1]))
                    top = known.block[upper.argmax(axis=1)]
                    least = batch["least"].to_numpy(zero_copy_only=False)[rows]
                    for first, parts in sorted(set(zip(known.block.tolist(), known.parts.tolist()))):
                        asks = upper[:, (known.block == first) & (known.parts == parts)].max(axis=1) >= least
                        if best is not None:
                            asks &= (top == first) == best
                        for block in range(first, first + parts):
                            chosen = batch.take(pa.array(rows[asks])).select(["vec_id", "label", "vector", "positives"])
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(chosen), block)), *chosen.columns], ["block", *chosen.schema.names]
                            )

    return anchors.select("vec_id", "label", "vector", "positives", F.col("least").cast("double")).mapInArrow(route, ASKED)


class Block:
    """Vectors of one block, ordered by cell."""

    def __init__(self, rows: pa.Table, books: Books) -> None:
        rows = rows.sort_by([("a", "ascending"), ("b", "ascending")])
        self.ids, self.labels, a, b = (rows[name].to_numpy() for name in ("vec_id", "label", "a", "b"))
        self.vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        self._books = _books_for(books, self.vectors.shape[1])
        starts = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
        self._cells = {(a[s], b[s]): (s, e) for s, e in zip(starts, np.append(starts[1:], len(a)))}
        self._words = [np.unique(a), np.unique(b)]
        self._radii = [
            np.array([rows[f"radius_{half}"].to_numpy()[codes == w].max() for w in words])
            for half, codes, words in zip("ab", (a, b), self._words)
        ]

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Every cell's bound and rows, by falling bound."""
        lists = []
        for half, book, words, radii in zip(_halves(anchor.astype(float)), self._books, self._words, self._radii):
            upper = book[words] @ half + np.linalg.norm(half) * radii
            order = np.argsort(-upper)
            lists.append((upper[order].tolist(), words[order].tolist()))
        (upper_a, words_a), (upper_b, words_b) = lists
        heap = [(-upper_a[0] - upper_b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if (cell := self._cells.get((words_a[i], words_b[j]))) is not None:
                yield -bound + 1e-6 * (1 - bound if bound < 0 else 1 + bound), *cell
            if j + 1 < len(upper_b):
                heapq.heappush(heap, (-upper_a[i] - upper_b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(upper_a):
                heapq.heappush(heap, (-upper_a[i + 1] - upper_b[0], i + 1, 0))

    def search(self, anchor: np.ndarray, usable: np.ndarray, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the ``k`` best ``usable`` vectors in each window of scores."""
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        waiting: list[np.ndarray] = []
        look, size = FIRST_LOOK, 0

        def score() -> None:
            rows = np.concatenate(waiting)
            rows = rows[usable[rows]]
            scores = self.vectors[rows] @ anchor
            for i, (low, high) in enumerate(windows):
                least = max(low, best[i][1][-1]) if len(best[i][1]) == k else low
                fits = np.flatnonzero((scores >= least) & (scores <= high))
                if len(fits):
                    ids, found = np.append(best[i][0], self.ids[rows[fits]]), np.append(best[i][1], scores[fits])
                    order = np.lexsort((ids, -found))[:k]
                    best[i] = ids[order], found[order]

        for bound, start, end in self.cells(anchor):
            if size >= look:
                score()
                waiting, size, look = [], 0, 2 * look
                if all(bound < low or (len(scores) == k and scores[-1] > bound) for (low, _), (_, scores) in zip(windows, best)):
                    return best
            waiting.append(np.arange(start, end))
            size += end - start
        if waiting:
            score()
        return best


def _searched(blocks: DataFrame, anchors: DataFrame, books: Books, k: int, range_pct: tuple[int, int]) -> DataFrame:
    """For each anchor in each block: the best of its label, or the best others for each positive."""
    low, high = range_pct

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts, block = None, [], None
        for batch in batches:
            found = []
            for group in batch["block"].unique().to_pylist():
                rows = pa.Table.from_batches([batch]).filter(pc.equal(batch["block"], group))
                if group != at:
                    at, parts, block = group, [], None
                asks = rows["asks"].combine_chunks()
                parts.append(rows.filter(pc.invert(asks)))
                asking = rows.filter(asks)
                if not len(asking):
                    continue
                if block is None:
                    block, parts = Block(pa.concat_tables(parts), books), []
                for anchor_id, label, vector, positives in zip(*(asking[c].to_pylist() for c in ("vec_id", "label", "vector", "positives"))):
                    if positives is None:
                        usable, windows, named = (block.labels == label) & (block.ids != anchor_id), [(-np.inf, np.inf)], [(None, None)]
                    else:
                        usable, named = block.labels != label, [(p["vec_id"], p["score"]) for p in positives]
                        windows = [(-(-low * s // 100), high * s // 100) for _, s in named]
                    for name, (ids, scores) in zip(named, block.search(np.array(vector, np.int64), usable, windows, k)):
                        found += [(anchor_id, *name, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
            columns = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f.split()[0] for f in FOUND.split(", ")])

    rows = blocks.withColumn("asks", F.lit(False)).unionByName(anchors.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return rows.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(search, FOUND)


def _first(rows: DataFrame, keys: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    range_pct: tuple[int, int] = (50, 95),
    codewords: int = CODEWORDS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Vectors of other labels that score nearly as well with an anchor as its own label's do.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, of integers whose products fit 64 bits;
    anchors are the rows for which ``is_anchor`` holds.  A score is an inner product.  An anchor's
    positives are its ``positives`` best other vectors of the same label.  For each, the
    ``negatives`` best vectors of another label are returned whose score lies within
    ``range_pct`` percent of the positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.  Ties go to the smaller id.

    The result is exact.  The codebooks are fitted on ``SAMPLE_ROWS`` vectors, chosen by a hash
    of their id, and like ``block_rows`` change only the cost.  Of equal vectors with one label
    only the smallest ids can be among the best, and only these are searched.

    Rows with a null or without components take no part.  Of rows with one id, the least by
    label and vector counts.  Only vectors of one length are compared.  Fewer rows are returned
    where fewer fit; an empty table gives an empty result.
    """
    usable = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0")
    whole = vectors.where(usable).select("vec_id", is_anchor.alias("anchor"), F.struct(F.col("label").cast("long").alias("label"), "vector").alias("row"))
    whole = written(whole.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor"), "vectors")
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").collect()
    books = fit_codebooks([r.vector for r in sample], codewords)

    same = Window.partitionBy("label", "vector").orderBy("vec_id")
    distinct = whole.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= max(positives + 1, negatives))
    cells, blocks = _deal(written(_coded(distinct, books), "coded-vectors"), block_rows)
    blocks = blocks.select("block", "vec_id", "label", "vector", "a", "b", "radius_a", "radius_b")

    anchors = whole.where("anchor").select("vec_id", "label", "vector")
    no_positives = F.lit(None).cast("array<struct<vec_id: bigint, score: bigint>>").alias("positives")
    asking = anchors.withColumns({"positives": no_positives, "least": F.lit(float("-inf"))})
    # The most promising block first; its results tell which others can still matter.
    near = written(_searched(blocks, _routed(asking, books, cells, True), books, positives, range_pct), "near-positives")
    least = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst"))
    asking = asking.drop("least").join(least.where(F.col("n") >= positives), "vec_id", "left")
    asking = asking.withColumn("least", F.coalesce("worst", F.lit(float("-inf"))))
    others = _searched(blocks, _routed(asking, books, cells, False), books, positives, range_pct)
    best = _first(near.union(others), ["anchor_id"], positives)

    named = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"), (F.min("score") * range_pct[0] / 100).alias("least")
    )
    asking = written(anchors.join(named, "vec_id"), "positives")
    found = _searched(blocks, _routed(asking, books, cells, None), books, negatives, range_pct)
    return _first(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
