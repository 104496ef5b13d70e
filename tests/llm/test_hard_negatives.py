import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ridgeway.llm.hard_negatives import Block, _halves, _nearest, fit_codebooks, mine_hard_negatives
from ridgeway.llm.top_products import scaled_vectors
from ridgeway.sources.tables import read_table


def slow_negatives(rows, is_anchor, positives=5, negatives=3):
    """Score every vector with every anchor."""
    out = []
    for anchor_id, label, vector in rows:
        if not is_anchor(anchor_id):
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor_id and len(v) == len(vector))
        for score, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            out += [(anchor_id, positive_id, r, i, -score, -s) for r, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


def mined(vectors, is_anchor, **options):
    return sorted(map(tuple, mine_hard_negatives(vectors, is_anchor, **options).collect()))


def test_blocks_list_cells_by_falling_bound():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 9, (300, 5))
    books = fit_codebooks(vectors.tolist(), 4)
    halves = [(h, _nearest(h, b), b) for h, b in zip(_halves(vectors.astype(float)), books[5])]
    table = pa.table({"vec_id": np.arange(300), "label": np.zeros(300, int), "vector": vectors.tolist()} | {
        name: value for side, (h, cell, b) in zip("ab", halves) for name, value in ((side, cell), (f"radius_{side}", np.linalg.norm(h - b[cell], axis=1)))
    })
    block, anchor = Block(table, books), vectors[0]
    cells = list(block.cells(anchor))
    assert sorted(i for _, s, e in cells for i in range(s, e)) == list(range(300))
    assert [c[0] for c in cells] == sorted((c[0] for c in cells), reverse=True)
    assert all((block.vectors[s:e] @ anchor <= bound).all() for bound, s, e in cells)


def test_ties_copies_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(0, 4)), rng.integers(-4, 9, 6).tolist()) for i in range(400)]
    rows += [(i, 1, [3, 1, 4, 1, 5, 9]) for i in range(400, 600)] + [(i, 2, [3, 1, 4, 1, 5, 8]) for i in range(600, 700)]
    rows += [(700, 5, [2, 2]), (710, 5, [2, 1]), (711, 6, [1, 1]), (720, 9, [7] * 6)]
    odd = [(None, 1, [1] * 6), (721, None, [1] * 6), (722, 1, None), (723, 1, []), (0, rows[0][1], rows[0][2])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, vector array<long>, block string")
    expected = slow_negatives(rows, lambda i: i % 10 == 0)
    for options in ({"codewords": 3, "block_rows": 60}, {"codewords": 8, "block_rows": 1000}):
        assert mined(vectors.repartition(4), F.col("vec_id") % 10 == 0, **options) == expected
    assert mined(vectors.limit(0), F.lit(True)) == []


def test_table(spark, medium_dir):
    vectors = scaled_vectors(read_table(spark, medium_dir, "embeddings"), "label")
    rows = [(r.vec_id, r.label, np.array(r.vector)) for r in vectors.collect()]
    assert mined(vectors, F.col("vec_id") % 50 == 0, block_rows=100) == slow_negatives(rows, lambda i: i % 50 == 0)
