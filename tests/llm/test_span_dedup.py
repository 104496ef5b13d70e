import hashlib
import random
import tracemalloc

import pyarrow as pa

from ridgeway.llm import span_dedup, storage
from ridgeway.llm.span_dedup import remove_repeated_spans
from ridgeway.llm.text_arrays import text_slices
from ridgeway.sources.tables import read_table


def slow_spans(rows, width=50):
    """Compare every string of every text with those of documents with smaller ids."""
    first = {}
    texts = [((1 << 63) - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    for place, data in texts:
        for s in range(len(data) - width + 1):
            part = data[s : s + width]
            first[part] = min(place, first.get(part, place))
    out = []
    for (doc_id, _), (place, data) in zip(rows, texts):
        gone = bytearray(len(data))
        for s in range(len(data) - width + 1):
            if first[data[s : s + width]] < place:
                gone[s : s + width] = b"\1" * width
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(part != b"" for part in bytes(gone).split(b"\0"))
        out.append((doc_id, sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found_spans(docs):
    rows = remove_repeated_spans(docs).collect()
    return sorted(((r.doc_id, r.spans.n_removed, r.spans.n_spans, hashlib.sha256(r.spans.kept).hexdigest()) for r in rows), key=str)


def test_odd_and_random_texts(spark):
    rng = random.Random(3)
    parts = ["".join(rng.choice("ab é") for _ in range(rng.randint(20, 130))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 6)))) for i in range(60)]
    rows += [(3, "x" * 49), (70, "x" * 49), (71, "y" * 300), (72, "y" * 120 + "z"), (72, "y" * 120 + "z"), (None, parts[0] * 2), (80, None), (81, "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    assert found_spans(docs.repartition(5)) == slow_spans(rows)
    assert remove_repeated_spans(docs).columns == ["doc_id", "text", "start", "spans"]
    assert remove_repeated_spans(docs.limit(0)).collect() == []


def test_table(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").select("doc_id", "text")
    assert found_spans(docs) == slow_spans([tuple(r) for r in docs.collect()])


def test_seeds_are_shuffled_in_parts(spark, monkeypatch):
    tables = []

    def kept(df, label):
        tables.append((label, df.count()))
        return storage.written(df, label)

    monkeypatch.setattr(span_dedup, "written", kept)
    rng = random.Random(5)
    text = "".join(rng.choice("abcdefgh ") for _ in range(20_000))
    cut = remove_repeated_spans(spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string"))
    assert [r.spans.n_removed for r in cut.orderBy("doc_id").collect()] == [0, len(text)]
    first = [n for label, n in tables if label == "shared-seeds"][: span_dedup.SHUFFLED_PARTS]
    assert max(first) < sum(first) / 2


def test_memory_of_a_scan_is_bounded():
    rng = random.Random(6)
    texts = pa.array(["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(3000)])
    hasher = span_dedup.SubstringHasher()
    tracemalloc.start()
    for _, data, offsets in text_slices(texts):
        span_dedup.seed_runs(hasher, data, offsets, 50, 24)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_open_ranges_of_many_texts_are_scanned_at_once():
    texts = pa.array(["left out", *(f"{i:04}" + "abcdefghij" * 10 for i in range(2000))])[1:]
    runs = pa.array([[{"start": 9, "n": 2}, {"start": 2, "n": 3}, {"start": 5, "n": 1}]] * 2000)
    slices = list(span_dedup.open_ranges(texts, runs, 50))
    assert len(slices) == 1
    data, offsets, rows, starts = slices[0]
    assert rows.tolist() == [i for i in range(2000) for _ in range(2)] and starts.tolist() == [2, 9] * 2000
    found = [data[a:b].tobytes().decode() for a, b in zip(offsets, offsets[1:])]
    assert found == [t[a:b] for t in texts.to_pylist() for a, b in [(2, 55), (9, 60)]]
