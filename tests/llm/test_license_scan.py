import re

from ridgeway.llm.license_scan import PHRASES, scan_licenses
from ridgeway.sources.tables import read_table


def slow_scan(text):
    """Places of the fixed phrases, found word by word."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in found}))


def check(docs):
    texts = [slow_scan(r.text) for r in docs.select("text").collect()]
    rows = scan_licenses(docs).collect()
    assert sorted(map(str, texts)) == sorted(str((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)) for r in rows)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)
    return rows


def test_odd_texts(spark):
    texts = [None, "", "-- ", "CC-BY cc by,cc by", "cc cc by by", "All rights\nreserved. all RIGHTS reserved é", "x " * 20_000 + "cc by", "occ by", "Released under the MIT License."]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spaced int")
    rows = {r.doc_id: r for r in check(docs)}
    assert rows[8].labels == "mit"
    assert scan_licenses(docs.limit(0)).collect() == []


def test_table(spark, odd_dir):
    check(read_table(spark, odd_dir, "documents"))
