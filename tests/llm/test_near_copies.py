import random
from itertools import combinations

import numpy as np

from ridgeway.llm import near_copies, storage
from ridgeway.llm.near_copies import near_copy_classes, without_near_copies


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def slow_classes(rows):
    """Compare all pairs of texts and merge the classes of similar ones."""
    label = {i: i for i, _ in rows}
    for (i, a), (j, b) in combinations(rows, 2):
        x, y = grams(a), grams(b)
        if x and y and len(x & y) >= 0.8 * len(x | y) and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_classes_against_all_pairs(spark):
    rng = random.Random(1)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "two words"), (4, "Two  words"), (5, "two other"), (6, "x " * 3000)]
    for base in range(12):
        words = [f"w{rng.randint(0, 5000)}" for _ in range(150)]
        for copy in range(rng.randint(1, 6)):
            changed = list(words)
            for _ in range(copy % 3):
                changed[rng.randrange(150)] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(changed)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, node int").drop("node")
    found = {r.doc_id: r.class_id for r in near_copy_classes(docs).collect()}
    expected = slow_classes(rows)
    assert found == expected
    kept = [r.doc_id for r in without_near_copies(docs).collect()]
    assert sorted(expected[i] for i in kept) == sorted(set(expected.values()))
    assert near_copy_classes(docs.limit(0)).collect() == []


def test_pairs_within_a_large_template_group_are_found(spark):
    rng = random.Random(3)
    template = [f"t{i}" for i in range(300)]
    rows = []
    for pair in range(300):
        # Texts share the template (similarity about 0.75), pairs also most of what follows it.
        common = [f"p{pair}x{i}" for i in range(24)]
        rows += [(len(rows) + i, " ".join(template + common + [f"q{rng.random()}" for _ in range(26)])) for i in range(2)]
    x, y, z = (grams(rows[i][1]) for i in range(3))
    assert len(x & y) >= 0.8 * len(x | y) and len(x & z) < 0.76 * len(x | z)
    found = {r.doc_id: r.class_id for r in near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i - i % 2 for i, _ in rows}


def test_every_link_of_a_text_is_counted(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 16)
    monkeypatch.setattr(near_copies, "COLUMNS_AT_ONCE", 32)
    rng = random.Random(5)
    rows = [(0, "alone"), (1, None)]
    for size, changes in ((60, 4), (3, 2), (2, 1), (40, 7)):
        words = [f"w{rng.random()}" for _ in range(200)]
        for _ in range(size):
            changed = list(words)
            for _ in range(rng.randint(1, changes)):
                changed[rng.randrange(200)] = f"new{rng.random()}"
            rows.append((len(rows), " ".join(changed)))
    rows.append((len(rows), rows[2][1]))
    expected = dict.fromkeys([i for i, _ in rows], 0)
    for i, a in rows:
        others = {b for _, b in rows if b and b != a}
        expected[i] = sum(len(grams(a) & grams(b)) >= 0.8 * len(grams(a) | grams(b)) for b in others)
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == expected


def test_pairs_that_meet_in_no_tree_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TREES", 1)
    rng = random.Random(7)
    rows = []
    for pair in range(100):
        words = [f"p{pair}x{i}" for i in range(100)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:90] + [f"q{rng.random()}" for _ in range(10)]))]
    found = near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (i - i % 2, 1) for i, _ in rows}


def test_tables_are_deleted_once_read(spark):
    # Made-up texts: three variants each of forty texts.
    rng = random.Random(8)
    texts = [[rng.choice("abcdefghijklmnop") * 3 + str(rng.randint(0, 99)) for _ in range(60)] for _ in range(40)]
    rows = [(3 * i + k, " ".join([*t, *["more"] * k])) for i, t in enumerate(texts) for k in range(3)]
    before = set(storage._own_folders)
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.count() == 40
    left = {path.split("/")[-1].rsplit("-", 1)[0] for path in storage._own_folders - before}
    assert left == {"stars"}


def test_counters_are_summed_in_blocks(spark, monkeypatch):
    rows = []

    def kept(df, label):
        rows.append(df.count())
        return storage.written(df, label)

    monkeypatch.setattr(near_copies, "written", kept)
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randint(0, 9)}" for _ in range(3000)) for _ in range(20)]
    counts = near_copies._gram_counts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4), 5)
    assert rows[0] <= near_copies.COUNTERS // near_copies.COUNTERS_AT_ONCE
    expected = np.zeros(near_copies.COUNTERS, int)
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        found = np.unique(near_copies.shingles(data, np.array([0, len(data)]), 5)[0])
        np.add.at(expected, (found % np.uint64(near_copies.COUNTERS)).astype(int), 1)
    assert counts.tolist() == expected.tolist()
