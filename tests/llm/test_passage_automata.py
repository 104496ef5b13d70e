import random
import re

import pytest

from ridgeway.llm.passage_automata import SuffixAutomaton, remove_repeated_passages
from ridgeway.sources.tables import read_table


def slow_passages(rows, width=50):
    """Look every run of words up among those of documents with smaller ids."""
    first = {}
    texts = [((1 << 63) - 1 if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for place, words in texts:
        for s in range(len(words) - width + 1):
            run = tuple(words[s : s + width])
            first[run] = min(place, first.get(run, place))
    out = []
    for (doc_id, _), (place, words) in zip(rows, texts):
        gone = set()
        for s in range(len(words) - width + 1):
            if first[tuple(words[s : s + width])] < place:
                gone.update(range(s, s + width))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


def found_passages(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return sorted(((r.doc_id, r.passages.n_words, r.passages.n_removed, r.passages.kept) for r in rows), key=str)


def test_automaton_finds_longest_matches():
    rng = random.Random(1)
    for _ in range(50):
        texts = [[rng.randint(0, 2) for _ in range(rng.randint(0, 12))] for _ in range(4)]
        automaton = SuffixAutomaton()
        for text in texts[:-1]:
            automaton.add(text)
        known = {tuple(t[i:j]) for t in texts[:-1] for i in range(len(t)) for j in range(i, len(t) + 1)}
        words = texts[-1]
        longest = [max(n for n in range(e + 1) if n == 0 or tuple(words[e - n : e]) in known) for e in range(1, len(words) + 1)]
        assert list(automaton.matches(words)) == longest


@pytest.mark.parametrize("shard_texts", [0, 1000])
def test_odd_and_random_texts(spark, shard_texts):
    rng = random.Random(5)
    parts = [[rng.choice(["a", "b", "é", "the"]) for _ in range(rng.randint(2, 14))] for _ in range(12)]
    gaps = [" ", "\n", "\t ", "\x0b"]
    rows = [(i, "".join(w + rng.choice(gaps) for _ in range(rng.randint(0, 6)) for w in rng.choice(parts))) for i in range(80)]
    rows += [(90, "x " * 9), (91, "y " * 300), (92, "y " * 100 + "z"), (92, "y " * 100 + "z"), (None, rows[3][1] * 2), (93, None), (94, "")]
    rows += [(95, "no break \x1c stays"), (90, "x " * 9)]
    docs = spark.createDataFrame([(*r, 1, "kept") for r in rows], "doc_id long, text string, seed int, passages string")
    assert found_passages(docs.repartition(5), width=8, seed=3, shard_texts=shard_texts) == slow_passages(rows, 8)


def test_columns_and_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, place string, passages string")
    result = remove_repeated_passages(docs)
    assert result.columns == ["doc_id", "text", "place", "passages"]
    assert result.collect() == []


def test_tables(spark, odd_dir, medium_dir):
    for folder in (odd_dir, medium_dir):
        docs = read_table(spark, folder, "documents").select("doc_id", "text")
        assert found_passages(docs) == slow_passages([tuple(r) for r in docs.collect()])
