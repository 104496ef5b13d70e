import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridgeway.llm.packing import LATIN, Limits, Piece, WordEncoder, fill_sequences, pack_documents, split_to_powers
from ridgeway.sources.tables import read_table

SCHEMA = "doc_id long, text string, length string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def check_round_trip(rows, texts, tokenizer):
    """Pieces cover every text's ids once, sequences are gapless and hardly padded."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for r in sorted(by_doc[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at & (at - 1) == 0 and at <= 4096


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_id_lies_in_one_piece(spark, request, tokenizer, folder):
    docs = read_table(spark, request.getfixturevalue(folder), "documents").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in docs.collect()}
    check_round_trip(pack_documents(docs).collect(), texts, tokenizer)


def test_odd_texts(spark, tokenizer):
    texts = {
        1: None,
        2: "",
        3: " \t\n ",
        4: "naïve Σίσυφος ΟΔΟΣ İstanbul éa  x y a\x1cb don't",
        5: "left<|endoftext|>right",
        6: "word " * 30_000,
        7: "x" * 9_000,
    }
    docs = spark.createDataFrame([(k, v, "clash") for k, v in texts.items()], SCHEMA)
    check_round_trip(pack_documents(docs).collect(), texts, tokenizer)
    assert pack_documents(docs.limit(0)).collect() == []


def piece(doc_id, length):
    return Piece(doc_id, 0, np.arange(length, dtype="<u4").tobytes(), length)


def test_limits_hold_together():
    limits = Limits(tokens=100, segments=4, loss_tokens=90)
    rng = np.random.default_rng(5)
    pieces = [piece(i, int(n)) for i, n in enumerate(rng.integers(1, 80, 300))]
    total = sum(p.length for p in pieces)
    done, left = fill_sequences(pieces, limits, last=True)
    assert not left and sum(p.length for s in done for p in s) == total
    for sequence in done:
        assert sum(p.length for p in sequence) <= 100
        assert len(sequence) <= 4
        assert sum(p.length - 1 for p in sequence) <= 90


def test_each_place_takes_the_piece_with_the_largest_dot_product():
    limits = Limits(tokens=64, segments=5, loss_tokens=60)
    scale = np.array([64, 5, 60])
    pieces = [piece(i, int(n)) for i, n in enumerate(np.random.default_rng(7).integers(1, 40, 200))]
    free = {p.doc_id: np.array([p.length, 1, p.length - 1]) for p in pieces}
    done, _ = fill_sequences(pieces, limits, last=False)
    for sequence in done:
        room = scale.astype(float)
        for taken in sequence:
            fits = {i: float(size / scale**2 @ room) for i, size in free.items() if (size <= room).all()}
            if not fits or taken.start or taken.length < free[taken.doc_id][0]:
                break  # From here on, pieces are cut to fill the rest.
            assert fits[taken.doc_id] == pytest.approx(max(fits.values()))
            del free[taken.doc_id]
            room -= taken.length, 1, taken.length - 1
        else:
            continue
        break


def test_short_sequence_is_cut_to_powers_of_two():
    parts = split_to_powers([piece(1, 30), piece(2, 21)])
    assert [sum(p.length for p in part) for part in parts] == [32, 16, 2, 1]


def test_remembered_words_have_the_ids_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    encoder, tokenizer = WordEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    for text in ["It's, IT'S it's.", "<|ENDOFTEXT|> a", "<|endoftext|> A", "\u0301 e\u0301 \u0130 \u03a3\u0391\u03a3", "", " \n"]:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids


def test_letters_of_a_known_word_are_not_encoded_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    encoder, tokenizer = WordEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    encoder.encode("harbour other, other.")
    monkeypatch.setattr(encoder, "_tokenizer", None)
    for text in ["Harbour, harbour.", "harbour, OTHER"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_punctuation_joins_no_letters_before_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        vocabulary = f.read()
    encoder, tokenizer = WordEncoder(vocabulary), Tokenizer.from_str(vocabulary)
    for text in ["a' b's dogs' I'M,", "a<|endoftext|>. b<|endoftext|", "snake_case_ snake_ a.b. end...\"'", "a\u0338, a,\u0338 \u00e9.", " ".join(f"b{c}{c}b, {c}." for c in LATIN)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
