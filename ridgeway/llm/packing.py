"""Pack tokenised texts into fixed-length training sequences.

Each sequence has three limits at once: tokens, segments and loss-bearing tokens.
An open sequence takes the piece whose size vector has the largest dot product with
the room that is left (both scaled by the limits), so pieces that are heavy where
there is plenty of room go first.  When no whole piece fits, one is cut to fill the
rest.  Every task packs a bounded buffer of pieces; texts are never shuffled.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase, punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Distinct words whose ids a worker process remembers at most, twice over.
CACHED_WORDS = 250_000
# Latin letters, of which most words are made.
LATIN = [c for c in map(chr, range(0x250)) if c.isalpha()]
# Pieces waiting to be packed in one task.
BUFFERED_PIECES = 4096

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, loss_tokens bigint"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


@dataclass
class Piece:
    """A run of one text's ids. The first id of a piece has no context, so it bears no loss."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.start, self.ids[: 4 * length], self.doc_tokens),
            Piece(self.doc_id, self.start + length, self.ids[4 * length :], self.doc_tokens),
        )


class WordEncoder:
    """Token ids of texts, remembering those of each word.

    No token of the vocabulary crosses ASCII white space, so a text's ids are those
    of its white-space-separated parts in turn.  A new word of Latin letters goes straight
    to the tokenizer's model, and punctuation after it has ids of its own, unless the
    tokenizer treats them otherwise.  Other new words are encoded together, which costs
    a third of encoding each, and told apart by where their tokens begin.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        # Where the tokenizer lower-cases words itself, spellings share one entry.
        normalizer = self._tokenizer.normalizer
        self._lower = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        # Tokens that are only found as they are spelled.
        self._exact = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._letters = self._plain_letters()
        self._plain = re.compile(f"([{''.join(map(chr, self._letters))}]+)([{re.escape(punctuation)}]*)") if self._letters else None
        # Words used since the last change of memories, and those from before.
        self._ids: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _plain_letters(self) -> dict[int, str]:
        """How the model gets each letter that the tokenizer treats alike wherever it stands.

        There are none if punctuation after a letter may share a token with it.
        """
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if splitter is None:
            return {}

        def parts(text: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

        found = {ord(c): both[0][1:-1] for c in LATIN if len(both := parts(f"a{c}a")) == 1 and parts(f"a{c},") == [both[0][:-1], ","]}
        plain = re.compile(f"[{''.join(map(chr, found))}]*[{re.escape(punctuation)}]*")
        if any(parts(f"a{mark}")[0] != "a" for mark in punctuation) or any(plain.fullmatch(token.decode()) for token in self._exact):
            return {}
        return found

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        data = text.encode("utf-8", "surrogatepass")
        lower = data.lower() if self._lower else data
        words = (data if any(token in lower for token in self._exact) else lower).split()
        found = list(map(self._ids.get, words))
        if None in found:
            self._remember({word for word, ids in zip(words, found) if ids is None}, words)
            found = map(self._ids.__getitem__, words)
        return b"".join(found)

    def _remember(self, unseen: set[bytes], words: list[bytes]) -> None:
        """Add ``unseen`` to the memory, or all ``words`` to a new one if it is full."""
        if len(self._ids) + len(unseen) > CACHED_WORDS:
            self._older, self._ids = self._ids, {}
            unseen = set(words)
        known, older, whole = self._ids, self._older, []
        for word in unseen:
            ids = older.get(word)
            if ids is None:
                parts = self._plain and self._plain.fullmatch(word.decode("utf-8", "replace"))
                if not parts:
                    whole.append(word)
                    continue
                ids = self._part(parts[1], self._encode_letters)
                if parts[2]:
                    ids += self._part(parts[2], self._encode_marks)
            known[word] = ids
        if whole:
            known.update(zip(whole, self._encode_words(whole)))

    def _part(self, part: str, encode: Callable[[str], bytes]) -> bytes:
        """The remembered ids of a part of a word, or new ones."""
        key = part.encode()
        ids = self._ids.get(key)
        if ids is None:
            ids = self._older.get(key)
            ids = self._ids[key] = encode(part) if ids is None else ids
        return ids

    def _encode_letters(self, letters: str) -> bytes:
        ids = [token.id for token in self._tokenizer.model.tokenize(letters.translate(self._letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_marks(self, marks: str) -> bytes:
        return next(self._encode_words([marks.encode()]))

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        parts = [w.decode("utf-8", "replace") for w in words]
        encoding = self._tokenizer.encode(" ".join(parts), add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        begun = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64)
        start = 0
        for end in (4 * np.searchsorted(begun, ends)).tolist():
            yield ids[start:end]
            start = end


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this worker process, which keeps its memory from task to task."""
    return WordEncoder(tokenizer_json)


def fill_sequences(
    pieces: list[Piece], limits: Limits, last: bool
) -> tuple[list[list[Piece]], list[Piece]]:
    """Place pieces into sequences; returns the sequences and the pieces left waiting.

    Every sequence is full, or closed by its segment or loss limit.  Pieces too few to
    fill another one are returned, or, if ``last``, packed into one shorter sequence.
    """
    scale = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    lengths = np.array([p.length for p in pieces], float)
    # One row for each limit, as all pieces are held against one limit at a time.
    sizes = np.stack([lengths, np.ones(len(pieces)), lengths - 1])
    weights = sizes / scale[:, None] ** 2
    free = np.ones(len(pieces), bool)
    left, waiting = len(pieces), float(lengths.sum())
    done: list[list[Piece]] = []
    while left and (last or waiting >= limits.tokens):
        room, sequence = scale.copy(), []
        while room.min() >= 0 and room[0] >= 1 and room[1] >= 1 and left:
            fits = free & (sizes[0] <= room[0]) & (sizes[1] <= room[1]) & (sizes[2] <= room[2])
            best = int(np.where(fits, room @ weights, -1.0).argmax())
            if fits[best]:
                free[best] = False
                left -= 1
                taken = pieces[best]
            else:
                length = int(min(room[0], room[2] + 1))
                best = int(np.where(free, sizes[0], -1.0).argmax())
                taken, pieces[best] = pieces[best].cut(length)
                sizes[:, best] = pieces[best].length, 1, pieces[best].length - 1
                weights[:, best] = sizes[:, best] / scale**2
            sequence.append(taken)
            room -= taken.length, 1, taken.length - 1
            waiting -= taken.length
        done.append(sequence)
    return done, [p for p, still in zip(pieces, free) if still]


def split_to_powers(sequence: list[Piece]) -> list[list[Piece]]:
    """Cut a short sequence into ones whose lengths are powers of two, largest first."""
    total, out, rest = sum(p.length for p in sequence), [], list(sequence)
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        part: list[Piece] = []
        while room:
            piece = rest.pop(0)
            if piece.length > room:
                piece, tail = piece.cut(room)
                rest.insert(0, tail)
            part.append(piece)
            room -= piece.length
        out.append(part)
    return out


def packed(pieces: Iterable[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Sequences of pieces from a stream of whole texts, holding a bounded buffer."""
    longest = min(limits.tokens, limits.loss_tokens + 1)
    buffer: list[Piece] = []

    def close(sequences: list[list[Piece]]) -> Iterator[list[Piece]]:
        for sequence in sequences:
            full = sum(p.length for p in sequence) == limits.tokens
            yield from [sequence] if full else split_to_powers(sequence)

    for piece in pieces:
        while piece.length > longest:
            head, piece = piece.cut(longest)
            yield from close([[head]])
        buffer.append(piece)
        if len(buffer) >= BUFFERED_PIECES:
            done, buffer = fill_sequences(buffer, limits, last=False)
            yield from close(done)
    yield from close(fill_sequences(buffer, limits, last=True)[0])


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    end_id: int = 2,
    limits: Limits = Limits(),
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack all ids into sequences.

    Returns one row per piece: the text's id, where the piece starts in its ids, its
    length and CRC-32, the text's number of ids (``end_id`` included), the sequence and
    the offset there.  ``sequence_id`` is unique over the table.  ``tokenizer_file``
    defaults to ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``.

    A null or empty text has just ``end_id``.  Long texts are cut.  Repeated rows are
    packed as often as they occur, other columns are ignored, and an empty table gives
    an empty result.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        vocabulary = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary)

        def texts() -> Iterator[Piece]:
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encoder.encode(text.as_py() or "") + end
                    yield Piece(doc_id, 0, ids, len(ids) // 4)

        sequence_id = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        for sequence in packed(texts(), limits):
            offset = 0
            for p in sequence:
                rows.append(
                    (p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, sequence_id, offset, p.length - 1)
                )
                offset += p.length
            sequence_id += 1
            if len(rows) >= 10_000:
                yield _batch(rows)
                rows = []
        yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)
