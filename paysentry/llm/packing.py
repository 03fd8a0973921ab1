"""Packing documents into training sequences of equal length with little padding and few cuts.

A document longer than a sequence is first cut into full ones. What is left of it,
and every shorter document, goes longest first into the open sequence that it fills
best. A segment tree over the room left finds that sequence.

Each task packs the documents it reads, in blocks, so nothing is shuffled and
memory is bounded by a block and its longest document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm import text_arrays as ta
from paysentry.llm.token_files import END_ID, WordEncoder

SEQUENCE_TOKENS = 2048
# Tokens that are packed together.
BLOCK_TOKENS = 8_000_000
# A sequence with more room than this share of its length is emptied again, and its pieces are cut to fill others.
MAX_PADDING = 0.01

# (document, start, length): consecutive tokens of one document.
Piece = tuple[int, int, int]

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)
_PIECES_DDL = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


class RoomTree:
    """Open sequences by the room they have left: a segment tree that counts them."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._at: list[list[int]] = [[] for _ in range(size + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._open[node] += change
            node >>= 1

    def add(self, sequence: int, room: int) -> None:
        self._at[room].append(sequence)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the (sequence, room) with the least room for ``length`` tokens."""
        node = self._leaves + length
        if not self._open[node]:
            # Up to the first subtree on the right that holds a sequence, then down to its least room.
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node == 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return self._at[room].pop(), room


def pack(lengths: list[int], size: int) -> list[list[Piece]]:
    """Sequences of at most ``size`` tokens that hold each token of documents of these ``lengths`` once."""
    sequences: list[list[Piece]] = []
    rest: list[Piece] = []
    for document, length in enumerate(lengths):
        full = length - length % size
        sequences += [[(document, start, size)] for start in range(0, full, size)]
        if length > full:
            rest.append((document, full, length - full))
    rest.sort(key=lambda piece: -piece[2])
    tree = RoomTree(size)
    first_open = len(sequences)
    for piece in rest:
        found = tree.take_tightest(piece[2])
        if found is None:
            found = len(sequences), size
            sequences.append([])
        sequence, room = found
        sequences[sequence].append(piece)
        if room > piece[2]:
            tree.add(sequence, room - piece[2])
    return sequences[:first_open] + _refill(sequences[first_open:], size)


def _refill(sequences: list[list[Piece]], size: int) -> list[list[Piece]]:
    """Cut the pieces of badly filled sequences into full ones; the tokens left over end in sequences of a power of two.

    Sequences whose length is a power of two need no padding.
    """
    filled, pieces = [], []
    for sequence in sequences:
        length = sum(piece[2] for piece in sequence)
        if size - length <= MAX_PADDING * size or length & (length - 1) == 0:
            filled.append(sequence)
        else:
            pieces += sequence
    left = sum(piece[2] for piece in pieces)
    pieces.reverse()
    while left:
        room = min(size, 1 << (left.bit_length() - 1))
        left -= room
        filled.append([])
        while room:
            document, start, length = pieces.pop()
            taken = min(length, room)
            filled[-1].append((document, start, taken))
            room -= taken
            if taken < length:
                pieces.append((document, start + taken, length - taken))
    return filled


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _pack_partition(definition: str, size: int, block_tokens: int):
    def packed(doc_ids: list[int | None], tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        sequences = pack([len(ids) for ids in tokens], size)
        rows = []
        for number, sequence in enumerate(sequences, first):
            offset = 0
            for document, start, length in sequence:
                ids = tokens[document][start : start + length].astype("<u4").tobytes()
                rows.append((doc_ids[document], start, length, len(tokens[document]), number, offset, ids))
                offset += length
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), _PIECES)]
        return pa.RecordBatch.from_arrays(columns, schema=_PIECES), first + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = _encoder(definition)
        end = np.array([END_ID], encoder.dtype).tobytes()
        # Sequences are numbered apart in every task.
        number = TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        waiting = 0
        for piece in ta.pieces(batches):
            texts = [text.as_py() or b"" for text in piece.column("text").cast(pa.binary())]
            doc_ids += piece.column("doc_id").to_pylist()
            tokens += [np.frombuffer(ids + end, encoder.dtype) for ids in encoder.encode(texts)]
            waiting += sum(map(len, tokens[-len(texts) :]))
            if waiting >= block_tokens:
                batch, number = packed(doc_ids, tokens, number)
                yield batch
                doc_ids, tokens, waiting = [], [], 0
        if doc_ids:
            yield packed(doc_ids, tokens, number)[0]

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The documents as token ids in sequences of at most ``sequence_tokens``, one row per piece of a document.

    Every text is encoded and ends with ``END_ID``; a null text is empty. Repeated
    rows are packed each time, a null doc_id is kept, and further columns are left
    out. Returns doc_id; ``start``, the piece's place in its document; ``length``;
    ``doc_tokens``, the document's length; sequence_id; ``offset``, the piece's
    place in its sequence; and ``ids``, little-endian unsigned 32-bit. Pad a
    sequence to its full length unless its length is a power of two.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(_pack_partition(definition, sequence_tokens, BLOCK_TOKENS), _PIECES_DDL)
