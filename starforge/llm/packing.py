"""Harmonic packing of tokenized documents into fixed-length training sequences.

A piece whose length lies in (capacity / (k + 1), capacity / k] belongs to class k, and
exactly k pieces of a class fill a sequence.  The classes are filled independently in
every task, so nothing is shuffled and no task waits for another.

Documents may be cut.  A document longer than a sequence gives full sequences first;
the rest is cut at the next smaller class's exact size as long as it would leave more
than ``slack`` tokens of its place empty.  What stands in half-filled sequences when a task
ends is joined and cut into sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.word_ids import ID, encoder

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


@dataclass
class Piece:
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // ID.itemsize

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.ids[:4 * at], self.doc_tokens),
                Piece(self.doc_id, self.start + at, self.ids[4 * at:], self.doc_tokens))


def piece_lengths(n: int, capacity: int, slack: int = 16) -> list[int]:
    """Lengths of the pieces that a document of ``n`` tokens is cut into."""
    full, rest = divmod(n, capacity)
    out = [capacity] * full
    while rest:
        k = capacity // rest
        place = capacity // k
        take = rest if place - rest <= max(slack, place // 64) else capacity // (k + 1)
        out.append(take)
        rest -= take
    return out


@dataclass
class HarmonicPacker:
    """Fills sequences class by class; ``add`` and ``close`` yield finished ones."""

    capacity: int
    _open: dict[int, list[Piece]] = field(default_factory=lambda: defaultdict(list))

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        rest = Piece(doc_id, 0, ids, len(ids) // ID.itemsize)
        for n in piece_lengths(rest.doc_tokens, self.capacity):
            piece, rest = rest.cut(n)
            k = self.capacity // n
            self._open[k].append(piece)
            if len(self._open[k]) == k:
                yield self._open.pop(k)

    def close(self) -> Iterator[list[Piece]]:
        waiting = [p for k in sorted(self._open) for p in self._open[k]][::-1]
        left = sum(map(len, waiting))
        self._open.clear()
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            sequence = []
            while room:
                piece = waiting.pop()
                if len(piece) > room:
                    piece, rest = piece.cut(room)
                    waiting.append(rest)
                sequence.append(piece)
                room -= len(piece)
            yield sequence


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """The pieces of all documents with their place in the sequences.

    Columns: doc_id, start (tokens of the document before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (in the sequence,
    without gaps from 0).  Every token, ``end_id`` after each document included, lies in one
    piece; null and empty texts give ``end_id`` alone, an empty table gives no rows.
    ``capacity`` must be a power of two.  Sequences of other lengths than a power of two are to be
    padded to ``capacity`` by the reader.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = np.array([end_id], ID).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = HarmonicPacker(capacity), encoder(tokenizer).encode
        sequence_id = TaskContext.get().partitionId() << 33
        columns: list[list] = [[] for _ in range(7)]

        def put(sequence: list[Piece]) -> None:
            nonlocal sequence_id
            offset = 0
            for p in sequence:
                for column, value in zip(columns, (p.doc_id, p.start, len(p), p.ids, p.doc_tokens, sequence_id, offset)):
                    column.append(value)
                offset += len(p)
            sequence_id += 1

        def taken() -> pa.RecordBatch:
            arrays = [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(columns)]
            for c in columns:
                c.clear()
            return pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                doc_ids, texts = (c.slice(lo, 500).to_pylist() for c in batch.columns)
                for doc_id, ids in zip(doc_ids, encode(texts)):
                    for sequence in packer.add(doc_id, ids + end):
                        put(sequence)
                yield taken()
        for sequence in packer.close():
            put(sequence)
        yield taken()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES)
