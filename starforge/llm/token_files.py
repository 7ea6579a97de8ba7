"""Token-id files: ids of many documents, split into bit or byte planes and compressed.

A file holds the ids of its documents one after another, in blocks of ``BLOCK_IDS``
ids.  A block is transposed so that all first bits (or bytes) of its ids stand
together, then all second ones and so on; each plane is compressed with zstandard.
High planes of small ids are nearly constant and shrink to almost nothing.

Layout: blocks; an index (zstandard-compressed arrays: place and length of every
plane, ids per block, ids and token counts of the documents); a JSON footer with the
index's parts; the footer's length (8 bytes) and ``MAGIC``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.files import PendingFile, opened
from starforge.llm.word_ids import ID, encoder

BLOCK_IDS = 65_536
MAGIC = b"PLANEIDS"


def to_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of ``ids``: 32 of one bit each, or 4 of a byte each (``bits`` 1 or 8)."""
    by_id = np.ascontiguousarray(ids, ID).view(np.uint8).reshape(-1, 4)
    if bits == 1:
        by_id = np.unpackbits(by_id, axis=1)
        return [np.packbits(p).tobytes() for p in by_id.T]
    return [p.tobytes() for p in by_id.T]


def from_planes(planes: list[bytes], n: int, bits: int) -> np.ndarray:
    rows = [np.frombuffer(p, np.uint8) for p in planes]
    if bits == 1:
        by_id = np.packbits(np.stack([np.unpackbits(r, count=n) for r in rows], axis=1), axis=1)
    else:
        by_id = np.stack(rows, axis=1)
    return np.ascontiguousarray(by_id).reshape(-1).view(ID)


class TokenFileWriter:
    def __init__(self, folder: str, bits: int = 8, level: int = 3):
        self._file, self._bits = PendingFile(folder), bits
        self._compress = zstandard.ZstdCompressor(level=level).compress
        self._waiting: list[bytes] = []
        self._waiting_ids = 0
        self._planes: list[int] = []
        self._block_ids: list[int] = []
        self._doc_ids: list[int | None] = []
        self._doc_tokens: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._doc_ids.append(doc_id)
        self._doc_tokens.append(len(ids) // ID.itemsize)
        self._waiting.append(ids)
        self._waiting_ids += self._doc_tokens[-1]
        if self._waiting_ids >= BLOCK_IDS:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self._waiting), ID)
        end = len(ids) if last else len(ids) // BLOCK_IDS * BLOCK_IDS
        for start in range(0, end, BLOCK_IDS):
            block = ids[start:min(start + BLOCK_IDS, end)]
            for plane in map(self._compress, to_planes(block, self._bits)):
                self._planes.append(self._file.write(plane))
            self._block_ids.append(len(block))
        self._waiting, self._waiting_ids = [ids[end:].tobytes()], len(ids) - end

    def commit(self, name: str) -> dict:
        """Finishes the file; returns its row for the manifest."""
        self._flush(last=True)
        known = [d is not None for d in self._doc_ids]
        parts = {
            "planes": np.array(self._planes, "<i8"), "block_ids": np.array(self._block_ids, "<i8"),
            "doc_known": np.array(known, "u1"), "doc_ids": np.array([d or 0 for d in self._doc_ids], "<i8"),
            "doc_tokens": np.array(self._doc_tokens, "<i8"),
        }
        footer = {"bits": self._bits, "index": {}}
        for part, values in parts.items():
            at = self._file.tell()
            footer["index"][part] = [at, self._file.write(self._compress(values.tobytes())), values.dtype.str]
        footer = json.dumps(footer).encode()
        self._file.write(footer + len(footer).to_bytes(8, "little") + MAGIC)
        n_bytes = self._file.tell()
        self._file.commit(name)
        return {"file": name, "docs": len(known), "tokens": sum(self._doc_tokens), "bytes": n_bytes}


def read_token_file(folder: str, name: str) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, start, ids) of every document; start counts the file's ids before it."""
    unpack = zstandard.ZstdDecompressor().decompress
    with opened(folder, name) as f:
        f.seek(f.size() - 16)
        tail = f.read(16)
        if tail[8:] != MAGIC:
            raise ValueError(f"{name} is not a token-id file")
        length = int.from_bytes(tail[:8], "little")
        footer = json.loads(f.read_at(length, f.size() - 16 - length))
        index = {k: np.frombuffer(unpack(f.read_at(n, at)), kind) for k, (at, n, kind) in footer["index"].items()}
        planes = index["planes"].reshape(-1, 32 // footer["bits"])
        f.seek(0)

        def blocks() -> Iterator[bytes]:
            for n, lengths in zip(index["block_ids"].tolist(), planes.tolist()):
                yield from_planes([unpack(f.read(x)) for x in lengths], n, footer["bits"]).tobytes()

        more, held, start = blocks(), b"", 0
        for known, doc_id, n in zip(*(index[k].tolist() for k in ("doc_known", "doc_ids", "doc_tokens"))):
            parts, missing = [], 4 * n
            while missing > len(held):
                parts.append(held)
                missing -= len(held)
                held = next(more)
            yield doc_id if known else None, start, b"".join([*parts, held[:missing]])
            held = held[missing:]
            start += n


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, text_col: str = "text", id_col: str = "doc_id", bits: int = 8
) -> DataFrame:
    """Encodes every document and writes token-id files into ``folder``, which must be new.

    Documents are split over the files by ranges of ``id_col`` and stand in ascending
    order, equal ids by text.  ``tokenizer`` is a file of the ``tokenizers`` library;
    ``end_id`` follows each document, also a null or empty one.  Returns the manifest, one row
    per file: file, docs, tokens, bytes and ``start``, the ids in all files before it.
    The manifest is written last; files it does not name are leftovers of lost tasks.
    An empty table gives an empty manifest.
    """
    end = np.array([end_id], ID).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, encode = None, encoder(tokenizer).encode
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                doc_ids, texts = (c.slice(lo, 500).to_pylist() for c in batch.columns)
                out = out or TokenFileWriter(folder, bits)
                for doc_id, ids in zip(doc_ids, encode(texts)):
                    out.add(doc_id, ids + end)
        if out:
            row = out.commit(f"part-{TaskContext.get().partitionId():06d}.ids")
            yield pa.RecordBatch.from_pylist([row])

    files = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
        .mapInArrow(write, "file string, docs long, tokens long, bytes long")
    )
    files.write.parquet(f"{folder}/manifest")
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of ``folder``; the running sum sees a row per file, never documents."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/manifest").withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in ``folder``: start counts the ids of all
    documents before it; ids are little-endian unsigned 32-bit integers."""
    manifest = read_manifest(spark, folder).select("file", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                rows, size = [], 0
                for doc_id, start, ids in read_token_file(folder, row["file"]):
                    rows.append({"doc_id": doc_id, "start": row["start"] + start, "ids": ids})
                    size += len(ids)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, ids binary")
