"""Writes web pages as WARC archives and reads them back.

Pages are range-partitioned and sorted by id; each task rolls its archives by compressed
size.  Every record is a gzip member of its own, as archive tools expect.  Equal payloads
are stored once: the page with the smallest id becomes a ``response``, the others ``revisit``
records that name it.  Digests, lengths and record ids are derived from the pages alone, so
a second run writes the same bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.files import PendingFile, opened
from starforge.session import scratch_path

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "starforge/warc")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, name)}>"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record; a revisit keeps the HTTP head and leaves the payload out.

    A record's id comes from its page id, or else its url, and its payload."""
    own_id = record_id(f"{url if page_id is None else page_id} {digest(payload)}")
    head = HTTP_HEAD % len(payload)
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": own_id,
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or (own_id[1:-1] if page_id is None else f"urn:page:{page_id}")),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
    }
    if page_id is not None:
        fields["X-Page-Id"] = str(page_id)
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": record_id(f"{refers_to} {digest(payload)}"), "X-Refers-To-Page-Id": str(refers_to)}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes, level: int) -> bytes:
    pack = zlib.compressobj(level, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def repeated_payloads(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    """``page_id, refers_to`` of the pages whose payload a page with a smaller id has too."""
    narrow = pages.select(F.col(id_col).cast("long").alias("page_id"), F.sha2(F.coalesce(html_col, F.lit("")), 256).alias("payload"))
    first = narrow.groupBy("payload").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return narrow.join(first.drop("n"), "payload").where("page_id > refers_to").select("page_id", "refers_to", "payload").distinct()


def write_archives(
    pages: DataFrame, folder: str, roll_bytes: int = 1_000_000_000, date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html", level: int = 6,
) -> DataFrame:
    """Writes ``pages`` as ``*.warc.gz`` files into ``folder``, which must be new.

    Of equal payloads only that with the smallest page id is written; rows that repeat an id keep payloads of their
    own, and pages without an id are always written whole.  A null
    html counts as empty, a null url is written as ``urn:page:<id>``, or as the record's id; ``date`` goes into every record.  An archive ends with the first record that
    brings it to ``roll_bytes``.  Returns the manifest (file, records, bytes, first_id, last_id);
    it is written last, and files it does not name are leftovers of lost tasks.
    """
    spark = pages.sparkSession
    links = scratch_path(spark, "revisits")
    repeated_payloads(pages, id_col, html_col).write.parquet(links)
    # a page's link to its first copy travels as a row of its own: both land in one range
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.lit(None).cast("long").alias("refers_to"),
                        F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    # such a row has the digest of the payload in the place of the address
    linked = spark.read.parquet(links).select("page_id", "refers_to", F.col("payload").alias("url"),
                                              F.lit(None).cast("string").alias("html"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, linked_id, first_copies = TaskContext.get().partitionId(), 0, None, {}
        out, ids = None, []
        schema = pa.schema([("file", pa.string()), *((k, pa.int64()) for k in ("records", "bytes", "first_id", "last_id"))])

        def finished() -> pa.RecordBatch:
            nonlocal number
            known = [i for i in ids if i is not None] or [None]
            row = {"file": f"pages-{part:06d}-{number:05d}.warc.gz", "records": len(ids), "bytes": out.tell(),
                   "first_id": known[0], "last_id": known[-1]}
            out.commit(row["file"])
            number += 1
            return pa.RecordBatch.from_pylist([row], schema)

        for b in batches:
            for page_id, refers_to, url, html in zip(*(c for c in b.columns)):
                page_id, html = page_id.as_py(), html.as_py()
                if page_id != linked_id:
                    linked_id, first_copies = page_id, {}
                if html is None:
                    first_copies[url.as_py()] = refers_to.as_py()
                    continue
                out = out or PendingFile(folder)
                first = first_copies.get(hashlib.sha256(html.encode()).hexdigest()) if first_copies else None
                out.write(gzip_member(warc_record(page_id, url.as_py(), html.encode(), first, date), level))
                ids.append(page_id)
                if out.tell() >= roll_bytes:
                    yield finished()
                    out, ids = None, []
        if out:
            yield finished()

    # pages without an id would all go to one task
    place = F.when(F.col("page_id").isNull(), F.xxhash64("url", "html"))
    files = (
        rows.unionByName(linked).repartitionByRange("page_id", place)
        .sortWithinPartitions("page_id", place, F.desc_nulls_last("refers_to"))
        .mapInArrow(write, "file string, records long, bytes long, first_id long, last_id long")
    )
    files.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def records(folder: str, name: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of one archive, checked against its digests."""
    with opened(folder, name) as f:
        unpack, text = zlib.decompressobj(31), bytearray()
        data = f.read(1 << 20)
        while data:
            text += unpack.decompress(data)
            data = unpack.unused_data if unpack.eof else b""
            if unpack.eof:
                head, _, rest = bytes(text).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                block = rest[:int(headers["Content-Length"])]
                if headers["WARC-Block-Digest"] != f"sha1:{digest(block)}":
                    raise ValueError(f"{name}: damaged record {headers['WARC-Record-ID']}")
                yield headers, block
                unpack, text = zlib.decompressobj(31), bytearray()
            data = data or f.read(1 << 20)
        if text:
            raise ValueError(f"{name} ends inside a record")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``: page_id, url, record_type, refers_to,
    payload (null for revisits), payload_bytes and payload_digest (of the full payload)."""
    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name in b.column(0).to_pylist():
                rows, size = [], 0
                for h, block in records(folder, name):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    page_id, refers_to = h.get("X-Page-Id"), h.get("X-Refers-To-Page-Id")
                    rows.append((page_id and int(page_id), h["WARC-Target-URI"], h["WARC-Type"], refers_to and int(refers_to),
                                 payload if refers_to is None else None, int(http.rpartition(b": ")[2]),
                                 h["WARC-Payload-Digest"].removeprefix("sha1:")))
                    size += len(block)
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
