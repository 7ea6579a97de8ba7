"""Nearest neighbours by largest inner product, as a join of matrix blocks.

Vectors are packed into blocks.  Every block of queries meets every block of candidates in
a tile: the product of their 8-bit forms gives all inner products of the tile at once, with
a bound on the rounding error.  Pairs that cannot reach a query's best ``k`` within that
bound are dropped, the rest are computed again from the original vectors.  The best of all
tiles are merged per query.  The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"
BLOCK = "block long, ids binary, vectors binary"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v`` (array of double) of the vectors that take part: not null, not all zero, every
    component finite."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v")).where(finite & F.exists("v", lambda x: x != 0))


def blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Packs ``id, v`` into one row per at most ``rows`` vectors of one dimension."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for b in batches:
            ids, lists = b.column(0).to_numpy(), b.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy(zero_copy_only=False)
            begins = np.concatenate([[0], np.cumsum(sizes)])
            for dim in np.unique(sizes):
                of = np.flatnonzero(sizes == dim)
                for some in (of[i:i + rows] for i in range(0, len(of), rows)):
                    matrix = values[begins[some][:, None] + np.arange(dim)]
                    yield pa.RecordBatch.from_pylist([{"block": number, "ids": ids[some].tobytes(), "vectors": matrix.tobytes()}])
                    number += 1

    return vectors.mapInArrow(pack, BLOCK)


class Codes:
    """Vectors as 8-bit integers with a scale each; ``off`` bounds the length of what is lost."""

    def __init__(self, ids: bytes, vectors: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.exact = np.frombuffer(vectors, np.float64).reshape(len(self.ids), -1)
        scale = np.abs(self.exact).max(1, keepdims=True) / 127
        scale = np.where(scale > 0, scale, 1.0)  # of numbers too small to divide
        codes = np.rint(self.exact / scale).astype(np.int8)
        near = codes * scale
        self.codes, self.scale = codes.astype(np.float32), scale[:, 0]
        self.norm, self.off = np.linalg.norm(near, axis=1), np.linalg.norm(self.exact - near, axis=1)

    def without_copies(self, keep: int) -> Codes:
        """Drops all but the ``keep`` smallest ids of equal vectors: the others can't be among the
        best, as ties go to the smaller id."""
        order = np.lexsort((self.ids, *self.exact.T))
        new = np.concatenate([[True], (self.exact[order][1:] != self.exact[order][:-1]).any(1)])
        begins = np.flatnonzero(new)
        kept = np.sort(order[np.arange(len(order)) - begins[np.cumsum(new) - 1] < keep])
        out = object.__new__(Codes)
        for name in ("ids", "exact", "codes", "scale", "norm", "off"):
            setattr(out, name, getattr(self, name)[kept])
        return out


def best_in_tile(queries: Codes, rows: Codes, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, row ids, scores) of each query's ``k`` best rows other than itself."""
    rows = rows.without_copies(k + 1)
    # products of 8-bit numbers add up exactly in 32-bit floats up to 1040 dimensions; beyond, in 64-bit
    kind = np.float32 if queries.codes.shape[1] <= 1040 else np.float64
    near = (queries.codes.astype(kind) @ rows.codes.astype(kind).T).astype(np.float64) * queries.scale[:, None] * rows.scale
    error = queries.norm[:, None] * rows.off + queries.off[:, None] * (rows.norm + rows.off)
    error += 1e-9 * (np.abs(near) + error) + 1e-300
    own = queries.ids[:, None] == rows.ids
    least = np.where(own, -np.inf, near - error)
    floor = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] > k else np.full(len(least), -np.inf)
    q, r = np.nonzero((near + error >= floor[:, None]) & ~own)
    scores = np.concatenate([(queries.exact[q[i:i + 65536]] * rows.exact[r[i:i + 65536]]).sum(1)
                             for i in range(0, len(q), 65536)] or [np.zeros(0)])
    order = np.lexsort((rows.ids[r], -scores, q))
    q, r, scores = q[order], r[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return queries.ids[q[rank < k]], rows.ids[r[rank < k]], scores[rank < k]


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
    query_rows: int = 512, block_rows: int = 4096,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the largest inner product
    with each row of ``queries``, the query's own id left out; all of them if there are fewer.

    Ranks start at 1; ties go to the smaller id.  Unusable vectors (null, all zero, with null or
    non-finite components) take no part; only vectors of equal dimension meet.  Ids must be unique.
    """
    spark = vectors.sparkSession
    lanes = spark.sparkContext.defaultParallelism * 2
    dimension = F.octet_length("vectors") / F.octet_length("ids")
    many = blocks(usable(vectors, id_col, vector_col), block_rows).select(
        F.pmod(F.hash("block"), F.lit(lanes)).alias("lane"), dimension.alias("dim"), "ids", "vectors")
    few = blocks(usable(queries, id_col, vector_col), query_rows).select(
        F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), dimension.alias("dim"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, matrix, query_ids, query_matrix in zip(*(c.to_pylist() for c in b.columns)):
                found = best_in_tile(Codes(query_ids, query_matrix), Codes(ids, matrix), k)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in found], ["query_id", "vec_id", "score"])

    found = many.join(few, ["lane", "dim"]).select("ids", "vectors", "query_ids", "query_vectors").mapInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
