"""Dense surrogate keys.

``row_number()`` over an un-partitioned window would move every row into one task.
Here rows are range-partitioned on the order column into a fixed number of
buckets; each bucket is sorted locally and every row is tagged with its bucket
and its position inside it.  The tagged rows are checkpointed once: the range
boundaries come from sampling, and two separate range shuffles of the same input
may sample differently, so sizes and positions must be read from one copy.  A
small table of bucket sizes gives each bucket its starting offset (a running
sum), and the id is that offset plus the row's position.  The only global
structure is the offset table, whose size is the bucket count, so broadcasting
it is safe at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import materialize


def dense_ids(df: DataFrame, order: str | list[str], id_col: str, num_buckets: int | None = None,
              id_type: str = "bigint") -> DataFrame:
    """Add ``id_col`` = 1 + number of rows with a smaller ``order`` (ids 1..N, no gaps).

    ``order`` (a column or a list of columns, compared left to right) must be
    unique.  The result does not depend on how the input is partitioned.
    """
    cols = [order] if isinstance(order, str) else list(order)
    # Without an explicit count, adaptive execution sizes the buckets from the data
    # (coalescing merges adjacent ranges, so bucket order stays range order); the
    # bucket ids are read inside the stage that the checkpoint below freezes.
    ranged = df.repartitionByRange(*cols) if num_buckets is None else df.repartitionByRange(num_buckets, *cols)
    ordered = (
        ranged
        .sortWithinPartitions(*cols)
        .withColumn("__dense_bucket", F.spark_partition_id())
        .withColumn("__dense_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("__dense_bucket").cast("bigint"), 33))
    )
    ordered = materialize(ordered)
    sizes = ordered.groupBy("__dense_bucket").agg(F.count(F.lit(1)).alias("__dense_n"))
    offsets = sizes.select(
        "__dense_bucket",
        (F.sum("__dense_n").over(Window.orderBy("__dense_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__dense_offset"),
    ).fillna(0, subset=["__dense_offset"])
    return (
        ordered.join(F.broadcast(offsets), "__dense_bucket")
        .withColumn(id_col, (F.col("__dense_offset") + F.col("__dense_pos") + 1).cast(id_type))
        .drop("__dense_bucket", "__dense_pos", "__dense_offset")
    )


def first_seen_ids(df: DataFrame, keys: list[str], order: str, id_col: str,
                   id_type: str = "int") -> DataFrame:
    """Distinct ``keys`` numbered 1..N by the lowest ``order`` at which each appears.

    The distinct step is a partial-then-final aggregate; the numbering runs on the
    distinct values only.  Returns ``id_col``, the keys and ``first_seen``.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias("first_seen"))
    numbered = dense_ids(firsts, "first_seen", id_col, id_type=id_type)
    return numbered.select(id_col, *keys, "first_seen")
