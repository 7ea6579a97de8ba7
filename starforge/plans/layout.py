"""Storage layouts of the fact table: for lookups by time, by borough and complaint type
together, and by any one of the three.

For time ranges the fact is written partitioned by creation year and month (rows without a
creation time land in the null partition) and sorted by creation time inside
each file.  Rows are range-partitioned on creation time before the write, so a
busy month is split across tasks instead of landing in one, and each task
writes long sorted runs.  Parquet min/max statistics on the sorted column then
let a time-range read skip row groups, and the partition columns let it skip
whole folders.
"""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.reports import slice_by_time

PARTITION_COLUMNS = ("created_year", "created_month")


def write_fact_layout(fact: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``fact`` to ``path`` partitioned by creation year and month, sorted by time."""
    laid = (
        fact.withColumn("created_year", F.year("created_date"))
        .withColumn("created_month", F.month("created_date"))
        .repartitionByRange(F.col("created_date"), F.col("request_id"))
        .sortWithinPartitions("created_year", "created_month", "created_date", "request_id")
    )
    laid.write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_fact_layout(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The laid-out fact with its original columns (partition columns dropped)."""
    df = spark.read.parquet(path)
    keep = columns or [c for c in df.columns if c not in PARTITION_COLUMNS]
    return df.select(*keep)


def read_fact_range(spark: SparkSession, path: str, start: dt.datetime, end: dt.datetime,
                    columns: list[str] | None = None) -> DataFrame:
    """Fact rows with ``start <= created_date < end``, reading only the partitions
    (year, month) that can hold them."""
    df = spark.read.parquet(path)
    keep = columns or [c for c in df.columns if c not in PARTITION_COLUMNS]
    return slice_by_time(df, start, end).select(*keep)


def write_lookup_layout(fact: DataFrame, path: str) -> None:
    """Write ``fact`` for lookups by borough and complaint type: a folder per borough id, rows
    sorted by complaint type id, so that file statistics tell which parts hold a type."""
    order = ["borough_id", "complaint_type_id", "created_date", "request_id"]
    (fact.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("stored_borough", F.col("borough_id"))
     .write.partitionBy("stored_borough").parquet(path))


def lookup_requests(spark: SparkSession, path: str, borough_ids: list[int], complaint_type_ids: list[int]) -> DataFrame:
    """Fact rows with one of the borough ids and one of the complaint type ids, from a lookup layout.

    Other boroughs' folders are not read, nor parts of files without the types."""
    stored = spark.read.parquet(path)
    return stored.where(F.col("stored_borough").isin(borough_ids) & F.col("borough_id").isin(borough_ids)
                        & F.col("complaint_type_id").isin(complaint_type_ids)).drop("stored_borough")


INDEXED_COLUMNS = ("created_date", "borough_id", "complaint_type_id")
BIN_BITS = 5


def _bin(column: str, bounds: list, low: int, high: int) -> Column:
    """Number of the bin that holds ``column``, found by halving ``bounds`` (nulls: the last bin)."""
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    return F.when(F.col(column) <= F.lit(bounds[middle]), _bin(column, bounds, low, middle)) \
        .otherwise(_bin(column, bounds, middle + 1, high))


def curve_position(spread: DataFrame, columns: tuple[str, ...] = INDEXED_COLUMNS) -> Column:
    """Position of a row on a Z-order curve through ``columns``.

    Each column is cut into 32 bins of about equally many rows of ``spread``; the bits of the bin numbers take
    turns, so rows close on the curve are close in every column.  Only the bin bounds come to the driver.
    """
    bins = 1 << BIN_BITS
    shares = F.array(*(F.lit(i / bins) for i in range(1, bins)))
    found = spread.agg(*(F.percentile_approx(c, shares).alias(c) for c in columns)).first()
    numbers = [_bin(c, found[c], 0, bins - 1) if found[c] else F.lit(0) for c in columns]
    bits = (F.shiftleft(F.shiftright(n, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
            for bit in range(BIN_BITS) for i, n in enumerate(numbers))
    return reduce(Column.bitwiseOR, bits)


def write_indexed_fact(fact: DataFrame, path: str, spread: DataFrame | None = None, rows_per_file: int = 2_000_000) -> None:
    """Write ``fact`` once for lookups by creation time, by borough or by complaint type.

    Files follow a curve through the three columns, so each file spans a small range of all of them and Spark
    skips the files whose statistics rule a lookup out.  ``spread`` (default: ``fact``) shows how values are
    distributed; an earlier version of the fact serves and is cheaper to read.
    """
    position = curve_position(fact if spread is None else spread)
    order = ["_position", "created_date", "request_id"]
    (fact.withColumn("_position", position).repartitionByRange(*order).sortWithinPartitions(*order).drop("_position")
     .write.option("maxRecordsPerFile", rows_per_file).parquet(path))
