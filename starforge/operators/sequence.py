"""Ordered operations within groups that stay balanced however large a group is.

A window partitioned by a key sends all rows of that key to one task, so a key
holding a third of the data would stall the job.  Instead, rows are numbered
1..N globally by (group keys, order keys) with the range-partitioned
``dense_ids``; each group then occupies a run of consecutive numbers.  The
previous row of a row is the row numbered one less (an equi-join on a unique
number, evenly spread).  Sessions need no numbering: rows are first merged into
slices of time, and a group's window runs over these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.arith import wall_clock_instant
from starforge.operators.keys import dense_ids

SEQ = "_seq"


def same_group(group_cols: list[str], prefix: str) -> Column:
    cond = F.lit(True)
    for g in group_cols:
        cond = cond & F.col(g).eqNullSafe(F.col(prefix + g))
    return cond


def with_previous(df: DataFrame, group_cols: list[str], order_cols: list[str],
                  carry: list[str]) -> DataFrame:
    """Add ``_seq`` (global position) and ``prev_<c>`` for each ``c`` of ``carry``: the
    values of the previous row of the same group in (order_cols) order, NULL for a
    group's first row.  ``group_cols + order_cols`` must identify rows uniquely."""
    numbered = dense_ids(df, group_cols + order_cols, SEQ)
    prev = numbered.select(
        (F.col(SEQ) + 1).alias(SEQ),
        *[F.col(g).alias("_p_" + g) for g in group_cols],
        *[F.col(c).alias("_pc_" + c) for c in carry],
    )
    joined = numbered.join(prev, SEQ, "left")
    same = same_group(group_cols, "_p_")
    return joined.select(
        *numbered.columns,
        *[F.when(same, F.col("_pc_" + c)).alias("prev_" + c) for c in carry],
    )


def session_slices(df: DataFrame, group_cols: list[str], time_col: str, tiebreak: str,
                   gap_seconds: float, out: str = "session") -> DataFrame:
    """The sessions of ``sessionize`` as one row per group and slice of time: the group columns,
    ``_slice``, ``out`` and ``<out>_rows``, the number of rows in the whole session.

    A slice is as long as the gap, so its rows always belong together, and only neighbouring slices
    can continue each other.  The window over a group thus holds at most one row per slice, however
    many rows the group has.
    """
    gap = _micros(gap_seconds)
    slices = df.where(F.col(time_col).isNotNull()).withColumn("_t", _clock(time_col)).groupBy(
        *group_cols, _slice(F.col("_t"), gap).alias("_slice")).agg(
        F.min("_t").alias("_from"), F.max("_t").alias("_to"), F.min(tiebreak).alias("_first"), F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*group_cols).orderBy("_slice")
    before = F.lag("_to").over(ordered)
    starts = slices.withColumn("_start", F.when(before.isNull() | (F.col("_from") - before > gap), F.col("_first")))
    named = starts.withColumn(out, F.last("_start", ignorenulls=True).over(ordered))
    return named.select(*group_cols, "_slice", out, F.sum("_n").over(Window.partitionBy(*group_cols, out)).alias(f"{out}_rows"))


def in_sessions(df: DataFrame, slices: DataFrame, group_cols: list[str], time_col: str, gap_seconds: float) -> DataFrame:
    """``df`` with the session columns of its ``session_slices``; NULL where a row has none."""
    added = [c for c in slices.columns if c not in (*group_cols, "_slice")]
    named = slices.select(*(F.col(g).alias("_p_" + g) for g in group_cols), F.col("_slice").alias("_p_slice"), *added)
    placed = df.withColumn("_slice", _slice(_clock(time_col), _micros(gap_seconds)))
    return placed.join(named, (F.col("_slice") == F.col("_p_slice")) & same_group(group_cols, "_p_"), "left").select(*df.columns, *added)


def sessionize(df: DataFrame, group_cols: list[str], time_col: str, tiebreak: str,
               gap_seconds: float, out: str = "session") -> DataFrame:
    """Add ``out``: the ``tiebreak`` of one row of the row's session, the same for all its rows.

    Within each group, rows ordered by time start a new session when they are the group's first or
    come more than ``gap_seconds`` after the previous row; a gap of exactly ``gap_seconds`` continues
    the session.  A row without a time is a session of its own.  ``tiebreak`` must be unique.
    """
    slices = session_slices(df, group_cols, time_col, tiebreak, gap_seconds, out)
    return in_sessions(df, slices, group_cols, time_col, gap_seconds).withColumn(out, F.coalesce(out, tiebreak)).drop(f"{out}_rows")


def _micros(seconds: float) -> int:
    return round(seconds * 1_000_000)


def _clock(time_col: str) -> Column:
    return F.unix_micros(wall_clock_instant(time_col))


def _slice(micros: Column, gap: int) -> Column:
    """The start of the slice that holds an instant."""
    return micros - F.pmod(micros, F.lit(max(gap, 1)).cast("long"))
