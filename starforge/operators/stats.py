"""Exact order statistics without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import dense_ids


def exact_median(rows: DataFrame, group: str, value: str, tiebreak: str, out: str) -> DataFrame:
    """``group, out``: the median of ``value`` per group, by linear interpolation
    (the mean of the two middle values for an even count).

    Rows are numbered 1..N by (group, value, tiebreak) with the range-partitioned
    numbering of ``dense_ids``; a group's rows then hold consecutive numbers, so
    its middle rows are found from its first number and its size alone and
    fetched with an equi-join on the number.  No group is ever held in memory
    whole, however large.
    """
    numbered = dense_ids(rows.select(group, value, tiebreak), [group, value, tiebreak], "_pos")
    spans = numbered.groupBy(group).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lo = (F.col("_first") + F.floor((F.col("_n") - 1) / 2)).cast("bigint")
    hi = (F.col("_first") + F.ceil((F.col("_n") - 1) / 2)).cast("bigint")
    picks = spans.select(F.explode(F.array_distinct(F.array(lo, hi))).alias("_pos"))
    middle = numbered.join(picks, "_pos")
    return middle.groupBy(group).agg(
        (F.min(value) + (F.max(value) - F.min(value)) * 0.5).alias(out)
    )
