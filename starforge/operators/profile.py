"""Profile of the raw text columns of an extract, taken before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import null_if_token
from starforge.operators.clean import string_columns


def profile_columns(df: DataFrame) -> DataFrame:
    """``column_name, missing, distinct_values, max_length, top_value, top_rows`` of every text column.

    Null tokens count as missing; other values are compared as delivered.  Of equally frequent values the
    smallest by code point is the top one.  All columns are profiled in one pass: values are counted per column
    first, so a frequent value shuffles once per task.
    """
    names = string_columns(df)
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.when(null_if_token(F.col(c)).isNotNull(), F.col(c)).alias("value"))
                      for c in names))
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    top = F.min(F.when(present, F.struct((-F.col("n")).alias("n"), "value")))
    found = counts.groupBy("column_name").agg(
        F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("missing"),
        F.count("value").alias("distinct_values"), F.max(F.length("value")).alias("max_length"), top.alias("top"))
    every = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    return every.join(found, "column_name", "left").select(
        "column_name", F.coalesce("missing", F.lit(0)).alias("missing"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "max_length",
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_rows"))
