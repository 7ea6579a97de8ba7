"""Request counts kept beside the fact, from which all standard reports are made.

A cell counts the requests of one creation day, complaint type, borough and status.  Cells
are bounded by the dimensions, not by the requests.  When rows of the fact change, the old
rows are subtracted from the cells and the new ones added, so reports stay current without
another pass over the fact.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.arith import ratio_half_up, seconds_between
from starforge.operators.reports import Warehouse

CELL_KEYS = ("created_day", "complaint_type_id", "borough_id", "status")


def count_cells(fact: DataFrame) -> DataFrame:
    """The cells of ``fact``: its keys, ``requests``, and ``seconds``, the summed times of day of their creation."""
    midnight = F.date_trunc("day", "created_date").cast("timestamp_ntz")
    return (
        fact.select(F.to_date("created_date").alias("created_day"), *CELL_KEYS[1:],
                    seconds_between(midnight, F.col("created_date")).alias("seconds"))
        .groupBy(*CELL_KEYS).agg(F.count(F.lit(1)).alias("requests"), _seconds(F.col("seconds")))
    )


def _seconds(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(30,6)").alias("seconds")


def change_cells(cells: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """``cells`` once the fact rows ``before`` have become the rows ``after``."""
    removed = count_cells(before).withColumns({"requests": -F.col("requests"), "seconds": -F.col("seconds")})
    moved = cells.unionByName(removed).unionByName(count_cells(after))
    return (moved.groupBy(*CELL_KEYS).agg(F.sum("requests").alias("requests"), _seconds(F.col("seconds")))
            .where("requests <> 0"))


def report_rows(cells: DataFrame, wh: Warehouse, as_of: dt.datetime, k: int = 10) -> DataFrame:
    """``report, group_1, group_2, group_3, requests, avg_days_open``: the rows of eight reports in one table.

    The groups are a report's key columns as text.  ``avg_days_open`` is the mean age at ``as_of`` of requests
    in progress and null in other reports; ``k`` is the length of the two rankings.  Only the dimensions of
    ``wh`` are read.
    """
    boroughs = wh.dim_borough.select("borough_id", "borough_name")
    types = wh.dim_complaint_type.select("complaint_type_id", "complaint_type", "category")
    in_borough, of_type = cells.join(boroughs, "borough_id"), cells.join(types, "complaint_type_id")
    both = in_borough.join(types, "complaint_type_id")

    def count(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("requests").alias("requests"))

    def top(df: DataFrame, *keys: str) -> DataFrame:
        return count(df, *keys).orderBy(F.desc("requests"), *keys).limit(k)

    matrix = count(both, "category", "borough_name")
    grid = (matrix.agg(F.collect_set("category").alias("categories"), F.collect_set("borough_name").alias("names"))
            .select(F.explode("categories").alias("category"), "names")
            .select("category", F.explode("names").alias("borough_name")))
    day = F.col("created_day").cast("timestamp_ntz")
    age = seconds_between(day, F.lit(as_of).cast("timestamp_ntz")) * F.col("requests") - F.col("seconds")
    aging = in_borough.where("status = 'In Progress'").groupBy("borough_name").agg(
        F.sum("requests").alias("requests"),
        ratio_half_up(F.sum(age), F.sum(F.when(day.isNotNull(), F.col("requests"))) * 86400, 1).alias("avg_days_open"))
    months = of_type.join(wh.dim_date.withColumnRenamed("full_date", "created_day"), "created_day")
    reports = {
        "borough_stats": (count(in_borough, "borough_name"), ["borough_name"]),
        "category_stats": (count(of_type, "category"), ["category"]),
        "top_complaints": (top(of_type, "complaint_type"), ["complaint_type"]),
        "status_distribution": (count(cells, "status"), ["status"]),
        "category_borough_matrix": (grid.join(matrix, ["category", "borough_name"], "left").fillna(0, ["requests"]),
                                    ["category", "borough_name"]),
        "top_complaints_by_borough": (top(both, "borough_name", "complaint_type"), ["borough_name", "complaint_type"]),
        "open_request_aging": (aging, ["borough_name"]),
        "monthly_trend": (count(months, "year", "month", "category"), ["year", "month", "category"]),
    }
    return reduce(DataFrame.unionByName, (_as_text(name, df, keys) for name, (df, keys) in reports.items()))


def _as_text(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    groups = [F.col(c).cast("string") for c in keys] + [F.lit(None).cast("string")] * (3 - len(keys))
    age = F.col("avg_days_open") if "avg_days_open" in df.columns else F.lit(None).cast("double")
    return df.select(F.lit(name).alias("report"), *(g.alias(f"group_{i}") for i, g in enumerate(groups, 1)),
                     F.col("requests").cast("bigint").alias("requests"), age.alias("avg_days_open"))
