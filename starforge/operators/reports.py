"""Reports over a star schema.

Most reports count fact rows per dimension attribute.  They first aggregate the
fact by dimension id (a hash aggregate with map-side partial aggregation, so a
hot id costs one partial count per map task), then join that small aggregate
to the dimension and re-aggregate by the attribute.  The fact itself is never
joined, and the result equals joining first and counting after, because
dimension ids are unique.  Inner-join semantics are kept: null or unmatched ids
drop out.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.arith import ratio_half_up, seconds_between


@dataclass
class Warehouse:
    """The four tables of a star schema."""

    fact: DataFrame
    dim_complaint_type: DataFrame
    dim_borough: DataFrame
    dim_date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_complaint_type": self.dim_complaint_type,
            "dim_borough": self.dim_borough,
            "dim_date": self.dim_date,
            "service_requests": self.fact,
        }


def _count(name: str = "n") -> Column:
    return F.count(F.lit(1)).alias(name)


def counts_by(fact: DataFrame, keys: list, name: str = "n") -> DataFrame:
    """Fact rows per key combination (partial + final hash aggregate)."""
    return fact.groupBy(*keys).agg(_count(name))


def borough_stats(wh: Warehouse) -> DataFrame:
    """``borough_name, total_requests``: fact rows per borough name."""
    per_id = counts_by(wh.fact, ["borough_id"])
    joined = per_id.join(wh.dim_borough, "borough_id")
    return joined.groupBy("borough_name").agg(F.sum("n").alias("total_requests"))


def category_stats(wh: Warehouse) -> DataFrame:
    """``category, total_requests``: fact rows per stored category."""
    per_id = counts_by(wh.fact, ["complaint_type_id"])
    joined = per_id.join(wh.dim_complaint_type, "complaint_type_id")
    return joined.groupBy("category").agg(F.sum("n").alias("total_requests"))


def status_distribution(wh: Warehouse) -> DataFrame:
    """``status, total``: fact rows per status value as stored."""
    return wh.fact.groupBy("status").agg(_count("total"))


def category_share(wh: Warehouse) -> DataFrame:
    """``category, total_requests, pct``: share of all joined rows, rounded half up to 1 decimal.

    The grand total is a window over the per-category rows (one per category).
    """
    stats = category_stats(wh)
    total = F.sum("total_requests").over(Window.partitionBy())
    return stats.select(
        "category", "total_requests", ratio_half_up(F.col("total_requests"), total, 1, 100).alias("pct")
    )


def top_complaints(wh: Warehouse, k: int = 10) -> DataFrame:
    """``complaint_type, total_requests``: the ``k`` most frequent types, ties by name."""
    per_id = counts_by(wh.fact, ["complaint_type_id"])
    joined = per_id.join(wh.dim_complaint_type, "complaint_type_id")
    per_type = joined.groupBy("complaint_type").agg(F.sum("n").alias("total_requests"))
    return per_type.orderBy(F.desc("total_requests"), "complaint_type").limit(k)


def top_complaints_by_borough(wh: Warehouse, k: int = 10) -> DataFrame:
    """``borough_name, complaint_type, total``: the ``k`` largest pairs overall."""
    per_id = counts_by(wh.fact, ["borough_id", "complaint_type_id"])
    joined = per_id.join(wh.dim_borough, "borough_id").join(wh.dim_complaint_type, "complaint_type_id")
    pairs = joined.groupBy("borough_name", "complaint_type").agg(F.sum("n").alias("total"))
    return pairs.orderBy(F.desc("total"), "borough_name", "complaint_type").limit(k)


def category_borough_matrix(wh: Warehouse) -> DataFrame:
    """``category, borough_name, total_requests`` for every (category, borough) pair of
    the categories and boroughs that occur, with 0 for pairs without rows.

    Long form, so borough names differing only in case stay apart.  The grid is
    built without a join: one aggregate row holds the distinct categories and
    distinct borough names (bounded by the two dimensions), and two explodes
    spread it into every pair; the observed counts are then left-joined on.
    """
    per_id = counts_by(wh.fact, ["borough_id", "complaint_type_id"])
    joined = per_id.join(wh.dim_borough, "borough_id").join(wh.dim_complaint_type, "complaint_type_id")
    cells = joined.groupBy("category", "borough_name").agg(F.sum("n").alias("total_requests"))
    members = cells.agg(
        F.collect_set("category").alias("_cats"), F.collect_set("borough_name").alias("_boros")
    )
    grid = members.select(F.explode("_cats").alias("category"), "_boros").select(
        "category", F.explode("_boros").alias("borough_name")
    )
    return grid.join(cells, ["category", "borough_name"], "left").select(
        "category", "borough_name", F.coalesce("total_requests", F.lit(0)).cast("bigint").alias("total_requests")
    )


def open_request_aging(wh: Warehouse, as_of: dt.datetime, status: str = "In Progress") -> DataFrame:
    """``borough_name, open_count, avg_days_open`` of requests with exactly ``status``.

    The mean age is exact (a decimal sum of seconds divided once), rounded half up
    to 1 decimal; NULL when no row has a creation time.  Ordered by count
    descending, then name.
    """
    asof = F.lit(as_of).cast("timestamp_ntz")
    open_rows = wh.fact.where(F.col("status") == status)
    per_id = open_rows.groupBy("borough_id").agg(
        _count("n"),
        F.sum(seconds_between(F.col("created_date"), asof)).alias("secs"),
        F.count("created_date").alias("dated"),
    )
    joined = per_id.join(wh.dim_borough, "borough_id")
    per_name = joined.groupBy("borough_name").agg(
        F.sum("n").alias("open_count"), F.sum("secs").alias("secs"), F.sum("dated").alias("dated")
    )
    return per_name.select(
        "borough_name",
        "open_count",
        ratio_half_up(F.col("secs"), F.col("dated") * 86400, 1).alias("avg_days_open"),
    ).orderBy(F.desc("open_count"), "borough_name")


def _by_date_and_type(wh: Warehouse) -> DataFrame:
    """Fact counts per (creation date, complaint type id), joined to both dimensions."""
    per_key = wh.fact.where(F.col("created_date").isNotNull()).groupBy(
        F.to_date("created_date").alias("full_date"), "complaint_type_id"
    ).agg(_count("n"))
    return per_key.join(wh.dim_date, "full_date").join(wh.dim_complaint_type, "complaint_type_id")


def monthly_trend(wh: Warehouse) -> DataFrame:
    """``year, month, category, request_count`` through the date dimension, in month order."""
    joined = _by_date_and_type(wh)
    return (
        joined.groupBy("year", "month", "category")
        .agg(F.sum("n").alias("request_count"))
        .orderBy("year", "month", "category")
    )


def weekend_weekday_mix(wh: Warehouse) -> DataFrame:
    """``category, weekend_requests, weekday_requests, weekend_pct`` (pct half up, 1 decimal)."""
    joined = _by_date_and_type(wh)
    mix = joined.groupBy("category").agg(
        F.sum(F.when(F.col("is_weekend"), F.col("n")).otherwise(0)).alias("weekend_requests"),
        F.sum(F.when(~F.col("is_weekend"), F.col("n")).otherwise(0)).alias("weekday_requests"),
    )
    total = F.col("weekend_requests") + F.col("weekday_requests")
    return mix.select(
        "category",
        F.col("weekend_requests").cast("bigint").alias("weekend_requests"),
        F.col("weekday_requests").cast("bigint").alias("weekday_requests"),
        ratio_half_up(F.col("weekend_requests"), total, 1, 100).alias("weekend_pct"),
    )


def slice_by_time(fact: DataFrame, start: dt.datetime, end: dt.datetime,
                  col: str = "created_date") -> DataFrame:
    """Fact rows with ``start <= col < end``.  Where ``fact`` has the partition columns of
    ``plans.layout``, only partitions that can hold such rows are read."""
    c = F.col(col)
    inside = (c >= F.lit(start).cast("timestamp_ntz")) & (c < F.lit(end).cast("timestamp_ntz"))
    if col == "created_date" and {"created_year", "created_month"} <= set(fact.columns):
        last = end - dt.timedelta(microseconds=1)
        month = F.col("created_year") * 100 + F.col("created_month")
        inside &= month.between(start.year * 100 + start.month, last.year * 100 + last.month)
    return fact.where(inside)


def date_sliced_borough_stats(wh: Warehouse, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Borough statistics restricted to a half-open creation-time range."""
    sliced = Warehouse(slice_by_time(wh.fact, start, end), wh.dim_complaint_type, wh.dim_borough, wh.dim_date)
    return borough_stats(sliced)


def borough_month_rollup(wh: Warehouse) -> DataFrame:
    """``level, borough_name, year, month, requests``: counts per (borough, month), per
    borough, and a grand total, via grouping sets on the pre-aggregated counts."""
    per_key = wh.fact.where(F.col("created_date").isNotNull()).groupBy(
        "borough_id",
        F.year("created_date").alias("year"),
        F.month("created_date").alias("month"),
    ).agg(_count("n"))
    joined = per_key.join(wh.dim_borough, "borough_id")
    sets = joined.groupingSets(
        [["borough_name", "year", "month"], ["borough_name"], []], "borough_name", "year", "month"
    ).agg(F.sum("n").alias("requests"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 3, "borough").otherwise("total")
    return sets.select(
        level.alias("level"), "borough_name", "year", "month", F.col("requests").cast("bigint").alias("requests")
    )


def closed_durations(wh: Warehouse) -> DataFrame:
    """``category, request_id, hours`` of closed requests with a non-negative duration."""
    f = wh.fact.where(
        F.col("created_date").isNotNull()
        & F.col("closed_date").isNotNull()
        & (F.col("closed_date") >= F.col("created_date"))
    )
    secs = seconds_between(F.col("created_date"), F.col("closed_date"))
    rows = f.select("request_id", "complaint_type_id", secs.alias("secs"))
    return rows.join(wh.dim_complaint_type.select("complaint_type_id", "category"), "complaint_type_id").select(
        "category", "request_id", "secs", (F.col("secs") / 3600).cast("double").alias("hours")
    )


def resolution_time_by_category(wh: Warehouse) -> DataFrame:
    """``category, closed_requests, mean_hours, median_hours`` of closed requests.

    The mean is exact (decimal sum divided once).  The median is exact and
    computed without gathering a category's values in one place: see
    ``operators.stats.exact_median``.
    """
    from starforge.operators.stats import exact_median

    rows = closed_durations(wh)
    stats = rows.groupBy("category").agg(
        _count("closed_requests"), F.sum("secs").alias("secs")
    )
    med = exact_median(rows, "category", "hours", "request_id", "median_hours")
    return stats.join(med, "category").select(
        "category",
        "closed_requests",
        (F.col("secs") / F.col("closed_requests") / 3600).cast("double").alias("mean_hours"),
        "median_hours",
    )


def daily_open_backlog(wh: Warehouse, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``day, borough_name, open_at_end``: requests open at the end of each day.

    A request counts on day d when it was created before the midnight after d and
    is not closed by then, i.e. on the days from its creation date up to the day
    before its closing date.  Each request contributes +1 on its first counted
    day and -1 after its last; the deltas are summed per (borough, day) (partial
    aggregation), a running sum per borough over those few rows gives the level,
    and each level is spread over the days until the next change with
    ``sequence``.  No calendar-by-borough cross product is built.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    f = wh.fact.where(F.col("created_date").isNotNull()).select(
        "borough_id",
        F.to_date("created_date").alias("c"),
        F.to_date("closed_date").alias("x"),
    )
    start = F.greatest(F.col("c"), lo)
    # first day no longer counted: the closing date, or never
    stop = F.col("x")
    live = f.where(F.col("x").isNull() | (F.col("x") > start)).where(start <= hi)
    plus = live.select("borough_id", start.alias("day"), F.lit(1).alias("delta"))
    minus = live.where(F.col("x").isNotNull() & (stop <= hi)).select(
        "borough_id", stop.alias("day"), F.lit(-1).alias("delta")
    )
    deltas = plus.unionByName(minus).groupBy("borough_id", "day").agg(F.sum("delta").alias("delta"))
    named = deltas.join(wh.dim_borough, "borough_id").groupBy("borough_name", "day").agg(
        F.sum("delta").alias("delta")
    )
    w = Window.partitionBy("borough_name").orderBy("day")
    levels = named.select(
        "borough_name",
        "day",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("open_at_end"),
        F.coalesce(F.date_sub(F.lead("day").over(w), 1), hi).alias("until"),
    ).where(F.col("open_at_end") > 0)
    return levels.select(
        F.explode(F.sequence("day", "until")).alias("day"), "borough_name", "open_at_end"
    ).select("day", "borough_name", F.col("open_at_end").cast("bigint").alias("open_at_end"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for each named table (repeated rows included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
