"""Reports over cleaned staging rows: workload, channels, ZIP codes, hot addresses, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import normalize_address, upper_or_unknown
from starforge.operators.arith import ratio_half_up, seconds_between
from starforge.operators.sequence import sessionize
from starforge.session import materialize


def agency_monthly_workload(kept: DataFrame) -> DataFrame:
    """``agency, year, month, created, closed, avg_hours_to_close`` per agency and creation month.

    ``kept`` carries the raw ``agency`` column next to the cleaned ones.
    """
    closed_ok = F.col("closed_date").isNotNull() & (F.col("closed_date") >= F.col("created_date"))
    secs = F.when(closed_ok, seconds_between("created_date", "closed_date"))
    per = kept.groupBy(
        upper_or_unknown("agency").alias("agency"),
        F.year("created_date").alias("year"),
        F.month("created_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("created"),
        F.count_if(F.col("status") == "Closed").alias("closed"),
        F.sum(secs).alias("_secs"),
        F.count(secs).alias("_n"),
    )
    return per.select(
        "agency", "year", "month", "created", "closed",
        F.when(F.col("_n") > 0, (F.col("_secs") / F.col("_n") / 3600).cast("double")).alias("avg_hours_to_close"),
    )


def channel_mix_by_borough(kept: DataFrame) -> DataFrame:
    """``borough, channel, requests, pct``: filing channel shares per borough (pct half up, 2 dp)."""
    per = kept.groupBy("borough", upper_or_unknown("open_data_channel_type").alias("channel")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    total = F.sum("requests").over(Window.partitionBy("borough"))
    return per.select("borough", "channel", "requests",
                      ratio_half_up(F.col("requests"), total, 2, 100).alias("pct"))


def zip_top_category(kept: DataFrame) -> DataFrame:
    """``incident_zip, zip_requests, top_category, top_requests`` for known ZIP codes.

    Counts per (zip, category) first; the ranking window then runs over at most
    one row per category of a ZIP code.
    """
    per = kept.where(F.col("incident_zip") != "Unknown").groupBy("incident_zip", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("incident_zip")
    ranked = per.select(
        "incident_zip", "category", "n",
        F.sum("n").over(w).alias("zip_requests"),
        F.row_number().over(w.orderBy(F.desc("n"), "category")).alias("_r"),
    )
    return ranked.where(F.col("_r") == 1).select(
        "incident_zip", "zip_requests", F.col("category").alias("top_category"), F.col("n").alias("top_requests")
    )


def with_address(kept: DataFrame) -> DataFrame:
    """Kept rows with ``address`` (normalized incident address), NULL addresses left out."""
    return kept.withColumn("address", normalize_address("incident_address")).where(F.col("address").isNotNull())


def hot_addresses(kept: DataFrame, k: int = 20) -> DataFrame:
    """``address, requests, distinct_types, top_type`` of the ``k`` busiest addresses.

    Counts per (address, type) first (partial aggregation absorbs a hot address);
    the per-address window then spans at most one row per complaint type.
    """
    per = with_address(kept).groupBy("address", "complaint_type").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("address")
    ranked = per.select(
        "address", "complaint_type",
        F.sum("n").over(w).alias("requests"),
        F.count(F.lit(1)).over(w).alias("distinct_types"),
        F.row_number().over(w.orderBy(F.desc("n"), "complaint_type")).alias("_r"),
    )
    top = ranked.where(F.col("_r") == 1).select(
        "address", "requests", "distinct_types", F.col("complaint_type").alias("top_type")
    )
    return top.orderBy(F.desc("requests"), "address").limit(k)


def repeat_sessions(kept: DataFrame, gap_hours: float = 24) -> DataFrame:
    """``address, complaint_type, session_start, session_end, requests``.

    Rows of one (address, complaint type) in (created_date, src_order) order form
    a session while consecutive rows are at most ``gap_hours`` apart.
    """
    rows = with_address(kept).select("address", "complaint_type", "created_date", "src_order")
    sess = sessionize(rows, ["address", "complaint_type"], "created_date", "src_order", gap_hours * 3600)
    return sess.groupBy("session").agg(
        F.first("address").alias("address"),
        F.first("complaint_type").alias("complaint_type"),
        F.min("created_date").alias("session_start"),
        F.max("created_date").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
    ).drop("session")


def closure_targets_missed(kept: DataFrame, targets: DataFrame) -> DataFrame:
    """``agency, closed_requests, late_requests, late_pct``: closed requests per agency, and those
    that took longer than the ``target_hours`` of their complaint type.

    Requests closed before they were created and types without a target are left out.
    """
    closed = kept.where("closed_date >= created_date").join(targets, "complaint_type")
    late = F.col("closed_date") > F.col("created_date") + F.make_dt_interval(F.lit(0), F.col("target_hours"))
    return closed.groupBy(upper_or_unknown("agency").alias("agency")).agg(
        F.count(F.lit(1)).alias("closed_requests"), F.count_if(late).alias("late_requests"),
    ).withColumn("late_pct", ratio_half_up(F.col("late_requests"), F.col("closed_requests"), 2, 100))


def surge_days(kept: DataFrame, days: int = 28, deviations: int = 3, min_requests: int = 3) -> DataFrame:
    """``day, borough, category, requests, usual``: days with at least ``min_requests`` requests and more
    than the mean of the ``days`` days before plus ``deviations`` standard deviations.

    Days without requests count as 0.  The first ``days`` days of the data are not judged.  The limit is
    compared in whole numbers: with n requests, and s and q the sum and sum of squares of the earlier
    counts, n > s / days + deviations * sd means (days * n - s)^2 > deviations^2 * (days * q - s^2).
    """
    per_day = materialize(kept.groupBy(F.to_date("created_date").alias("day"), "borough", "category").agg(
        F.count(F.lit(1)).alias("requests")))
    first = per_day.agg(F.min("day")).first()[0]
    # one row per day at most: the window stays small however many requests there are
    before = Window.partitionBy("borough", "category").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    whole = lambda c: c.cast("decimal(18,0)")
    n = whole(F.col("requests"))
    judged = per_day.withColumns({
        "_sum": whole(F.coalesce(F.sum("requests").over(before), F.lit(0))),
        "_squares": F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(36,0)"),
    }).where(F.datediff("day", F.lit(first)) >= days)
    above = whole(n * days - F.col("_sum"))
    spread = (F.col("_squares") * days - F.col("_sum") * F.col("_sum")) * deviations**2
    return judged.where((n >= min_requests) & (above > 0) & (above * above > spread)).select(
        "day", "borough", "category", "requests", (F.col("_sum").cast("double") / days).alias("usual"))
