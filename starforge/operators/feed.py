"""The agencies' status-update feed: deduplication, latest state, transitions, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import parse_timestamp, title_case
from starforge.operators.arith import ratio_half_up, seconds_between
from starforge.operators.sequence import with_previous
from starforge.operators.stats import exact_median

FEED_COLUMNS = ("update_id", "unique_key", "updated_at", "received_at", "status", "closed_date",
                "agency", "resolution_description")


def dedup_feed(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``; repeated deliveries are exact copies, so any copy serves.

    ``dropDuplicates`` plans a hash aggregate with partial aggregation, so repeated
    copies collapse on the map side before the shuffle.
    """
    return updates.dropDuplicates(["update_id"])


def clean_status(c) -> F.Column:
    """Feed status cleaned as title case; NULL and empty stay as they are (NULL / '')."""
    return title_case(c)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per ``unique_key``, the update with the greatest (updated_at, update_id).

    A max over a struct ordered by (updated_at, update_id); partial aggregation
    keeps a hot key to one partial per map task, and repeated copies of a
    message cannot change a maximum, so no separate deduplication is needed.
    Returns ``unique_key, update_id, updated_at, status, closed_date``.
    """
    best = updates.groupBy("unique_key").agg(
        F.max(F.struct("updated_at", "update_id", "status", "closed_date")).alias("_u")
    )
    return best.select("unique_key", "_u.update_id", "_u.updated_at", "_u.status", "_u.closed_date")


def merge_status_updates(fact: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply each request's latest update to every fact row with its ``unique_key``.

    The cleaned status replaces the fact's status unless it is NULL or empty; the
    parsed closing time replaces ``closed_date`` when it parses.  Keys without a
    fact row are ignored and rows without an update are unchanged.
    """
    latest = latest_updates(updates).select(
        "unique_key",
        clean_status("status").alias("_status"),
        parse_timestamp("closed_date").alias("_closed"),
    )
    merged = fact.join(latest, "unique_key", "left")
    new_status = F.when(F.col("_status").isNotNull() & (F.col("_status") != ""), F.col("_status"))
    return merged.select(
        *[
            F.coalesce(new_status, F.col("status")).alias("status") if c == "status"
            else F.coalesce(F.col("_closed"), F.col("closed_date")).alias("closed_date") if c == "closed_date"
            else F.col(c)
            for c in fact.columns
        ]
    )


def status_transitions(updates: DataFrame) -> DataFrame:
    """``from_status, to_status, transitions``: consecutive status pairs per request.

    Updates are deduplicated, statuses cleaned (NULL or empty -> 'Unknown'), and
    each update is paired with the previous update of its request in
    (updated_at, update_id) order through the skew-proof ``with_previous``.
    """
    feed = dedup_feed(updates).select(
        "unique_key", "updated_at", "update_id",
        F.coalesce(F.nullif(clean_status("status"), F.lit("")), F.lit("Unknown")).alias("status"),
    )
    paired = with_previous(feed, ["unique_key"], ["updated_at", "update_id"], ["status"])
    pairs = paired.where(F.col("prev_status").isNotNull())
    return pairs.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def late_share(updates: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """``agency, updates, late_updates, late_pct, max_delay_hours`` per agency (NULL kept)."""
    feed = dedup_feed(updates)
    delay = seconds_between(F.col("updated_at"), F.col("received_at"))
    per = feed.groupBy("agency").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(delay > late_after_seconds).alias("late_updates"),
        F.max(delay).alias("_max"),
    )
    return per.select(
        "agency", "updates", "late_updates",
        ratio_half_up(F.col("late_updates"), F.col("updates"), 2, 100).alias("late_pct"),
        (F.col("_max") / 3600).cast("double").alias("max_delay_hours"),
    )


def unmatched_keys(updates: DataFrame, fact: DataFrame) -> DataFrame:
    """``unique_key, updates, first_received`` of feed keys with no fact row.

    The feed is reduced to one row per (key, update_id) and then per key before
    the anti join against the fact's distinct keys.
    """
    per_msg = updates.groupBy("unique_key", "update_id").agg(F.min("received_at").alias("r"))
    per_key = per_msg.groupBy("unique_key").agg(
        F.count(F.lit(1)).alias("updates"), F.min("r").alias("first_received")
    )
    keys = fact.select("unique_key").distinct()
    return per_key.join(keys, "unique_key", "left_anti")


def _ordered_statuses(updates: DataFrame) -> DataFrame:
    """Deduplicated feed with cleaned statuses (NULL or empty -> 'Unknown')."""
    return dedup_feed(updates).select(
        "unique_key", "updated_at", "update_id", "agency",
        F.coalesce(F.nullif(clean_status("status"), F.lit("")), F.lit("Unknown")).alias("status"),
    )


def status_dwell(updates: DataFrame) -> DataFrame:
    """``status, stays, mean_hours, median_hours``: how long requests stay in a status.

    A stay runs from an update to the request's next update (in updated_at,
    update_id order); a request's last update opens no finished stay.  The pairing
    uses ``with_previous`` and the median ``exact_median``, so neither a busy
    request nor a common status is ever gathered in one task.
    """
    paired = with_previous(_ordered_statuses(updates), ["unique_key"], ["updated_at", "update_id"],
                           ["status", "updated_at", "update_id"])
    stays = paired.where(F.col("prev_status").isNotNull()).select(
        F.col("prev_status").alias("status"),
        F.col("prev_update_id").alias("update_id"),
        seconds_between(F.col("prev_updated_at"), F.col("updated_at")).alias("secs"),
    ).withColumn("hours", (F.col("secs") / 3600).cast("double"))
    stats = stays.groupBy("status").agg(F.count(F.lit(1)).alias("stays"), F.sum("secs").alias("secs"))
    med = exact_median(stays, "status", "hours", "update_id", "median_hours")
    return stats.join(med, "status").select(
        "status", "stays", (F.col("secs") / F.col("stays") / 3600).cast("double").alias("mean_hours"),
        "median_hours")


def reopened_requests(updates: DataFrame) -> DataFrame:
    """``agency, year, month, reopenings, requests``: updates that move a request from
    'Closed' to another status, by the agency and month of the reopening update."""
    paired = with_previous(_ordered_statuses(updates), ["unique_key"], ["updated_at", "update_id"], ["status"])
    reopen = paired.where((F.col("prev_status") == "Closed") & (F.col("status") != "Closed"))
    return reopen.groupBy(
        "agency", F.year("updated_at").alias("year"), F.month("updated_at").alias("month")
    ).agg(F.count(F.lit(1)).alias("reopenings"), F.count_distinct("unique_key").alias("requests"))
