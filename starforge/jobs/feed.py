"""Jobs over the agencies' status-update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import feed as feed_ops
from starforge.plans.merge import append_clean_feed, apply_updates
from starforge.plans.refresh import write_version
from starforge.session import read_table, scratch_path
from starforge.jobs.sqltext import sql_title, sql_ts
from starforge.jobs.warehouse import load_warehouse


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_updates")


def update_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update feed without repeated deliveries (one row per update_id), as appended to a
    clean feed table."""
    table = scratch_path(spark, "clean-feed")
    append_clean_feed(spark, _updates(spark, data_dir), table)
    return spark.read.schema(_updates(spark, data_dir).select(*feed_ops.FEED_COLUMNS).schema).parquet(table)


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often requests move from one status to the next in the feed."""
    return feed_ops.status_transitions(_updates(spark, data_dir))


def late_update_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per agency, how often status messages arrive more than an hour late."""
    return feed_ops.late_share(_updates(spark, data_dir))


def unmatched_update_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed keys that match no request of the warehouse fact."""
    fact = read_table(spark, data_dir, "wh_service_requests")
    return feed_ops.unmatched_keys(_updates(spark, data_dir), fact)


def apply_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact rewritten, as a new version, with each request's latest feed update."""
    root = scratch_path(spark, "updated-warehouse")
    write_version(spark, root, load_warehouse(spark, data_dir), write_extract=False, publish=False)
    _, updated = apply_updates(spark, root, _updates(spark, data_dir), write_extract=False, publish=False)
    return updated.fact


def status_dwell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours requests stay in each status between consecutive feed updates."""
    return feed_ops.status_dwell(_updates(spark, data_dir))


def reopened_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests moved from Closed back to another status, per agency and month."""
    return feed_ops.reopened_requests(_updates(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


_DEDUP = "(SELECT * FROM request_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1)"

UPDATE_FEED_DEDUP_SQL = f"SELECT {', '.join(feed_ops.FEED_COLUMNS)} FROM {_DEDUP}"

STATUS_TRANSITION_COUNTS_SQL = f"""
WITH u AS (SELECT unique_key, updated_at, update_id,
                  coalesce(nullif({sql_title('status')}, ''), 'Unknown') AS status FROM {_DEDUP}),
p AS (SELECT lag(status) OVER (PARTITION BY unique_key ORDER BY updated_at, update_id) AS from_status,
             status AS to_status FROM u)
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE from_status IS NOT NULL
GROUP BY from_status, to_status"""

LATE_UPDATE_SHARE_SQL = f"""
WITH u AS (SELECT agency, epoch_us(received_at) - epoch_us(updated_at) AS us FROM {_DEDUP})
SELECT agency, count(*) AS updates, count(*) FILTER (WHERE us > 3600000000) AS late_updates,
       CAST((CAST(count(*) FILTER (WHERE us > 3600000000) AS HUGEINT) * 20000 + count(*)) // (2 * count(*))
            AS DOUBLE) / 100 AS late_pct,
       max(us) / 3600000000.0 AS max_delay_hours
FROM u GROUP BY agency"""

UNMATCHED_UPDATE_KEYS_SQL = """
SELECT unique_key, count(DISTINCT update_id) AS updates, min(received_at) AS first_received
FROM request_updates u
WHERE NOT EXISTS (SELECT 1 FROM wh_service_requests f WHERE f.unique_key = u.unique_key)
GROUP BY unique_key"""

APPLY_STATUS_UPDATES_SQL = f"""
WITH latest AS (
  SELECT unique_key, {sql_title('status')} AS st, {sql_ts('closed_date')} AS cl FROM request_updates
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT f.request_id, f.unique_key, f.created_date, coalesce(l.cl, f.closed_date) AS closed_date,
       f.complaint_type_id, f.borough_id, f.descriptor, f.location_type, f.incident_zip, f.latitude,
       f.longitude, coalesce(CASE WHEN l.st <> '' THEN l.st END, f.status) AS status
FROM wh_service_requests f LEFT JOIN latest l USING (unique_key)"""

_PAIRS = f"""
WITH u AS (SELECT unique_key, updated_at, update_id, agency,
                  coalesce(nullif({sql_title('status')}, ''), 'Unknown') AS status FROM {_DEDUP}),
p AS (SELECT *, lag(status) OVER w AS prev_status, lag(updated_at) OVER w AS prev_updated_at
      FROM u WINDOW w AS (PARTITION BY unique_key ORDER BY updated_at, update_id))"""

STATUS_DWELL_HOURS_SQL = _PAIRS + """
SELECT prev_status AS status, count(*) AS stays,
       avg((epoch_us(updated_at) - epoch_us(prev_updated_at)) / 3600000000.0) AS mean_hours,
       quantile_cont((epoch_us(updated_at) - epoch_us(prev_updated_at)) / 3600000000.0, 0.5) AS median_hours
FROM p WHERE prev_status IS NOT NULL GROUP BY prev_status"""

REOPENED_REQUESTS_SQL = _PAIRS + """
SELECT agency, CAST(year(updated_at) AS INTEGER) AS year, CAST(month(updated_at) AS INTEGER) AS month,
       count(*) AS reopenings, count(DISTINCT unique_key) AS requests
FROM p WHERE prev_status = 'Closed' AND status <> 'Closed' GROUP BY 1, 2, 3"""
