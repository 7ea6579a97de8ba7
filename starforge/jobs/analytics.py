"""Approximate, sampled, graph and model-based jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.activity import ADDRESS_SQL, kept_with_passthrough
from starforge.jobs.staging import CLASSIFIED_STAGING_SQL
from starforge.jobs.warehouse import load_warehouse
from starforge.operators import incidents, models, sketches
from starforge.operators.activity import with_address
from starforge.session import read_table, scratch_path


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct complaint addresses per borough (within a few percent)."""
    rows = with_address(kept_with_passthrough(spark, data_dir))
    return sketches.approx_distinct(rows, "borough", "address", "distinct_addresses")


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours to close per category."""
    return sketches.approx_percentiles(load_warehouse(spark, data_dir))


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses drawing at least 0.5% of requests, found in one bounded-memory pass."""
    rows = with_address(kept_with_passthrough(spark, data_dir))
    return sketches.frequent_items(rows, "address", support=0.005, error=0.0005)


def sampled_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares estimated from a reproducible 5% sample of the fact."""
    return sketches.sampled_category_share(load_warehouse(spark, data_dir))





def duplicate_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that likely report one incident, grouped by transitive place-and-time links."""
    return incidents.duplicate_incident_groups(kept_with_passthrough(spark, data_dir))


def geo_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geographic hotspots: clusters of adjacent grid cells with unusually many requests."""
    return incidents.geo_hotspots(kept_with_passthrough(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): links enumerated as pairs and closed transitively.

DUPLICATE_INCIDENT_GROUPS_SQL = CLASSIFIED_STAGING_SQL + f""",
r AS (SELECT src_order, created_date, complaint_type, {ADDRESS_SQL} AS address,
             round(CAST(latitude AS DECIMAL(12,8)), 4) AS lat4, round(CAST(longitude AS DECIMAL(12,8)), 4) AS lon4
      FROM kept),
e AS (SELECT a.src_order AS x, b.src_order AS y FROM r a JOIN r b
        ON a.src_order <> b.src_order
       AND abs(epoch_us(a.created_date) - epoch_us(b.created_date)) <= 3600000000
       AND ((a.address IS NOT NULL AND a.address = b.address)
            OR (a.complaint_type = b.complaint_type AND a.lat4 = b.lat4 AND a.lon4 = b.lon4))),
reach(x, y) AS (SELECT * FROM (WITH RECURSIVE reach(x, y) AS (
                   SELECT x, y FROM e UNION SELECT reach.x, e.y FROM reach JOIN e ON reach.y = e.x)
                 SELECT * FROM reach)),
g AS (SELECT x AS src_order, least(x, min(y)) AS group_id, count(DISTINCT y) + 1 - max(CASE WHEN y = x THEN 1 ELSE 0 END)
             AS group_size FROM reach GROUP BY x)
SELECT src_order, group_id, CAST(group_size AS BIGINT) AS group_size FROM g"""


def closure_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted hours to close for requests filed in 2024, from a model trained on
    earlier requests; the model and its held-out error are saved for reuse."""
    path = scratch_path(spark, "closure-time-model")
    return models.closure_time_model(read_table(spark, data_dir, "wh_service_requests"), model_path=path).predictions


def closure_within_week_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the newest filings, the probability of being closed within seven days,
    from a model trained on older filings."""
    path = scratch_path(spark, "closure-week-model")
    return models.closure_within_week_classifier(kept_with_passthrough(spark, data_dir), model_path=path).predictions


def daily_intake_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected requests per borough and day of the last quarter of 2024, from a model trained on
    earlier days; the model and its held-out error are saved for reuse."""
    fact, boroughs = (read_table(spark, data_dir, name) for name in ("wh_service_requests", "wh_dim_borough"))
    return models.intake_forecast(fact, boroughs, model_path=scratch_path(spark, "intake-model")).predictions
