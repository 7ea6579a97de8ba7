"""Jobs that write and publish warehouse outputs: star refresh, layout, extract, views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.staging import BUILD_FACT_TABLE_SQL, CLASSIFIED_STAGING_SQL
from starforge.jobs.warehouse import (BOROUGH_STATS_SQL, CATEGORY_SHARE_SQL, STATUS_DISTRIBUTION_SQL, TOP_COMPLAINTS_SQL,
                                      WH_NAMES, load_warehouse)
from starforge.operators.clean import classify_staging, kept_rows
from starforge.operators.upsert import COMPARED, extract_changes
from starforge.plans import export, layout, views
from starforge.plans.merge import upsert_extract
from starforge.plans.refresh import refresh_star, warehouse_root, write_version
from starforge.session import read_table, scratch_path


def star_schema_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full run from raw staging to a validated, published star; returns the published fact."""
    staging = read_table(spark, data_dir, "request_staging")
    result = refresh_star(spark, staging, warehouse_root(spark))
    return result.warehouse.fact


def fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact written partitioned by creation year and month, sorted by
    creation time, and read back whole."""
    path = scratch_path(spark, "fact-layout")
    layout.write_fact_layout(read_table(spark, data_dir, WH_NAMES["service_requests"]), path)
    return layout.read_fact_layout(spark, path)


def flat_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The denormalized warehouse written as a CSV extract; returns the rows read back."""
    flat = export.denormalize(load_warehouse(spark, data_dir))
    path = scratch_path(spark, "flat-extract")
    export.write_extract(flat, path)
    return export.read_extract(spark, path, flat.schema)


def incremental_request_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse fact after merging the staging extract into it by unique_key; new dimension
    members and the extract's rejects are written with it."""
    root = scratch_path(spark, "upserted-warehouse")
    write_version(spark, root, load_warehouse(spark, data_dir), write_extract=False, publish=False)
    _, merged = upsert_extract(spark, root, read_table(spark, data_dir, "request_staging"), write_extract=False, publish=False)
    return merged.fact


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the five report views over the warehouse; returns each view's row count."""
    return views.view_row_counts(spark, views.publish_views(spark, _warehouse_files(data_dir)))


def _warehouse_files(data_dir: str) -> dict[str, str]:
    return {logical: f"{data_dir.rstrip('/')}/{name}.parquet" for logical, name in WH_NAMES.items()}


def published_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data of the four standard charts, read by view name in a session of its own."""
    views.publish_views(spark, _warehouse_files(data_dir))
    return views.chart_data(spark.newSession())


def extract_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that the staging extract would add to the warehouse, change in it, or lacks."""
    kept = kept_rows(classify_staging(read_table(spark, data_dir, "request_staging")))
    return extract_changes(kept, load_warehouse(spark, data_dir))


def request_lookup(spark: SparkSession, data_dir: str, borough_name: str = "Queens",
                   complaint_type: str = "Illegal Parking") -> DataFrame:
    """All requests of one complaint type in one borough, from a fact stored for such lookups."""
    wh, path = load_warehouse(spark, data_dir), scratch_path(spark, "lookup-layout")
    layout.write_lookup_layout(wh.fact, path)
    boroughs = wh.dim_borough.where(F.col("borough_name") == borough_name).select("borough_id").distinct()
    types = wh.dim_complaint_type.where(F.col("complaint_type") == complaint_type).select("complaint_type_id").distinct()
    return layout.lookup_requests(spark, path, [r[0] for r in boroughs.collect()], [r[0] for r in types.collect()])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

STAR_SCHEMA_REFRESH_SQL = BUILD_FACT_TABLE_SQL

FACT_LAYOUT_SQL = "SELECT * FROM wh_service_requests"

FLAT_EXTRACT_EXPORT_SQL = """
SELECT f.*, b.borough_name, c.complaint_type, c.category, d.full_date, d.date_id, d.year, d.month,
       d.day_of_week, d.is_weekend
FROM wh_service_requests f
LEFT JOIN wh_dim_borough b USING (borough_id)
LEFT JOIN wh_dim_complaint_type c USING (complaint_type_id)
LEFT JOIN wh_dim_date d ON CAST(f.created_date AS DATE) = d.full_date"""

PUBLISH_REPORT_VIEWS_SQL = """
WITH fb AS (SELECT * FROM wh_service_requests JOIN wh_dim_borough USING (borough_id)),
fc AS (SELECT * FROM wh_service_requests JOIN wh_dim_complaint_type USING (complaint_type_id)),
fbc AS (SELECT * FROM wh_service_requests JOIN wh_dim_borough USING (borough_id)
        JOIN wh_dim_complaint_type USING (complaint_type_id))
SELECT 'vw_borough_stats' AS view_name, count(DISTINCT borough_name) AS row_count FROM fb
UNION ALL SELECT 'vw_category_stats', count(DISTINCT category) FROM fc
UNION ALL SELECT 'vw_top_complaints', least(10, count(DISTINCT complaint_type)) FROM fc
UNION ALL SELECT 'vw_status_distribution', count(DISTINCT status) FROM wh_service_requests
UNION ALL SELECT 'vw_category_borough_matrix', count(DISTINCT category) * count(DISTINCT borough_name) FROM fbc"""

INCREMENTAL_REQUEST_UPSERT_SQL = CLASSIFIED_STAGING_SQL + """,
ct_new AS (SELECT complaint_type, min(src_order) AS fs FROM kept
           WHERE complaint_type NOT IN (SELECT complaint_type FROM wh_dim_complaint_type) GROUP BY complaint_type),
ctd AS (SELECT complaint_type, min(complaint_type_id) AS id FROM wh_dim_complaint_type GROUP BY complaint_type
        UNION ALL
        SELECT complaint_type, CAST((SELECT max(complaint_type_id) FROM wh_dim_complaint_type)
                                    + row_number() OVER (ORDER BY fs) AS INTEGER) FROM ct_new),
b_new AS (SELECT borough, min(src_order) AS fs FROM kept
          WHERE borough NOT IN (SELECT borough_name FROM wh_dim_borough) GROUP BY borough),
bd AS (SELECT borough_name AS borough, min(borough_id) AS id FROM wh_dim_borough GROUP BY borough_name
       UNION ALL
       SELECT borough, CAST((SELECT max(borough_id) FROM wh_dim_borough) + row_number() OVER (ORDER BY fs) AS INTEGER)
       FROM b_new),
u AS (SELECT k.src_order, k.unique_key, k.created_date, k.closed_date, CAST(ctd.id AS INTEGER) AS complaint_type_id,
             CAST(bd.id AS INTEGER) AS borough_id, k.descriptor, k.location_type, k.incident_zip,
             CAST(k.latitude AS DECIMAL(10,8)) AS latitude, CAST(k.longitude AS DECIMAL(11,8)) AS longitude, k.status
      FROM kept k LEFT JOIN ctd USING (complaint_type) LEFT JOIN bd USING (borough))
SELECT f.request_id, f.unique_key,
  CASE WHEN u.unique_key IS NULL THEN f.created_date ELSE u.created_date END AS created_date,
  CASE WHEN u.unique_key IS NULL THEN f.closed_date ELSE u.closed_date END AS closed_date,
  CASE WHEN u.unique_key IS NULL THEN f.complaint_type_id ELSE u.complaint_type_id END AS complaint_type_id,
  CASE WHEN u.unique_key IS NULL THEN f.borough_id ELSE u.borough_id END AS borough_id,
  CASE WHEN u.unique_key IS NULL THEN f.descriptor ELSE u.descriptor END AS descriptor,
  CASE WHEN u.unique_key IS NULL THEN f.location_type ELSE u.location_type END AS location_type,
  CASE WHEN u.unique_key IS NULL THEN f.incident_zip ELSE u.incident_zip END AS incident_zip,
  CASE WHEN u.unique_key IS NULL THEN f.latitude ELSE u.latitude END AS latitude,
  CASE WHEN u.unique_key IS NULL THEN f.longitude ELSE u.longitude END AS longitude,
  CASE WHEN u.unique_key IS NULL THEN f.status ELSE u.status END AS status
FROM wh_service_requests f LEFT JOIN u USING (unique_key)
UNION ALL
SELECT (SELECT max(request_id) FROM wh_service_requests) + row_number() OVER (ORDER BY src_order),
       unique_key, created_date, closed_date, complaint_type_id, borough_id, descriptor, location_type,
       incident_zip, latitude, longitude, status
FROM u WHERE unique_key NOT IN (SELECT unique_key FROM wh_service_requests)"""

PUBLISHED_CHART_DATA_SQL = f"""
WITH bars AS (
  SELECT 'boroughs' AS chart, borough_name AS label, total_requests AS total, CAST(NULL AS DOUBLE) AS pct FROM ({BOROUGH_STATS_SQL})
  UNION ALL SELECT 'categories', category, total_requests, pct FROM ({CATEGORY_SHARE_SQL})
  UNION ALL SELECT 'top_complaints', complaint_type, total_requests, NULL FROM ({TOP_COMPLAINTS_SQL})
  UNION ALL SELECT 'statuses', status, total, NULL FROM ({STATUS_DISTRIBUTION_SQL}))
SELECT chart, CAST(row_number() OVER (PARTITION BY chart ORDER BY total DESC, label) AS INTEGER) AS position, label, total, pct
FROM bars"""

REQUEST_LOOKUP_SQL = """
SELECT * FROM wh_service_requests
WHERE borough_id IN (SELECT borough_id FROM wh_dim_borough WHERE borough_name = 'Queens')
  AND complaint_type_id IN (SELECT complaint_type_id FROM wh_dim_complaint_type WHERE complaint_type = 'Illegal Parking')"""

_COMPARED_SQL = ",\n         ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in COMPARED)

EXTRACT_CHANGE_REPORT_SQL = CLASSIFIED_STAGING_SQL + f""",
new_rows AS (SELECT * REPLACE (CAST(latitude AS DECIMAL(10,8)) AS latitude, CAST(longitude AS DECIMAL(11,8)) AS longitude) FROM kept),
old_rows AS (SELECT f.*, c.complaint_type, b.borough_name AS borough FROM wh_service_requests f
      LEFT JOIN wh_dim_complaint_type c USING (complaint_type_id) LEFT JOIN wh_dim_borough b USING (borough_id)
      QUALIFY row_number() OVER (PARTITION BY f.unique_key ORDER BY f.request_id) = 1),
compared AS (SELECT coalesce(n.unique_key, o.unique_key) AS unique_key,
             CASE WHEN o.unique_key IS NULL THEN 'added' WHEN n.unique_key IS NULL THEN 'missing' ELSE 'changed' END AS change,
             concat_ws(',', {_COMPARED_SQL}) AS differing
      FROM new_rows n FULL JOIN old_rows o ON n.unique_key = o.unique_key)
SELECT unique_key, change, CASE WHEN change = 'changed' THEN differing END AS changed_columns
FROM compared WHERE change <> 'changed' OR differing <> ''"""
