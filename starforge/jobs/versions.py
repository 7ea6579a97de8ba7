"""Jobs that keep a warehouse over time: nightly updates, versions and their return, resumed runs, request history,
and lookups and profiles that serve them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import STAGING_COLUMNS
from starforge.jobs.feed import APPLY_STATUS_UPDATES_SQL
from starforge.jobs.publish import INCREMENTAL_REQUEST_UPSERT_SQL
from starforge.jobs.sqltext import sql_borough_code, sql_null_token
from starforge.jobs.staging import BUILD_FACT_TABLE_SQL, CLASSIFIED_STAGING_SQL
from starforge.jobs.warehouse import (AGING_AS_OF, BOROUGH_STATS_SQL, CATEGORY_BOROUGH_MATRIX_SQL, CATEGORY_STATS_SQL,
                                      MONTHLY_TREND_SQL, OPEN_REQUEST_AGING_SQL, STATUS_DISTRIBUTION_SQL,
                                      TOP_COMPLAINTS_BY_BOROUGH_SQL, TOP_COMPLAINTS_SQL, load_warehouse)
from starforge.operators.profile import profile_columns
from starforge.operators.reports import slice_by_time
from starforge.plans import history, layout, views
from starforge.plans.merge import update_with_reports, write_with_reports
from starforge.plans.refresh import refresh_star, withdraw_latest, write_version
from starforge.plans.resume import refresh_in_steps
from starforge.session import materialize, read_table, scratch_path


def nightly_warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reports after a night's extract and status feed were merged into the warehouse."""
    root = scratch_path(spark, "nightly-warehouse")
    write_with_reports(spark, root, load_warehouse(spark, data_dir), AGING_AS_OF, write_extract=False, publish=False)
    version = update_with_reports(spark, root, read_table(spark, data_dir, "request_staging"),
                                  read_table(spark, data_dir, "request_updates"), AGING_AS_OF,
                                  write_extract=False, publish=False)
    return spark.read.parquet(f"{version}/reports")


def warehouse_version_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the report views return while the warehouse is published, replaced by a new star, and restored."""
    root = scratch_path(spark, "versions")

    def stage(name: str) -> DataFrame:
        return materialize(views.view_totals(spark).select(F.lit(name).alias("stage"), "*"))

    write_version(spark, root, load_warehouse(spark, data_dir), write_extract=False)
    old = stage("old")
    refresh_star(spark, read_table(spark, data_dir, "request_staging"), root, write_extract=False)
    new = stage("new")
    withdraw_latest(spark, root, "bad load")
    return old.unionByName(new).unionByName(stage("restored"))


def resumed_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The steps of a full refresh that stops after its dimensions and is finished by a second run."""
    root, staging = scratch_path(spark, "resumed"), read_table(spark, data_dir, "request_staging")
    for done in refresh_in_steps(spark, staging, root, publish=False):
        if done.step == "dim_date":
            break
    steps = list(refresh_in_steps(spark, staging, root))
    return spark.createDataFrame([(s.step, s.row_count, s.run) for s in steps], "step string, row_count bigint, run int")


def request_version_history(spark: SparkSession, data_dir: str, extracts: int = 3) -> DataFrame:
    """Every version of each request, from staging rows that arrive in successive extracts."""
    staging, path = read_table(spark, data_dir, "request_staging"), scratch_path(spark, "request-history")
    shares = F.array(*(F.lit(i / extracts) for i in range(1, extracts)))
    ends = staging.agg(F.percentile_approx("src_order", shares)).first()[0] or []
    order = F.col("src_order")
    for start, end in zip([None, *ends], [*ends, None]):
        after = F.lit(True) if start is None else order > start
        history.add_extract(spark, path, staging.where(after if end is None else after & (order <= end)))
    return history.read_history(spark, path)


def indexed_fact_lookups(spark: SparkSession, data_dir: str, start: dt.datetime = dt.datetime(2023, 3, 1),
                         end: dt.datetime = dt.datetime(2023, 4, 1), borough_name: str = "Staten Island",
                         complaint_type: str = "Rodent") -> DataFrame:
    """Requests of a month, of a borough and of a complaint type, each looked up in one stored copy of the fact."""
    wh, path = load_warehouse(spark, data_dir), scratch_path(spark, "indexed-fact")
    layout.write_indexed_fact(wh.fact, path)
    fact = spark.read.parquet(path)
    boroughs = [r[0] for r in wh.dim_borough.where(F.col("borough_name") == borough_name).select("borough_id").collect()]
    types = [r[0] for r in wh.dim_complaint_type.where(F.col("complaint_type") == complaint_type)
             .select("complaint_type_id").collect()]
    found = {"date": slice_by_time(fact, start, end), "borough": fact.where(F.col("borough_id").isin(boroughs)),
             "complaint_type": fact.where(F.col("complaint_type_id").isin(types))}
    return reduce(DataFrame.unionByName, (rows.select(F.lit(name).alias("lookup"), "*") for name, rows in found.items()))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct, longest and most frequent values of every raw staging column."""
    return profile_columns(read_table(spark, data_dir, "request_staging"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

def _stored(sql: str) -> str:
    """``sql`` reading the stored tables where a WITH clause gives their names to newer ones."""
    return sql.replace("wh_", "main.wh_")


_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, {', '.join(f'CAST({k} AS VARCHAR)' for k in keys)}{', NULL' * (3 - len(keys))}, {n}, {age} FROM ({sql})"
    for report, keys, n, age, sql in (
        ("borough_stats", ["borough_name"], "total_requests", "NULL", BOROUGH_STATS_SQL),
        ("category_stats", ["category"], "total_requests", "NULL", CATEGORY_STATS_SQL),
        ("top_complaints", ["complaint_type"], "total_requests", "NULL", TOP_COMPLAINTS_SQL),
        ("status_distribution", ["status"], "total", "NULL", STATUS_DISTRIBUTION_SQL),
        ("category_borough_matrix", ["category", "borough_name"], "total_requests", "NULL", CATEGORY_BOROUGH_MATRIX_SQL),
        ("top_complaints_by_borough", ["borough_name", "complaint_type"], "total", "NULL", TOP_COMPLAINTS_BY_BOROUGH_SQL),
        ("open_request_aging", ["borough_name"], "open_count", "avg_days_open", OPEN_REQUEST_AGING_SQL),
        ("monthly_trend", ["year", "month", "category"], "request_count", "NULL", MONTHLY_TREND_SQL)))

NIGHTLY_WAREHOUSE_UPDATE_SQL = CLASSIFIED_STAGING_SQL + f""",
upserted AS ({_stored(INCREMENTAL_REQUEST_UPSERT_SQL)}),
wh_service_requests AS ({APPLY_STATUS_UPDATES_SQL.replace('wh_service_requests', 'upserted')}),
wh_dim_complaint_type AS (
  SELECT * FROM main.wh_dim_complaint_type UNION ALL
  SELECT (SELECT max(complaint_type_id) FROM main.wh_dim_complaint_type) + row_number() OVER (ORDER BY min(src_order)),
         complaint_type, category
  FROM kept WHERE complaint_type NOT IN (SELECT complaint_type FROM main.wh_dim_complaint_type) GROUP BY ALL),
wh_dim_borough AS (
  SELECT borough_id, borough_name, borough_code FROM main.wh_dim_borough UNION ALL
  SELECT (SELECT max(borough_id) FROM main.wh_dim_borough) + row_number() OVER (ORDER BY min(src_order)),
         borough, {sql_borough_code('borough')}
  FROM kept WHERE borough NOT IN (SELECT borough_name FROM main.wh_dim_borough) GROUP BY borough),
wh_dim_date AS (
  SELECT full_date, year, month FROM main.wh_dim_date UNION
  SELECT CAST(created_date AS DATE), year(created_date), month(created_date) FROM wh_service_requests
  WHERE created_date IS NOT NULL),
reports(report, group_1, group_2, group_3, requests, avg_days_open) AS ({_REPORTS_SQL})
SELECT report, group_1, group_2, group_3, CAST(requests AS BIGINT) AS requests, CAST(avg_days_open AS DOUBLE) AS avg_days_open
FROM reports"""

_VIEW_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, count(*) AS row_count, CAST(coalesce(sum({n}), 0) AS BIGINT) AS requests FROM ({sql})"
    for view, n, sql in (
        ("vw_borough_stats", "total_requests", BOROUGH_STATS_SQL), ("vw_category_stats", "total_requests", CATEGORY_STATS_SQL),
        ("vw_top_complaints", "total_requests", TOP_COMPLAINTS_SQL), ("vw_status_distribution", "total", STATUS_DISTRIBUTION_SQL),
        ("vw_category_borough_matrix", "total_requests", CATEGORY_BOROUGH_MATRIX_SQL)))

WAREHOUSE_VERSION_ROLLBACK_SQL = f"""
WITH old AS ({_VIEW_TOTALS_SQL}),
new AS ({CLASSIFIED_STAGING_SQL},
  wh_service_requests AS ({BUILD_FACT_TABLE_SQL}),
  wh_dim_complaint_type AS (SELECT complaint_type, category, row_number() OVER (ORDER BY min(src_order)) AS complaint_type_id
                            FROM kept GROUP BY ALL),
  wh_dim_borough AS (SELECT borough AS borough_name, row_number() OVER (ORDER BY min(src_order)) AS borough_id
                     FROM kept GROUP BY ALL)
  {_VIEW_TOTALS_SQL})
SELECT 'old' AS stage, * FROM old UNION ALL SELECT 'new', * FROM new UNION ALL SELECT 'restored', * FROM old"""

RESUMED_STAR_REFRESH_SQL = CLASSIFIED_STAGING_SQL + """
SELECT step, CAST(row_count AS BIGINT) AS row_count, CAST(run AS INTEGER) AS run FROM (
  SELECT 'clean' AS step, count(*) AS row_count, 1 AS run FROM kept
  UNION ALL SELECT 'dim_complaint_type', count(DISTINCT complaint_type), 1 FROM kept
  UNION ALL SELECT 'dim_borough', count(DISTINCT borough), 1 FROM kept
  UNION ALL SELECT 'dim_date', count(DISTINCT CAST(created_date AS DATE)), 1 FROM kept
  UNION ALL SELECT 'service_requests', count(*), 2 FROM kept
  UNION ALL SELECT 'flat_extract', count(*), 2 FROM kept)"""

_STATE_SQL = ", ".join(history.STATE)

REQUEST_VERSION_HISTORY_SQL = CLASSIFIED_STAGING_SQL.replace("src_order <> first_order", "false") + f""",
states AS (SELECT src_order, unique_key, row({_STATE_SQL}) AS state, {_STATE_SQL} FROM kept),
changes AS (SELECT * FROM states WINDOW w AS (PARTITION BY unique_key ORDER BY src_order)
            QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT unique_key, CAST(row_number() OVER w AS INTEGER) AS version, src_order AS valid_from, lead(src_order) OVER w AS valid_to,
       {_STATE_SQL}
FROM changes WINDOW w AS (PARTITION BY unique_key ORDER BY src_order)"""

INDEXED_FACT_LOOKUPS_SQL = """
SELECT 'date' AS lookup, * FROM wh_service_requests
WHERE created_date >= TIMESTAMP '2023-03-01 00:00:00' AND created_date < TIMESTAMP '2023-04-01 00:00:00'
UNION ALL SELECT 'borough', * FROM wh_service_requests
WHERE borough_id IN (SELECT borough_id FROM wh_dim_borough WHERE borough_name = 'Staten Island')
UNION ALL SELECT 'complaint_type', * FROM wh_service_requests
WHERE complaint_type_id IN (SELECT complaint_type_id FROM wh_dim_complaint_type WHERE complaint_type = 'Rodent')"""

_PROFILED = [c for c in STAGING_COLUMNS if c != "src_order"]

STAGING_COLUMN_PROFILE_SQL = f"""
WITH counts AS ({' UNION ALL '.join(
    f"SELECT '{c}' AS column_name, CASE WHEN {sql_null_token(c)} IS NOT NULL THEN {c} END AS value, count(*) AS n "
    f"FROM request_staging GROUP BY ALL" for c in _PROFILED)}),
names AS (SELECT unnest({_PROFILED}) AS column_name),
top AS (SELECT column_name, value, n FROM counts WHERE value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) = 1)
SELECT column_name, CAST(coalesce(sum(c.n) FILTER (WHERE c.value IS NULL), 0) AS BIGINT) AS missing,
       count(c.value) AS distinct_values, CAST(max(length(c.value)) AS INTEGER) AS max_length,
       any_value(top.value) AS top_value, coalesce(any_value(top.n), 0) AS top_rows
FROM names LEFT JOIN counts c USING (column_name) LEFT JOIN top USING (column_name) GROUP BY column_name"""
