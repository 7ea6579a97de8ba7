"""Jobs over an existing warehouse (the ``wh_`` tables): reports and integrity checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import quality
from starforge.operators import reports as rep
from starforge.session import read_table

# Report parameters.
AGING_AS_OF = dt.datetime(2025, 1, 1)
SLICE_START = dt.datetime(2023, 1, 1)
SLICE_END = dt.datetime(2024, 1, 1)
BACKLOG_FIRST_DAY = dt.date(2019, 1, 1)
BACKLOG_LAST_DAY = dt.date(2024, 12, 31)

# Logical star table -> stored table name of the existing warehouse.
WH_NAMES = {
    "dim_complaint_type": "wh_dim_complaint_type",
    "dim_borough": "wh_dim_borough",
    "dim_date": "wh_dim_date",
    "service_requests": "wh_service_requests",
}


def load_warehouse(spark: SparkSession, data_dir: str) -> rep.Warehouse:
    t = {k: read_table(spark, data_dir, v) for k, v in WH_NAMES.items()}
    return rep.Warehouse(t["service_requests"], t["dim_complaint_type"], t["dim_borough"], t["dim_date"])


def borough_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per borough (the borough statistics view)."""
    return rep.borough_stats(load_warehouse(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per complaint category (the category statistics view)."""
    return rep.category_stats(load_warehouse(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status (the status distribution view)."""
    return rep.status_distribution(load_warehouse(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's percentage of all categorized requests."""
    return rep.category_share(load_warehouse(spark, data_dir))


def top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent complaint types (the top complaints view)."""
    return rep.top_complaints(load_warehouse(spark, data_dir))


def top_complaints_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest (borough, complaint type) pairs."""
    return rep.top_complaints_by_borough(load_warehouse(spark, data_dir))


def category_borough_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by category and borough, zeros included (long form)."""
    return rep.category_borough_matrix(load_warehouse(spark, data_dir))


def open_request_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean age in days of in-progress requests per borough, as of 2025-01-01."""
    return rep.open_request_aging(load_warehouse(spark, data_dir), AGING_AS_OF)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per month and category through the date dimension."""
    return rep.monthly_trend(load_warehouse(spark, data_dir))


def weekend_weekday_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend and weekday filings per category."""
    return rep.weekend_weekday_mix(load_warehouse(spark, data_dir))


def date_sliced_borough_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough statistics for requests created in 2023."""
    return rep.date_sliced_borough_stats(load_warehouse(spark, data_dir), SLICE_START, SLICE_END)


def borough_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per borough and month with borough subtotals and a grand total."""
    return rep.borough_month_rollup(load_warehouse(spark, data_dir))


def resolution_time_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and median hours to close per category."""
    return rep.resolution_time_by_category(load_warehouse(spark, data_dir))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests still open at the end of each day of 2019-2024, per borough."""
    return rep.daily_open_backlog(load_warehouse(spark, data_dir), BACKLOG_FIRST_DAY, BACKLOG_LAST_DAY)


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each of the four warehouse tables."""
    tables = load_warehouse(spark, data_dir).tables()
    return rep.table_row_counts({WH_NAMES[k]: v for k, v in tables.items()})


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of every required warehouse column."""
    return quality.check_not_null(load_warehouse(spark, data_dir).tables(), WH_NAMES)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values in warehouse keys that must be unique."""
    return quality.check_unique(load_warehouse(spark, data_dir).tables(), WH_NAMES)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose dimension ids point at no dimension row."""
    return quality.check_foreign_keys(load_warehouse(spark, data_dir).tables(), WH_NAMES)


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """String length limits and coordinate ranges."""
    return quality.check_bounds(load_warehouse(spark, data_dir).tables(), WH_NAMES)


def warehouse_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All integrity checks in one report with a pass flag per rule."""
    return quality.quality_audit(load_warehouse(spark, data_dir).tables(), WH_NAMES)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered under their names.

def _half_up(num: str, den: str, k: int, places: int) -> str:
    """SQL for ``k * num / den`` rounded half up to ``places`` decimals (exact, num >= 0)."""
    m = 2 * k * 10 ** places
    return (f"CAST((CAST({num} AS HUGEINT) * {m} + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)) "
            f"AS DOUBLE) / {10 ** places}")


_FB = "wh_service_requests f JOIN wh_dim_borough b USING (borough_id)"
_FC = "wh_service_requests f JOIN wh_dim_complaint_type c USING (complaint_type_id)"
_FD = "wh_service_requests f JOIN wh_dim_date d ON CAST(f.created_date AS DATE) = d.full_date"

BOROUGH_STATS_SQL = f"SELECT borough_name, count(*) AS total_requests FROM {_FB} GROUP BY borough_name"

CATEGORY_STATS_SQL = f"SELECT category, count(*) AS total_requests FROM {_FC} GROUP BY category"

STATUS_DISTRIBUTION_SQL = "SELECT status, count(*) AS total FROM wh_service_requests GROUP BY status"

CATEGORY_SHARE_SQL = f"""
WITH s AS ({CATEGORY_STATS_SQL}), t AS (SELECT sum(total_requests) AS total FROM s)
SELECT category, total_requests, {_half_up('total_requests', 'total', 100, 1)} AS pct FROM s, t"""

TOP_COMPLAINTS_SQL = f"""
SELECT complaint_type, count(*) AS total_requests FROM {_FC}
GROUP BY complaint_type ORDER BY total_requests DESC, complaint_type LIMIT 10"""

TOP_COMPLAINTS_BY_BOROUGH_SQL = f"""
SELECT borough_name, complaint_type, count(*) AS total FROM {_FB} JOIN wh_dim_complaint_type c USING (complaint_type_id)
GROUP BY borough_name, complaint_type ORDER BY total DESC, borough_name, complaint_type LIMIT 10"""

CATEGORY_BOROUGH_MATRIX_SQL = f"""
WITH cells AS (
  SELECT category, borough_name, count(*) AS n FROM {_FB} JOIN wh_dim_complaint_type c USING (complaint_type_id)
  GROUP BY category, borough_name)
SELECT cc.category, bb.borough_name, CAST(coalesce(cells.n, 0) AS BIGINT) AS total_requests
FROM (SELECT DISTINCT category FROM cells) cc CROSS JOIN (SELECT DISTINCT borough_name FROM cells) bb
LEFT JOIN cells ON cells.category = cc.category AND cells.borough_name = bb.borough_name"""

OPEN_REQUEST_AGING_SQL = f"""
WITH r AS (
  SELECT borough_name, count(*) AS open_count, count(created_date) AS dated,
         sum(epoch_us(TIMESTAMP '2025-01-01 00:00:00') - epoch_us(created_date)) AS us
  FROM {_FB} WHERE status = 'In Progress' GROUP BY borough_name)
SELECT borough_name, open_count,
       CASE WHEN dated > 0 THEN {_half_up('us', 'dated * 86400000000', 1, 1)} END AS avg_days_open
FROM r ORDER BY open_count DESC, borough_name"""

MONTHLY_TREND_SQL = f"""
SELECT d.year, d.month, c.category, count(*) AS request_count
FROM {_FD} JOIN wh_dim_complaint_type c USING (complaint_type_id)
GROUP BY d.year, d.month, c.category ORDER BY d.year, d.month, c.category"""

WEEKEND_WEEKDAY_MIX_SQL = f"""
WITH m AS (
  SELECT c.category, count(*) FILTER (WHERE d.is_weekend) AS weekend_requests,
         count(*) FILTER (WHERE NOT d.is_weekend) AS weekday_requests
  FROM {_FD} JOIN wh_dim_complaint_type c USING (complaint_type_id) GROUP BY c.category)
SELECT category, weekend_requests, weekday_requests,
       {_half_up('weekend_requests', 'weekend_requests + weekday_requests', 100, 1)} AS weekend_pct FROM m"""

DATE_SLICED_BOROUGH_STATS_SQL = f"""
SELECT borough_name, count(*) AS total_requests FROM {_FB}
WHERE created_date >= TIMESTAMP '2023-01-01 00:00:00' AND created_date < TIMESTAMP '2024-01-01 00:00:00'
GROUP BY borough_name"""

BOROUGH_MONTH_ROLLUP_SQL = f"""
SELECT CASE grouping(borough_name, y, m) WHEN 0 THEN 'month' WHEN 3 THEN 'borough' ELSE 'total' END AS level,
       borough_name, y AS year, m AS month, count(*) AS requests
FROM (SELECT borough_name, CAST(year(created_date) AS INTEGER) AS y, CAST(month(created_date) AS INTEGER) AS m
      FROM {_FB} WHERE created_date IS NOT NULL)
GROUP BY GROUPING SETS ((borough_name, y, m), (borough_name), ())"""

RESOLUTION_TIME_BY_CATEGORY_SQL = f"""
WITH h AS (
  SELECT category, (epoch_us(closed_date) - epoch_us(created_date)) / 3600000000.0 AS hours FROM {_FC}
  WHERE created_date IS NOT NULL AND closed_date IS NOT NULL AND closed_date >= created_date)
SELECT category, count(*) AS closed_requests, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours FROM h GROUP BY category"""

DAILY_OPEN_BACKLOG_SQL = f"""
WITH days AS (SELECT CAST(t.d AS DATE) AS day FROM range(DATE '2019-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
f AS (SELECT borough_name, created_date, closed_date FROM {_FB} WHERE created_date IS NOT NULL)
SELECT days.day, f.borough_name, count(*) AS open_at_end
FROM days JOIN f ON f.created_date < CAST(days.day + 1 AS TIMESTAMP)
  AND (f.closed_date IS NULL OR f.closed_date >= CAST(days.day + 1 AS TIMESTAMP))
GROUP BY days.day, f.borough_name"""

WAREHOUSE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in WH_NAMES.values()
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{WH_NAMES[t]}' AS table_name, 'not_null:{c}' AS rule, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {WH_NAMES[t]}"
    for t, cols in quality.config.NOT_NULL_RULES.items() for c in cols
)

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{WH_NAMES[t]}' AS table_name, 'unique:{c}' AS rule, count(*) AS violations FROM "
    f"(SELECT {c} FROM {WH_NAMES[t]} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
    for t, cols in quality.config.UNIQUE_RULES.items() for c in cols
)

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT 'wh_service_requests' AS table_name, 'fk:{c}' AS rule, count(*) AS violations "
    f"FROM wh_service_requests f WHERE f.{c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {WH_NAMES[dt_]} d WHERE d.{k} = f.{c})"
    for c, (dt_, k) in quality.config.FOREIGN_KEY_RULES.items()
)

CHECK_BOUNDS_SQL = " UNION ALL ".join(
    [f"SELECT '{WH_NAMES[t]}' AS table_name, 'max_length:{c}:{n}' AS rule, "
     f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {WH_NAMES[t]}"
     for t, cols in quality.config.LENGTH_RULES.items() for c, n in cols.items()]
    + [f"SELECT '{WH_NAMES[t]}' AS table_name, 'range:{c}' AS rule, "
       f"count(*) FILTER (WHERE NOT ({c} BETWEEN {lo} AND {hi})) AS violations FROM {WH_NAMES[t]}"
       for t, cols in quality.config.RANGE_RULES.items() for c, (lo, hi) in cols.items()]
)

WAREHOUSE_QUALITY_AUDIT_SQL = (
    "SELECT table_name, rule, violations, violations = 0 AS passed FROM ("
    + " UNION ALL ".join([CHECK_NOT_NULL_SQL, CHECK_UNIQUE_KEYS_SQL, CHECK_FOREIGN_KEYS_SQL, CHECK_BOUNDS_SQL])
    + ")"
)
