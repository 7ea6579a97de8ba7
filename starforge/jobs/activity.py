"""Jobs over cleaned staging rows: workload, channels, ZIP codes, addresses, sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.operators import activity
from starforge.operators import clean as clean_ops
from starforge.operators.clean import CLEAN_COLUMNS, PASSTHROUGH_COLUMNS
from starforge.session import read_table
from starforge.jobs.staging import CLASSIFIED_STAGING_SQL
from starforge.jobs.sqltext import sql_null_token, sql_strip


def kept_with_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept cleaned staging rows with the raw agency, address and channel columns."""
    classified = clean_ops.classify_staging(read_table(spark, data_dir, "request_staging"))
    return clean_ops.kept_rows(classified, CLEAN_COLUMNS + PASSTHROUGH_COLUMNS)


def agency_monthly_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly intake, closures and mean closing time per agency."""
    return activity.agency_monthly_workload(kept_with_passthrough(spark, data_dir))


def channel_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """How requests are filed (phone, online, mobile, ...) in each borough."""
    return activity.channel_mix_by_borough(kept_with_passthrough(spark, data_dir))


def zip_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dominant complaint category of each ZIP code."""
    return activity.zip_top_category(kept_with_passthrough(spark, data_dir))


def hot_address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty addresses with the most requests and their leading complaint type."""
    return activity.hot_addresses(kept_with_passthrough(spark, data_dir))


def repeat_complaint_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated complaints of one type at one address grouped into sessions (24-hour gaps)."""
    return activity.repeat_sessions(kept_with_passthrough(spark, data_dir))


def agency_closure_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each agency's closed requests that took longer than their type's target time."""
    return activity.closure_targets_missed(kept_with_passthrough(spark, data_dir), read_table(spark, data_dir, "closure_targets"))


def complaint_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with unusually many complaints of one category in one borough."""
    return activity.surge_days(kept_with_passthrough(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).



def _sql_upper_unknown(x: str) -> str:
    return f"coalesce(upper({sql_strip(sql_null_token(x))}), 'UNKNOWN')"


ADDRESS_SQL = (f"upper(regexp_replace({sql_strip(sql_null_token('incident_address'))}, "
         r"'[\s\p{Z}\x0B\x{85}]+', ' ', 'g'))")

AGENCY_MONTHLY_WORKLOAD_SQL = CLASSIFIED_STAGING_SQL + f"""
SELECT {_sql_upper_unknown('agency')} AS agency, CAST(year(created_date) AS INTEGER) AS year,
       CAST(month(created_date) AS INTEGER) AS month, count(*) AS created,
       count(*) FILTER (WHERE status = 'Closed') AS closed,
       avg((epoch_us(closed_date) - epoch_us(created_date)) / 3600000000.0)
         FILTER (WHERE closed_date >= created_date) AS avg_hours_to_close
FROM kept GROUP BY 1, 2, 3"""

CHANNEL_MIX_BY_BOROUGH_SQL = CLASSIFIED_STAGING_SQL + f""",
cm AS (SELECT borough, {_sql_upper_unknown('open_data_channel_type')} AS channel, count(*) AS requests
      FROM kept GROUP BY 1, 2)
SELECT borough, channel, requests,
       CAST((CAST(requests AS HUGEINT) * 20000 + sum(requests) OVER (PARTITION BY borough))
            // (2 * sum(requests) OVER (PARTITION BY borough)) AS DOUBLE) / 100 AS pct
FROM cm"""

ZIP_TOP_CATEGORY_SQL = CLASSIFIED_STAGING_SQL + """,
zc AS (SELECT incident_zip, category, count(*) AS n FROM kept WHERE incident_zip <> 'Unknown' GROUP BY 1, 2)
SELECT incident_zip, CAST(sum(n) OVER (PARTITION BY incident_zip) AS BIGINT) AS zip_requests,
       category AS top_category, n AS top_requests
FROM zc QUALIFY row_number() OVER (PARTITION BY incident_zip ORDER BY n DESC, category) = 1"""

HOT_ADDRESS_REPORT_SQL = CLASSIFIED_STAGING_SQL + f""",
aa AS (SELECT {ADDRESS_SQL} AS address, complaint_type FROM kept),
ac AS (SELECT address, complaint_type, count(*) AS n FROM aa WHERE address IS NOT NULL GROUP BY 1, 2),
r AS (SELECT address, CAST(sum(n) OVER (PARTITION BY address) AS BIGINT) AS requests,
             count(*) OVER (PARTITION BY address) AS distinct_types, complaint_type AS top_type
      FROM ac QUALIFY row_number() OVER (PARTITION BY address ORDER BY n DESC, complaint_type) = 1)
SELECT address, requests, distinct_types, top_type FROM r ORDER BY requests DESC, address LIMIT 20"""

REPEAT_COMPLAINT_SESSIONS_SQL = CLASSIFIED_STAGING_SQL + f""",
aa AS (SELECT {ADDRESS_SQL} AS address, complaint_type, created_date, src_order FROM kept),
g AS (SELECT *, lag(created_date) OVER (PARTITION BY address, complaint_type ORDER BY created_date, src_order) AS prev
      FROM aa WHERE address IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(created_date) - epoch_us(prev) > 86400000000
                         THEN 1 ELSE 0 END)
                  OVER (PARTITION BY address, complaint_type ORDER BY created_date, src_order) AS sid FROM g)
SELECT address, complaint_type, min(created_date) AS session_start, max(created_date) AS session_end,
       count(*) AS requests FROM s GROUP BY address, complaint_type, sid"""

AGENCY_CLOSURE_TARGETS_SQL = CLASSIFIED_STAGING_SQL + f""",
ct AS (SELECT {_sql_upper_unknown('agency')} AS agency,
              epoch_us(closed_date) - epoch_us(created_date) > target_hours * 3600000000 AS late
       FROM kept JOIN closure_targets USING (complaint_type) WHERE closed_date >= created_date)
SELECT agency, count(*) AS closed_requests, count(*) FILTER (WHERE late) AS late_requests,
       CAST((count(*) FILTER (WHERE late) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS late_pct
FROM ct GROUP BY agency"""

COMPLAINT_SURGE_DAYS_SQL = CLASSIFIED_STAGING_SQL + """,
per_day AS (SELECT CAST(created_date AS DATE) AS day, borough, category, count(*) AS requests FROM kept GROUP BY ALL),
before AS (SELECT a.day, a.borough, a.category, a.requests, coalesce(sum(b.requests), 0) AS s,
             coalesce(sum(b.requests * b.requests), 0) AS q
      FROM per_day a LEFT JOIN per_day b ON a.borough = b.borough AND a.category = b.category AND b.day BETWEEN a.day - 28 AND a.day - 1
      GROUP BY ALL)
SELECT day, borough, category, requests, s / 28.0 AS usual FROM before
WHERE requests >= 3 AND 28 * requests > s AND (28 * requests - s) ** 2 > 9 * (28 * q - s * s)
  AND day >= (SELECT min(day) FROM per_day) + 28"""
