"""Jobs over the raw staging extract: cleaning rules, the star build and its counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.config import STAGING_COLUMNS
from starforge.functions import (
    borough_code,
    canonical_borough,
    category_of,
    null_if_token,
    parse_decimal_degrees,
    parse_timestamp,
    title_case,
    zip5,
)
from starforge.operators import clean as clean_ops
from starforge.operators import star as star_ops
from starforge.operators.keys import dense_ids
from starforge.jobs import sqltext as sq
from starforge.session import read_table, scratch_path


def staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_staging")


def null_token_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging column with empty, blank, 'NULL' and 'N/A' text turned into NULL."""
    return clean_ops.normalize_null_tokens(staging(spark, data_dir)).select(*STAGING_COLUMNS)


def parse_request_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation and closing times parsed from mixed text formats; bad text is NULL."""
    s = staging(spark, data_dir)
    return s.select(
        "src_order",
        parse_timestamp("created_date").alias("created_date"),
        parse_timestamp("closed_date").alias("closed_date"),
    )


def title_case_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint type, descriptor and status stripped and title-cased."""
    s = staging(spark, data_dir)
    return s.select(
        "src_order",
        title_case("complaint_type").alias("complaint_type"),
        title_case("descriptor").alias("descriptor"),
        title_case("status").alias("status"),
    )


def canonicalize_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw borough spellings recoded to canonical names and two-letter codes."""
    s = staging(spark, data_dir).select("src_order", canonical_borough("borough").alias("borough"))
    return s.withColumn("borough_code", borough_code("borough"))


def categorize_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned complaint type with its keyword category and staging row count."""
    s = staging(spark, data_dir)
    types = s.select(title_case(null_if_token("complaint_type")).alias("complaint_type"))
    counts = types.where(F.col("complaint_type").isNotNull()).groupBy("complaint_type").count()
    return counts.select(
        "complaint_type",
        category_of("complaint_type").alias("category"),
        F.col("count").alias("requests"),
    )


def coerce_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latitude and longitude text parsed to doubles; malformed text is NULL."""
    s = staging(spark, data_dir)
    return s.select(
        "src_order",
        parse_decimal_degrees("latitude").alias("latitude"),
        parse_decimal_degrees("longitude").alias("longitude"),
    )


def extract_zip5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-digit ZIP code from messy postal text, else 'Unknown'."""
    s = staging(spark, data_dir)
    return s.select("src_order", zip5(null_if_token("incident_zip")).alias("incident_zip"))


def dedup_by_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest delivered staging row of each business key, unchanged."""
    s = staging(spark, data_dir)
    return clean_ops.dedup_by_key(s, "unique_key", "src_order").select(*STAGING_COLUMNS)


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows numbered 1..N in delivery order, without gaps."""
    s = staging(spark, data_dir).select("src_order")
    return dense_ids(s, "src_order", "row_id")


def clean_service_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, typed, deduplicated request rows (rows breaking a rule left out)."""
    classified = clean_ops.classify_staging(staging(spark, data_dir))
    return clean_ops.kept_rows(classified)


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staging row the cleaning sets aside, with the first rule it broke, as written to a
    rejects table of its own."""
    table = scratch_path(spark, "rejects")
    clean_ops.rejected_rows(clean_ops.classify_staging(staging(spark, data_dir))).write.parquet(table)
    return spark.read.parquet(table)


def build_dim_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint-type dimension with first-seen ids."""
    kept = clean_ops.kept_rows(clean_ops.classify_staging(staging(spark, data_dir)))
    return star_ops.build_dim_complaint_type(kept)


def build_dim_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough dimension with codes and first-seen ids."""
    kept = clean_ops.kept_rows(clean_ops.classify_staging(staging(spark, data_dir)))
    return star_ops.build_dim_borough(kept)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over observed creation dates."""
    kept = clean_ops.kept_rows(clean_ops.classify_staging(staging(spark, data_dir)))
    return star_ops.build_dim_date(kept)


def build_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request fact with dense request ids and dimension ids."""
    return star_ops.build_star(staging(spark, data_dir)).fact


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of the staging-to-star run, from one pass over the rows."""
    classified = clean_ops.classify_staging(staging(spark, data_dir))
    kept = F.col("reason").isNull()
    counts = classified.agg(
        F.count(F.lit(1)).alias("extracted"),
        F.count_if(F.coalesce(F.col("reason") != "missing_required", F.lit(True))).alias("after_required"),
        F.count_if(~F.coalesce(F.col("reason").isin("missing_required", "duplicate_key"), F.lit(False)))
        .alias("after_dedup"),
        F.count_if(~kept).alias("rejected"),
        F.count_if(kept).alias("fact"),
        F.count_distinct(F.when(kept, F.struct("complaint_type", "category"))).alias("dim_complaint_type"),
        F.count_distinct(F.when(kept, F.col("borough"))).alias("dim_borough"),
        F.count_distinct(F.when(kept, F.to_date("created_date"))).alias("dim_date"),
    )
    stages = ["extracted", "after_required", "after_dedup", "rejected", "fact",
              "dim_complaint_type", "dim_borough", "dim_date"]
    pairs = ", ".join(f"'{s}', {s}" for s in stages)
    return counts.selectExpr(f"stack({len(stages)}, {pairs}) AS (stage, row_count)")


def top_borough_complaints(kept: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (borough_name, complaint_type) pairs by request count, ties by name.

    Every kept row becomes exactly one fact row whose dimension rows carry the
    row's own cleaned borough and type, so counting kept rows by those names
    equals joining the fact to both dimensions and counting; the id assignment
    and both joins are skipped.
    """
    counts = kept.groupBy(F.col("borough").alias("borough_name"), "complaint_type").agg(
        F.count(F.lit(1)).alias("total")
    )
    return counts.orderBy(F.desc("total"), "borough_name", "complaint_type").limit(k)


def staging_top_borough_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (borough, complaint type) pairs with the most requests, from raw staging."""
    kept = clean_ops.kept_rows(clean_ops.classify_staging(staging(spark, data_dir)))
    return top_borough_complaints(kept)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each job above returns, over the
# tables registered as views under their own names.  Tests compare each job with
# its statement.

_TEXT_COLUMNS = [c for c in STAGING_COLUMNS if c != "src_order"]

NULL_TOKEN_NORMALIZATION_SQL = (
    "SELECT src_order, "
    + ", ".join(f"{sq.sql_null_token(c)} AS {c}" for c in _TEXT_COLUMNS)
    + " FROM request_staging"
)

PARSE_REQUEST_TIMESTAMPS_SQL = (
    f"SELECT src_order, {sq.sql_ts('created_date')} AS created_date, "
    f"{sq.sql_ts('closed_date')} AS closed_date FROM request_staging"
)

TITLE_CASE_TEXT_SQL = (
    f"SELECT src_order, {sq.sql_title('complaint_type')} AS complaint_type, "
    f"{sq.sql_title('descriptor')} AS descriptor, {sq.sql_title('status')} AS status FROM request_staging"
)

CANONICALIZE_BOROUGH_SQL = (
    f"SELECT src_order, borough, {sq.sql_borough_code('borough')} AS borough_code FROM "
    f"(SELECT src_order, {sq.sql_borough('borough')} AS borough FROM request_staging)"
)

CATEGORIZE_COMPLAINT_TYPES_SQL = (
    f"SELECT complaint_type, {sq.sql_category('complaint_type')} AS category, count(*) AS requests FROM "
    f"(SELECT {sq.sql_title(sq.sql_null_token('complaint_type'))} AS complaint_type FROM request_staging) "
    "WHERE complaint_type IS NOT NULL GROUP BY complaint_type"
)

COERCE_COORDINATES_SQL = (
    f"SELECT src_order, {sq.sql_number('latitude')} AS latitude, {sq.sql_number('longitude')} AS longitude "
    "FROM request_staging"
)

EXTRACT_ZIP5_SQL = (
    f"SELECT src_order, {sq.sql_zip(sq.sql_null_token('incident_zip'))} AS incident_zip FROM request_staging"
)

DEDUP_BY_UNIQUE_KEY_SQL = (
    "SELECT " + ", ".join(STAGING_COLUMNS) + " FROM request_staging WHERE unique_key IS NOT NULL "
    "QUALIFY src_order = min(src_order) OVER (PARTITION BY unique_key)"
)

DENSE_ROW_IDS_SQL = (
    "SELECT src_order, CAST(row_number() OVER (ORDER BY src_order) AS BIGINT) AS row_id FROM request_staging"
)

# Every staging row cleaned, with the first rule it breaks as ``reason``.
CLASSIFIED_STAGING_SQL = f"""
WITH n AS (
  SELECT src_order, {', '.join(f'{sq.sql_null_token(c)} AS {c}' for c in _TEXT_COLUMNS)}
  FROM request_staging
), m AS (
  SELECT *, (unique_key IS NULL OR created_date IS NULL OR complaint_type IS NULL) AS missing FROM n
), d AS (
  SELECT *, CASE WHEN missing THEN NULL
                 ELSE min(src_order) OVER (PARTITION BY missing, unique_key) END AS first_order FROM m
), c AS (
  SELECT src_order, unique_key,
    {sq.sql_ts('created_date')} AS created_date,
    {sq.sql_ts('closed_date')} AS closed_date,
    {sq.sql_title('complaint_type')} AS complaint_type,
    {sq.sql_title("coalesce(descriptor, 'Unknown')")} AS descriptor,
    location_type,
    {sq.sql_zip('incident_zip')} AS incident_zip,
    {sq.sql_borough('borough')} AS borough,
    {sq.sql_number('latitude')} AS latitude,
    {sq.sql_number('longitude')} AS longitude,
    {sq.sql_title("coalesce(status, 'Unknown')")} AS status,
    agency, incident_address, open_data_channel_type,
    missing, first_order
  FROM d
), classified AS (
  SELECT src_order, unique_key, created_date, closed_date, complaint_type,
    {sq.sql_category('complaint_type')} AS category, descriptor, location_type, incident_zip, borough,
    {sq.sql_borough_code('borough')} AS borough_code, latitude, longitude, status,
    agency, incident_address, open_data_channel_type,
    CASE WHEN missing THEN 'missing_required'
         WHEN src_order <> first_order THEN 'duplicate_key'
         WHEN created_date IS NULL THEN 'bad_created_date'
         WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
         WHEN length(unique_key) > 20 OR length(status) > 20 OR length(complaint_type) > 100
              OR length(location_type) > 100 THEN 'too_long'
    END AS reason
  FROM c
), kept AS (SELECT * FROM classified WHERE reason IS NULL)"""

CLEAN_SERVICE_REQUESTS_SQL = CLASSIFIED_STAGING_SQL + """
SELECT src_order, unique_key, created_date, closed_date, complaint_type, category, descriptor,
       location_type, incident_zip, borough, borough_code, latitude, longitude, status FROM kept"""

REJECT_QUARANTINE_SQL = CLASSIFIED_STAGING_SQL + """
SELECT src_order, unique_key, reason FROM classified WHERE reason IS NOT NULL"""

BUILD_DIM_COMPLAINT_TYPE_SQL = CLASSIFIED_STAGING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY min(src_order)) AS INTEGER) AS complaint_type_id,
       complaint_type, category
FROM kept GROUP BY complaint_type, category"""

BUILD_DIM_BOROUGH_SQL = CLASSIFIED_STAGING_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY min(src_order)) AS INTEGER) AS borough_id,
       borough AS borough_name, {sq.sql_borough_code('borough')} AS borough_code
FROM kept GROUP BY borough"""

BUILD_DIM_DATE_SQL = CLASSIFIED_STAGING_SQL + """
SELECT CAST(row_number() OVER (ORDER BY min(src_order)) AS INTEGER) AS date_id,
       CAST(created_date AS DATE) AS full_date,
       CAST(year(CAST(created_date AS DATE)) AS INTEGER) AS year,
       CAST(month(CAST(created_date AS DATE)) AS INTEGER) AS month,
       dayname(CAST(created_date AS DATE)) AS day_of_week,
       isodow(CAST(created_date AS DATE)) >= 6 AS is_weekend
FROM kept GROUP BY CAST(created_date AS DATE)"""

BUILD_FACT_TABLE_SQL = CLASSIFIED_STAGING_SQL + """,
ct AS (SELECT complaint_type, CAST(row_number() OVER (ORDER BY min(src_order)) AS INTEGER) AS complaint_type_id
       FROM kept GROUP BY complaint_type),
b AS (SELECT borough, CAST(row_number() OVER (ORDER BY min(src_order)) AS INTEGER) AS borough_id
      FROM kept GROUP BY borough)
SELECT CAST(row_number() OVER (ORDER BY k.src_order) AS BIGINT) AS request_id, k.unique_key,
       k.created_date, k.closed_date, ct.complaint_type_id, b.borough_id, k.descriptor, k.location_type,
       k.incident_zip, CAST(k.latitude AS DECIMAL(10,8)) AS latitude,
       CAST(k.longitude AS DECIMAL(11,8)) AS longitude, k.status
FROM kept k LEFT JOIN ct USING (complaint_type) LEFT JOIN b USING (borough)"""

STAGE_ROW_COUNTS_SQL = CLASSIFIED_STAGING_SQL + """
SELECT stage, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'extracted' AS stage, count(*) AS row_count FROM classified
  UNION ALL SELECT 'after_required', count(*) FILTER (WHERE reason IS DISTINCT FROM 'missing_required')
    FROM classified
  UNION ALL SELECT 'after_dedup', count(*) FILTER (
    WHERE reason IS NULL OR reason NOT IN ('missing_required', 'duplicate_key')) FROM classified
  UNION ALL SELECT 'rejected', count(*) FILTER (WHERE reason IS NOT NULL) FROM classified
  UNION ALL SELECT 'fact', count(*) FROM kept
  UNION ALL SELECT 'dim_complaint_type', count(DISTINCT (complaint_type, category)) FROM kept
  UNION ALL SELECT 'dim_borough', count(DISTINCT borough) FROM kept
  UNION ALL SELECT 'dim_date', count(DISTINCT CAST(created_date AS DATE)) FROM kept
)"""

STAGING_TOP_BOROUGH_COMPLAINTS_SQL = CLASSIFIED_STAGING_SQL + """
SELECT borough AS borough_name, complaint_type, count(*) AS total FROM kept
GROUP BY borough, complaint_type ORDER BY total DESC, borough_name, complaint_type LIMIT 10"""
