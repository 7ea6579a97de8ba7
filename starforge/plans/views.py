"""The five standard report views, readable by name from Spark SQL.

Each view names the Parquet folders of one version of the star itself, so replacing it
moves its fact and dimensions together: no reader ever joins tables of two versions, not
even between the statements of a switch.  Views are kept in the session's current
database, so later sessions on the same catalog read them by name.  A view stores its
SQL, not its data: publishing another version writes no rows.
Each report aggregates the fact by dimension id before joining the dimension.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.arith import ratio_half_up

TABLES = ("service_requests", "dim_complaint_type", "dim_borough", "dim_date")

REPORT_VIEWS = {
    "vw_borough_stats": """
        SELECT b.borough_name, SUM(f.n) AS total_requests
        FROM (SELECT borough_id, COUNT(*) AS n FROM {service_requests} GROUP BY borough_id) f
        JOIN {dim_borough} b ON f.borough_id = b.borough_id
        GROUP BY b.borough_name""",
    "vw_category_stats": """
        SELECT c.category, SUM(f.n) AS total_requests
        FROM (SELECT complaint_type_id, COUNT(*) AS n FROM {service_requests} GROUP BY complaint_type_id) f
        JOIN {dim_complaint_type} c ON f.complaint_type_id = c.complaint_type_id
        GROUP BY c.category""",
    "vw_top_complaints": """
        SELECT c.complaint_type, SUM(f.n) AS total_requests
        FROM (SELECT complaint_type_id, COUNT(*) AS n FROM {service_requests} GROUP BY complaint_type_id) f
        JOIN {dim_complaint_type} c ON f.complaint_type_id = c.complaint_type_id
        GROUP BY c.complaint_type
        ORDER BY total_requests DESC, c.complaint_type
        LIMIT 10""",
    "vw_status_distribution": """
        SELECT status, COUNT(*) AS total FROM {service_requests} GROUP BY status""",
    "vw_category_borough_matrix": """
        WITH cells AS (
          SELECT c.category, b.borough_name, SUM(f.n) AS n
          FROM (SELECT borough_id, complaint_type_id, COUNT(*) AS n FROM {service_requests}
                GROUP BY borough_id, complaint_type_id) f
          JOIN {dim_borough} b ON f.borough_id = b.borough_id
          JOIN {dim_complaint_type} c ON f.complaint_type_id = c.complaint_type_id
          GROUP BY c.category, b.borough_name),
        members AS (SELECT collect_set(category) AS cats, collect_set(borough_name) AS boros FROM cells),
        grid AS (SELECT category, borough_name FROM members
                 LATERAL VIEW explode(cats) t1 AS category
                 LATERAL VIEW explode(boros) t2 AS borough_name)
        SELECT g.category, g.borough_name, CAST(COALESCE(cells.n, 0) AS BIGINT) AS total_requests
        FROM grid g LEFT JOIN cells ON g.category = cells.category AND g.borough_name = cells.borough_name""",
}


FLAT_VIEW = "vw_requests"
FLAT_VIEW_SQL = """
    SELECT f.*, b.borough_name, c.complaint_type, c.category
    FROM {service_requests} f
    LEFT JOIN {dim_borough} b ON f.borough_id = b.borough_id
    LEFT JOIN {dim_complaint_type} c ON f.complaint_type_id = c.complaint_type_id"""


def publish_views(spark: SparkSession, folders: Mapping[str, str]) -> list[str]:
    """Create or replace the five report views over the star in ``folders`` (table -> Parquet path) and
    ``vw_requests``, the fact with its names, for queries of one's own; returns the names of the reports."""
    tables = {t: f"parquet.`{folders[t]}`" for t in TABLES}
    for name, sql in {**REPORT_VIEWS, FLAT_VIEW: FLAT_VIEW_SQL}.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql.format(**tables)}")
    return list(REPORT_VIEWS)


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """``view_name, row_count`` of each view."""
    parts = [f"SELECT '{v}' AS view_name, COUNT(*) AS row_count FROM {v}" for v in views]
    return spark.sql(" UNION ALL ".join(parts))


def view_totals(spark: SparkSession, views: Iterable[str] = tuple(REPORT_VIEWS)) -> DataFrame:
    """``view_name, row_count, requests`` of each report view; ``requests`` sums the view's counts."""
    total = {v: "total" if v == "vw_status_distribution" else "total_requests" for v in views}
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{v}' AS view_name, COUNT(*) AS row_count, COALESCE(SUM({total[v]}), 0) AS requests FROM {v}" for v in views))


CHARTS = {
    "boroughs": ("vw_borough_stats", "borough_name", "total_requests"),
    "categories": ("vw_category_stats", "category", "total_requests"),
    "top_complaints": ("vw_top_complaints", "complaint_type", "total_requests"),
    "statuses": ("vw_status_distribution", "status", "total"),
}
"""View, label and number behind each standard chart."""


def chart_data(spark: SparkSession) -> DataFrame:
    """``chart, position, label, total, pct``: the bars and slices of the standard charts, largest
    first, from the published views.  ``pct`` is a category's share of all requests, else null."""
    bars = reduce(DataFrame.unionByName, (
        spark.table(view).select(F.lit(chart).alias("chart"), F.col(label).alias("label"), F.col(total).alias("total"))
        for chart, (view, label, total) in CHARTS.items()))
    of_chart = Window.partitionBy("chart")  # a row per bar
    share = ratio_half_up(F.col("total"), F.sum("total").over(of_chart), 1, 100)
    return bars.select("chart", F.row_number().over(of_chart.orderBy(F.desc("total"), "label")).alias("position"), "label", "total",
                       F.when(F.col("chart") == "categories", share).alias("pct"))
