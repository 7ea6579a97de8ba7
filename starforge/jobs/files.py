"""Jobs over raw CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.sources.csv_files import header_columns
from starforge.session import read_table
from starforge.jobs.sqltext import sql_strip


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export file's header names with their lower-case snake-case column names."""
    lines = read_table(spark, data_dir, "csv_lines")
    return header_columns(lines.where(F.col("line_no") == 1).select("file_name", "line"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


NORMALIZE_COLUMN_NAMES_SQL = f"""
SELECT file_name, CAST(position AS INTEGER) AS position, raw_name,
       replace(lower({sql_strip('raw_name')}), ' ', '_') AS column_name
FROM (SELECT file_name, unnest(string_split(line, ',')) AS raw_name,
             unnest(generate_series(1, len(string_split(line, ',')))) AS position
      FROM csv_lines WHERE line_no = 1)"""
