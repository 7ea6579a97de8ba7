"""The flat extract: the fact joined to all three dimensions, written as CSV.

Dimension joins are left joins on small tables (broadcast when they are small,
decided by Spark from their size), so every fact row appears exactly once.  The
CSV options make the files read back to the same values: quotes are escaped by
doubling, white space is not trimmed, and timestamps keep their microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.operators.reports import Warehouse

EXTRACT_DIMENSION_COLUMNS = (
    "borough_name", "complaint_type", "category", "full_date", "date_id", "year", "month",
    "day_of_week", "is_weekend",
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# A NULL is written as an empty unquoted field and an empty string as "".  On
# reading, the NULL marker is set to a character that never occurs, so that only
# the unquoted empty field becomes NULL and "" stays an empty string.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "multiLine": "true", "mode": "FAILFAST"}


def denormalize(wh: Warehouse) -> DataFrame:
    """The 12 fact columns, then borough, complaint type, category and calendar columns."""
    fact_cols = wh.fact.columns
    joined = (
        wh.fact.withColumn("_day", F.to_date("created_date"))
        .join(wh.dim_borough.select("borough_id", "borough_name"), "borough_id", "left")
        .join(wh.dim_complaint_type.select("complaint_type_id", "complaint_type", "category"),
              "complaint_type_id", "left")
        .join(wh.dim_date.withColumnRenamed("full_date", "_day"), "_day", "left")
    )
    return joined.select(*fact_cols, "borough_name", "complaint_type", "category",
                         F.when(F.col("date_id").isNotNull(), F.col("_day")).alias("full_date"),
                         "date_id", "year", "month", "day_of_week", "is_weekend")


def write_extract(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``df`` as a CSV folder with a header row (a new folder unless ``mode`` says otherwise)."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an extract written by ``write_extract`` back with its schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
