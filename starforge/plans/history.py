"""Every version of each request, kept in a table that successive extracts extend.

The table holds one row per change: the cleaned request as it was from delivery
``valid_from`` on.  Rows are only ever added, each extract's in a folder of its own, so
version numbers and ends of validity are worked out on reading.  Files are sorted by
request key and carry Bloom filters for it: looking up one request skips the files that
cannot hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.clean import classify_staging
from starforge.operators.keys import dense_ids
from starforge.operators.sequence import SEQ, with_previous
from starforge.session import materialize
from starforge.streaming.sinks import committed_attempts, read_batches, write_batch

STATE = ("created_date", "closed_date", "complaint_type", "borough", "descriptor", "location_type", "incident_zip",
         "latitude", "longitude", "status")
SCHEMA = ("unique_key string, valid_from bigint, created_date timestamp_ntz, closed_date timestamp_ntz, "
          "complaint_type string, borough string, descriptor string, location_type string, incident_zip string, "
          "latitude double, longitude double, status string")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The stored changes: ``unique_key``, ``valid_from`` and the cleaned columns."""
    return read_batches(spark, path, SCHEMA).drop("batch")


def add_extract(spark: SparkSession, path: str, staging: DataFrame) -> None:
    """Add to the history at ``path`` what changes with an extract.

    Extracts must come in ascending order of ``src_order``; one that was loaded before changes nothing.  Earlier
    extracts are not read again: the state of their requests is in the history.
    """
    stored = read_changes(spark, path)
    last = stored.agg(F.max("valid_from")).first()[0]
    new = staging if last is None else staging.where(F.col("src_order") > last)
    rows = materialize(_cleaned(new))
    known = stored.join(rows.select("unique_key").distinct(), "unique_key", "left_semi")
    current = known.groupBy("unique_key").agg(F.max(F.struct("valid_from", *STATE)).alias("s")).select("unique_key", "s.*")
    # the state before the extract takes part as an earlier row of the request
    ordered = rows.withColumn("fresh", F.lit(True)).unionByName(current.withColumn("fresh", F.lit(False)))
    paired = with_previous(ordered.withColumn("state", F.struct(*STATE)), ["unique_key"], ["valid_from"], ["state"])
    changed = materialize(paired.where(F.col("fresh") & ~F.col("state").eqNullSafe(F.col("prev_state")))
                          .select("unique_key", "valid_from", *STATE))
    if changed.isEmpty():
        return
    by_key = changed.repartitionByRange("unique_key", "valid_from").sortWithinPartitions("unique_key", "valid_from")
    write_batch(by_key, len(committed_attempts(spark, path)), path, {"parquet.bloom.filter.enabled#unique_key": "true"})


def _cleaned(staging: DataFrame) -> DataFrame:
    """Cleaned rows of ``staging``, repeated keys included; rows that break another rule are left out."""
    return classify_staging(staging, (), one_per_key=False).where("reason IS NULL").select(
        "unique_key", F.col("src_order").alias("valid_from"), *STATE)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """``unique_key, version, valid_from, valid_to`` and the cleaned columns: one row per version of a request.

    Versions count from 1; ``valid_to`` is null for the latest.  A request with very many versions is not
    gathered in one task.
    """
    numbered = dense_ids(read_changes(spark, path), ["unique_key", "valid_from"], SEQ)
    first = numbered.groupBy("unique_key").agg(F.min(SEQ).alias("first"))
    following = numbered.select((F.col(SEQ) - 1).alias(SEQ), F.col("unique_key").alias("next_key"), F.col("valid_from").alias("next"))
    return numbered.join(first, "unique_key").join(following, SEQ, "left").select(
        "unique_key", (F.col(SEQ) - F.col("first") + 1).cast("int").alias("version"), "valid_from",
        F.when(F.col("next_key") == F.col("unique_key"), F.col("next")).alias("valid_to"), *STATE)


def request_at(spark: SparkSession, path: str, unique_key: str, delivery: int) -> DataFrame:
    """The request ``unique_key`` as it was known at delivery ``delivery`` (no row if it was not yet)."""
    changes = read_changes(spark, path).where((F.col("unique_key") == unique_key) & (F.col("valid_from") <= delivery))
    return changes.orderBy(F.desc("valid_from")).limit(1)
