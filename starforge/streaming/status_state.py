"""Current status of every request, kept up to date from the update feed as a stream.

The stream deduplicates messages by ``update_id`` (Spark keeps the ids seen in
its checkpointed state) and aggregates per request the number of messages and
the latest one by (updated_at, update_id).  A maximum does not depend on arrival
order, so late messages only win when they are later, and the result equals the
same computation over the whole feed.

Each micro-batch's changed rows are written once per batch id (see
``streaming.sinks``), so a batch replayed after a restart is not written twice.  The table is read by taking, per request, the row of
the newest batch (merge on read); ``compact_state`` folds the batches into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import title_case
from starforge.streaming.sinks import read_batches, start_with_state_partitions, write_batch

FEED_SCHEMA = ("update_id BIGINT, unique_key STRING, updated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
               "status STRING, closed_date STRING, agency STRING, resolution_description STRING")
STATE_COLUMNS = ("unique_key", "update_id", "updated_at", "status", "updates")
STATE_SCHEMA = "unique_key string, update_id bigint, updated_at timestamp_ntz, status string, updates bigint"


def status_state_stream(feed: DataFrame) -> DataFrame:
    """The streaming aggregate: one row per request with its latest update and count."""
    dedup = feed.dropDuplicates(["update_id"])
    agg = dedup.groupBy("unique_key").agg(
        F.count(F.lit(1)).alias("updates"),
        F.max(F.struct("updated_at", "update_id", "status")).alias("_last"),
    )
    return agg.select(
        "unique_key", "_last.update_id", "_last.updated_at",
        title_case(F.col("_last.status")).alias("status"), "updates",
    )


def _upsert_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table)
    return write


def start_status_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        files_per_trigger: int = 1, available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start the stream over Parquet feed files landing in ``source``."""
    feed = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    writer = (status_state_stream(feed).writeStream.outputMode("update")
              .foreachBatch(_upsert_batch(table)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(spark, writer, state_partitions)


def read_state(spark: SparkSession, table: str) -> DataFrame:
    """The current state: per request, the row written by the newest batch."""
    rows = read_batches(spark, table, STATE_SCHEMA)
    latest = rows.groupBy("unique_key").agg(F.max(F.struct("batch", *STATE_COLUMNS[1:])).alias("_r"))
    return latest.select("unique_key", *[F.col("_r." + c).alias(c) for c in STATE_COLUMNS[1:]])


def compact_state(spark: SparkSession, table: str, out: str) -> None:
    """Write the merged current state as one table (for readers that prefer no merge)."""
    read_state(spark, table).write.mode("error").parquet(out)
