"""Hourly counts of status updates per status, by event time, as a stream.

Event time is ``updated_at`` (wall-clock time, mapped to instants without any
time zone).  Every micro-batch writes the counts that it changed, so the newest hours
appear at once; readers take each hour's newest count.  The watermark bounds how late a
message may arrive and still be counted, and with it the state: an hour behind the
watermark is dropped from memory.
Repeated deliveries (same ``update_id``, identical copies) are removed within
the watermark, so that state is bounded too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import title_case
from starforge.operators.arith import instant_wall_clock, wall_clock_instant
from starforge.streaming.sinks import read_batches, start_with_state_partitions, write_batch
from starforge.streaming.status_state import FEED_SCHEMA


def hourly_counts_stream(feed: DataFrame, watermark: str = "3 days") -> DataFrame:
    """``window_start, window_end, status, updates`` per event-time hour and cleaned status."""
    timed = feed.withColumn("_event", wall_clock_instant("updated_at"))
    clean = (timed.withWatermark("_event", watermark)
             .dropDuplicatesWithinWatermark(["update_id"])
             .withColumn("status", F.coalesce(F.nullif(title_case("status"), F.lit("")), F.lit("Unknown"))))
    counts = clean.groupBy(F.window("_event", "1 hour"), "status").agg(F.count(F.lit(1)).alias("updates"))
    return counts.select(
        instant_wall_clock(F.col("window.start")).alias("window_start"),
        instant_wall_clock(F.col("window.end")).alias("window_end"),
        "status", "updates",
    )


def start_hourly_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                        watermark: str = "3 days", files_per_trigger: int = 1,
                        available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Write changed hours to ``table``, each micro-batch exactly once."""
    feed = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, table)

    writer = (hourly_counts_stream(feed, watermark).writeStream.outputMode("update")
              .foreachBatch(write).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return start_with_state_partitions(spark, writer, state_partitions)


def read_hourly(spark: SparkSession, table: str) -> DataFrame:
    schema = "window_start timestamp_ntz, window_end timestamp_ntz, status string, updates bigint"
    newest = read_batches(spark, table, schema).groupBy("window_start", "window_end", "status").agg(F.max_by("updates", "batch"))
    return newest.toDF("window_start", "window_end", "status", "updates")
