"""Migration outcomes per hour, counted continuously from the status log as a stream.

Rows are deduplicated by ``status_id`` with ``dropDuplicatesWithinWatermark``
and counted per one-hour window of ``started_at`` and status code.  The
watermark trails the newest ``started_at`` by the allowed lateness, so a row
that arrives up to that long after it started is still counted, while state
for older hours is dropped - memory depends on the lateness, not on the size
of the log.  Counts are upserted per window by an idempotent batch sink; the
checkpoint lets a restarted query resume without counting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemigrate.functions.times import instant_to_ntz, ntz_to_instant
from tablemigrate.sources.tables import SYNC_STATUS_LOG
from tablemigrate.streaming.sinks import append_batch, current_rows

KEYS = ["window_start", "sync_status_code"]


def hourly_counts(stream: DataFrame, lateness: str = "5 days") -> DataFrame:
    events = stream.withColumn("_event", ntz_to_instant(F.col("started_at")))
    unique = events.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["status_id"])
    counts = unique.groupBy(F.window("_event", "1 hour"), "sync_status_code").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(instant_to_ntz(F.col("window.start")).alias("window_start"), "sync_status_code", "rows")


def start(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    table: str,
    lateness: str = "5 days",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start counting from status-log files arriving in ``source_dir``."""
    stream = spark.readStream.schema(SYNC_STATUS_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (
        hourly_counts(stream, lateness)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def results(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, KEYS).select("window_start", "sync_status_code", "rows")
