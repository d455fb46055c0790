"""When each data file first appeared, and how often it was rewritten, from listings as a stream.

Per file the streaming aggregation keeps the earliest and latest listing time
and the set of (size, modification time) versions seen - all three are
unaffected by duplicates and by arrival order, so re-delivered or late
listings give the same result as a batch run.  The state per file is as
large as its number of versions.

A second query feeds a copy queue: streaming deduplication on the file
version emits every version the first time it is seen and never again, so a
continuous copy picks up each new file version exactly once.  Both queries
keep what they have seen in Spark's state store, so no micro-batch reads the
history of its sink, and both write through the idempotent batch sink, so a
restart from the checkpoint never counts or queues anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemigrate.functions.names import quote_name
from tablemigrate.sources.tables import FILE_LISTINGS
from tablemigrate.streaming.sinks import append_batch, current_rows

KEYS = ["object_id", "file_path"]
VERSION_KEYS = KEYS + ["file_size", "modified_at"]


def file_state(stream: DataFrame) -> DataFrame:
    return stream.groupBy(*KEYS).agg(
        F.min("listed_at").alias("first_listed_at"),
        F.max("listed_at").alias("last_listed_at"),
        F.collect_set(F.struct("file_size", "modified_at")).alias("version_set"),
    )


def start(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    table: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the per-file state table current from listing files arriving in ``source_dir``."""
    stream = spark.readStream.schema(FILE_LISTINGS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (
        file_state(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def new_versions(stream: DataFrame) -> DataFrame:
    """Each (file, size, modification time) the first time the stream carries it."""
    return stream.dropDuplicates(VERSION_KEYS).select(*VERSION_KEYS, F.col("listed_at").alias("queued_from"))


def start_copy_queue(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    queue: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every newly seen file version to ``queue``, once."""
    stream = spark.readStream.schema(FILE_LISTINGS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (
        new_versions(stream)
        .writeStream.outputMode("append")
        .foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, queue))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def results(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, KEYS).select(
        *KEYS, "first_listed_at", "last_listed_at", F.size("version_set").cast("bigint").alias("versions")
    )


def copy_queue_rows(spark: SparkSession, queue: str) -> DataFrame:
    """The queued file versions, without the sink's batch tag."""
    return spark.table(quote_name(queue)).select(*VERSION_KEYS, "queued_from")
