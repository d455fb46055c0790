"""The single-user job audit, kept current while job exports arrive as a stream.

Per job the streaming aggregation keeps only the export with the greatest
``exported_at`` (``max_by``), so an older export arriving late never overrides
a newer one and a re-delivered export changes nothing.  Every micro-batch
upserts the changed jobs into the audit table; a job whose latest definition
no longer matches is written as a deletion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemigrate.plans.jobs import SINGLE_USER_MODES, matching_clusters
from tablemigrate.sources.tables import JOB_EXPORTS
from tablemigrate.streaming.sinks import DELETED_COLUMN, append_batch, current_rows

KEYS = ["job_id"]


def latest_definitions(stream: DataFrame, modes=SINGLE_USER_MODES) -> DataFrame:
    latest = stream.groupBy("job_id").agg(
        F.max_by(F.struct("exported_at", "job_name", "creator_user_name", "settings"), "exported_at").alias("c")
    )
    return latest.select(
        "job_id",
        F.col("c.exported_at").alias("exported_at"),
        F.col("c.job_name").alias("job_name"),
        F.col("c.creator_user_name").alias("creator_user_name"),
        matching_clusters(F.col("c.settings"), modes).alias("matching_clusters"),
    ).withColumn(DELETED_COLUMN, F.col("matching_clusters") == 0)


def start(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    table: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    stream = spark.readStream.schema(JOB_EXPORTS).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    writer = (
        latest_definitions(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, table))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def results(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, KEYS).select(
        "job_id", "exported_at", "job_name", "creator_user_name", "matching_clusters"
    )
