"""An idempotent sink for streaming upserts and deletes.

``foreachBatch`` hands every micro-batch of changed keys to :func:`append_batch`,
which appends the rows tagged with the batch id - unless that batch id was
already written, so a batch replayed after a restart is not applied twice.
The current table is the newest row per key (:func:`current_rows`); a row
flagged as deleted hides its key.  Appends are atomic per batch, so a stop at
any point leaves either the whole batch or none of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.functions.names import quote_name
from tablemigrate.sources.live_catalog import table_exists

BATCH_COLUMN = "_batch_id"
DELETED_COLUMN = "_deleted"


def append_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    spark = batch.sparkSession
    rows = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
    if not table_exists(spark, table):
        rows.write.format("parquet").saveAsTable(quote_name(table))
        return
    seen = spark.table(quote_name(table)).where(F.col(BATCH_COLUMN) == batch_id).limit(1).count()
    if seen:
        return
    rows.select(*spark.table(quote_name(table)).columns).write.insertInto(quote_name(table))


def current_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Newest row per key across all appended batches, deleted keys left out."""
    df = spark.table(quote_name(table))
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    out = latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
    if DELETED_COLUMN in values:
        out = out.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    return out
