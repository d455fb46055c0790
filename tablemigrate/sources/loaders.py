"""Idempotent loads of raw deliveries into state tables.

Each loader reads a delivery with its declared schema, splits off rows that
cannot be trusted into a quarantine table with a reason, and merges the valid
rows into the state table by key.  Rows that share a key are copies of each
other, so a merge is "insert if absent": an anti-join against the keys already
loaded followed by an append.  Loading the same delivery twice, in any order
or in pieces, gives the same table; an append either commits all of its files
or none, so a stopped load is simply run again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.functions.names import quote_name
from tablemigrate.sources.live_catalog import table_exists

OBJECT_TYPES = ("MANAGED", "EXTERNAL", "VIEW")


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def split_valid(delivery: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``reason`` is NULL, and the others with their reason."""
    tagged = delivery.withColumn("quarantine_reason", reason)
    valid = tagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    invalid = tagged.where(F.col("quarantine_reason").isNotNull())
    return valid, invalid


def merge_by_key(spark: SparkSession, rows: DataFrame, table: str, keys: list[str]) -> None:
    """Insert the rows of ``rows`` whose key is not yet in ``table`` (created when missing)."""
    fresh = rows.dropDuplicates(keys)
    if not table_exists(spark, table):
        fresh.write.format("parquet").saveAsTable(quote_name(table))
        return
    existing = spark.table(quote_name(table)).select(*keys)
    missing = fresh.join(existing, keys, "left_anti")
    missing.select(*spark.table(quote_name(table)).columns).write.insertInto(quote_name(table))
    spark.catalog.refreshTable(quote_name(table))


def load(
    spark: SparkSession,
    delivery: DataFrame,
    reason: Column,
    keys: list[str],
    table: str,
    quarantine_table: str,
) -> DataFrame:
    """Quarantine invalid rows, merge valid ones by ``keys``, and return the state table."""
    valid, invalid = split_valid(delivery, reason)
    merge_by_key(spark, invalid, quarantine_table, keys + ["quarantine_reason"])
    merge_by_key(spark, valid, table, keys)
    return spark.table(quote_name(table))


# --- status log ----------------------------------------------------------------------


def status_log_reason() -> Column:
    code = F.col("sync_status_code")
    return (
        F.when(code.isNotNull() & ~code.isin("SUCCESS", "FAILED"), "UNKNOWN_STATUS_CODE")
        .when(F.col("finished_at") < F.col("started_at"), "FINISHED_BEFORE_STARTED")
        .when(code.isNull() != F.col("finished_at").isNull(), "CODE_AND_FINISH_DISAGREE")
    )


def load_status_log(spark: SparkSession, delivery: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Merge delivered status rows into the status table by ``status_id``."""
    return load(spark, delivery, status_log_reason(), ["status_id"], table, quarantine_table)


# --- file listings ---------------------------------------------------------------------


def file_listing_reason() -> Column:
    return F.when(F.col("modified_at") > F.col("listed_at"), "MODIFIED_AFTER_LISTING").when(
        F.col("file_size") <= 0, "NON_POSITIVE_SIZE"
    )


def load_file_listings(spark: SparkSession, delivery: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Merge delivered listing rows by table, listing time and path; untrusted times are quarantined."""
    return load(
        spark, delivery, file_listing_reason(), ["object_id", "listed_at", "file_path"], table, quarantine_table
    )


# --- catalog crawl -----------------------------------------------------------------------


def catalog_crawl_reason() -> Column:
    t = F.col("object_type")
    names = F.transform(F.coalesce(F.col("columns"), F.array()), lambda c: F.lower(c["name"]))
    return (
        F.when(~t.isin(*OBJECT_TYPES) | t.isNull(), "UNKNOWN_OBJECT_TYPE")
        .when((t == "VIEW") & _blank(F.col("view_text")), "VIEW_WITHOUT_TEXT")
        .when(t.isin("MANAGED", "EXTERNAL") & (_blank(F.col("provider")) | _blank(F.col("location"))), "TABLE_WITHOUT_STORAGE")
        .when(F.coalesce(F.size("columns"), F.lit(0)) <= 0, "NO_COLUMNS")
        .when(F.size(F.array_distinct(names)) != F.size(names), "DUPLICATE_COLUMN_NAME")
    )


def load_catalog_crawl(spark: SparkSession, delivery: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Merge a crawl into the inventory table, one row per ``object_id``."""
    return load(spark, delivery, catalog_crawl_reason(), ["object_id"], table, quarantine_table)
