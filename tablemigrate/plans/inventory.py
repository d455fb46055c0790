"""Inventory of crawled catalog objects as DataFrames.

A crawl holds one row per object of both catalogs.  These jobs deduplicate it
and reshape it into the views a migration team needs: objects of one schema,
one row per column, counts per schema and format, columns a target format
cannot store, names that differ only in case, and provenance stamps.

All of them are narrow transformations plus at most one aggregation keyed by
object or group, so they scale with the crawl and never gather it on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.functions.times import parse_stamp_time
from tablemigrate.sources.tables import read_raw

SOURCE_CATALOG = "legacy"
TARGET_CATALOG = "main"
TABLE_TYPES = ("MANAGED", "EXTERNAL")

# Provenance stamp methods and the property suffixes each one writes.
STAMP_METHODS = ("cloned", "upgraded", "synced")
STAMP_SUFFIXES = ("to", "by", "at", "type")


def distinct_objects(objects: DataFrame, condition=None) -> DataFrame:
    """One row per ``object_id`` (rows that share an id are copies), optionally filtered first.

    Filtering before the deduplication is equivalent because copies agree on
    every column, and it lets the filter reach the Parquet scan.
    """
    if condition is not None:
        objects = objects.where(condition)
    return objects.dropDuplicates(["object_id"])


def full_name(catalog: str = "catalog_name", schema: str = "schema_name", name: str = "object_name"):
    return F.concat_ws(".", F.col(catalog), F.col(schema), F.col(name))


# --- table_inventory -------------------------------------------------------------


def table_inventory(
    objects: DataFrame,
    schema: str,
    names: list[str] | None = None,
    kind: str = "table",
    catalog: str = SOURCE_CATALOG,
) -> DataFrame:
    """Describe all, or the named, objects of one schema, keeping tables or views.

    ``kind`` is ``"table"`` (managed and external tables) or ``"view"``.  Names
    match ignoring case.  An empty schema name or a name that is not found
    raises, as a migration of an object that does not exist is a user error.
    """
    if not schema or not schema.strip():
        raise ValueError("schema name must not be empty")
    if kind == "table":
        types = list(TABLE_TYPES)
    elif kind == "view":
        types = ["VIEW"]
    else:
        raise ValueError(f"kind must be 'table' or 'view', not {kind!r}")
    selected = distinct_objects(
        objects,
        (F.col("catalog_name") == catalog) & (F.col("schema_name") == schema) & F.col("object_type").isin(types),
    )
    if names is not None:
        wanted = sorted({n.lower() for n in names})
        selected = selected.where(F.lower("object_name").isin(wanted))
        # The found names are bounded by the number of names asked for.
        found = {
            r[0]
            for r in selected.select(F.lower("object_name")).distinct().collect()
        }
        missing = [n for n in wanted if n not in found]
        if missing:
            raise ValueError(f"objects not found in {catalog}.{schema}: {', '.join(missing)}")
    return selected.select(
        "object_id",
        F.col("catalog_name").alias("catalog"),
        F.col("schema_name").alias("schema"),
        F.col("object_name").alias("name"),
        F.col("object_type").alias("type"),
        "provider",
        "location",
        "comment",
        "view_text",
        "partition_columns",
        "cluster_columns",
        F.map_from_entries("options").alias("options"),
        F.map_from_entries("properties").alias("properties"),
        "columns",
    )


def table_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables of the ``sales`` schema of the legacy catalog."""
    return table_inventory(read_raw(spark, data_dir, "catalog_objects"), schema="sales")


TABLE_INVENTORY_SQL = """
SELECT DISTINCT ON (object_id) object_id, catalog_name AS catalog, schema_name AS schema,
       object_name AS name, object_type AS type, provider, location, comment, view_text,
       partition_columns, cluster_columns,
       map_from_entries(options) AS options, map_from_entries(properties) AS properties, columns
FROM catalog_objects
WHERE catalog_name = 'legacy' AND schema_name = 'sales' AND object_type IN ('MANAGED', 'EXTERNAL')
"""


# --- column_inventory ------------------------------------------------------------


def column_inventory(objects: DataFrame) -> DataFrame:
    """One row per object and column, with 1-based position and a partition flag."""
    return (
        distinct_objects(objects)
        .select(
            "object_id",
            "catalog_name",
            "schema_name",
            "object_name",
            "partition_columns",
            F.posexplode("columns").alias("pos", "col"),
        )
        .select(
            "object_id",
            "catalog_name",
            "schema_name",
            "object_name",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("col.name").alias("column_name"),
            F.col("col.data_type").alias("data_type"),
            F.col("col.nullable").alias("nullable"),
            F.col("col.comment").alias("comment"),
            F.coalesce(F.array_contains("partition_columns", F.col("col.name")), F.lit(False)).alias(
                "is_partition"
            ),
        )
    )


def column_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_inventory(read_raw(spark, data_dir, "catalog_objects"))


COLUMN_INVENTORY_SQL = """
WITH o AS (SELECT DISTINCT ON (object_id) * FROM catalog_objects),
c AS (SELECT object_id, catalog_name, schema_name, object_name, partition_columns,
             unnest(range(1, len(columns) + 1)) AS position, unnest(columns) AS col FROM o)
SELECT object_id, catalog_name, schema_name, object_name, CAST(position AS INTEGER) AS position,
       col.name AS column_name, col.data_type AS data_type, col.nullable AS nullable,
       col.comment AS comment, coalesce(list_contains(partition_columns, col.name), false) AS is_partition
FROM c
"""


# --- inventory_summary -----------------------------------------------------------


def inventory_summary(objects: DataFrame) -> DataFrame:
    """Objects, columns and partitioned objects per catalog, schema, type and format."""
    return (
        distinct_objects(objects)
        .groupBy(
            "catalog_name",
            "schema_name",
            "object_type",
            F.lower("provider").alias("provider"),
        )
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.sum(F.coalesce(F.size("columns"), F.lit(0))).cast("bigint").alias("columns"),
            F.count(F.when(F.size("partition_columns") > 0, 1)).alias("partitioned"),
        )
    )


def inventory_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_summary(read_raw(spark, data_dir, "catalog_objects"))


INVENTORY_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT ON (object_id) * FROM catalog_objects)
SELECT catalog_name, schema_name, object_type, lower(provider) AS provider,
       count(DISTINCT object_id) AS objects, CAST(sum(len(columns)) AS BIGINT) AS columns,
       count(DISTINCT object_id) FILTER (WHERE len(partition_columns) > 0) AS partitioned
FROM o GROUP BY 1, 2, 3, 4
"""


# --- format_compatibility --------------------------------------------------------

CANDIDATE_FORMATS = ("parquet", "orc", "json", "csv")


def blocked_for_format(data_type, target_format: str):
    """Whether a column of ``data_type`` (text) cannot be stored in ``target_format``."""
    t = F.lower(F.trim(data_type))
    if target_format == "csv":
        return (
            t.startswith("array<") | t.startswith("map<") | t.startswith("struct<") | (t == "binary")
        )
    return F.lit(False)


def format_compatibility(objects: DataFrame, formats=CANDIDATE_FORMATS) -> DataFrame:
    """Per source table and candidate format, the columns that format cannot store."""
    tables = distinct_objects(
        objects, (F.col("catalog_name") == SOURCE_CATALOG) & F.col("object_type").isin(*TABLE_TYPES)
    )
    per_format = [
        tables.select(
            "object_id",
            F.lit(fmt).alias("target_format"),
            F.transform(
                F.filter("columns", lambda c: blocked_for_format(c["data_type"], fmt)),
                lambda c: c["name"],
            ).alias("blocked_columns"),
        )
        for fmt in formats
    ]
    result = per_format[0]
    for frame in per_format[1:]:
        result = result.unionByName(frame)
    return result.where(F.size("blocked_columns") > 0)


def format_compatibility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_compatibility(read_raw(spark, data_dir, "catalog_objects"))


FORMAT_COMPATIBILITY_SQL = """
WITH o AS (SELECT DISTINCT ON (object_id) * FROM catalog_objects
           WHERE catalog_name = 'legacy' AND object_type IN ('MANAGED', 'EXTERNAL')),
b AS (SELECT object_id, 'csv' AS target_format,
             list_transform(list_filter(columns, lambda c: lower(trim(c.data_type)) LIKE 'array<%'
                 OR lower(trim(c.data_type)) LIKE 'map<%' OR lower(trim(c.data_type)) LIKE 'struct<%'
                 OR lower(trim(c.data_type)) = 'binary'), lambda c: c.name) AS blocked_columns FROM o)
SELECT * FROM b WHERE len(blocked_columns) > 0
"""


# --- name_case_mismatches --------------------------------------------------------


def counterpart_pairs(objects: DataFrame, source_types=None, target_types=None) -> DataFrame:
    """Source and target objects with the same schema and names equal ignoring case.

    The join key is ``(schema_name, lower(object_name))``, an equi-join that
    hash-partitions both sides.
    """
    src_cond = F.col("catalog_name") == SOURCE_CATALOG
    if source_types is not None:
        src_cond = src_cond & F.col("object_type").isin(*source_types)
    dst_cond = F.col("catalog_name") == TARGET_CATALOG
    if target_types is not None:
        dst_cond = dst_cond & F.col("object_type").isin(*target_types)
    src = distinct_objects(objects, src_cond)
    dst = distinct_objects(objects, dst_cond)
    s = src.select([F.col(c).alias("s_" + c) for c in src.columns]).withColumn(
        "_k", F.lower("s_object_name")
    )
    d = dst.select([F.col(c).alias("t_" + c) for c in dst.columns]).withColumn(
        "_k", F.lower("t_object_name")
    )
    return s, d


def name_case_mismatches(objects: DataFrame) -> DataFrame:
    """Source objects whose target counterpart's name differs only in letter case."""
    s, d = counterpart_pairs(objects)
    return (
        s.join(d, (s["s_schema_name"] == d["t_schema_name"]) & (s["_k"] == d["_k"]))
        .where(F.col("s_object_name") != F.col("t_object_name"))
        .select(
            F.col("s_object_id").alias("source_object_id"),
            F.col("t_object_id").alias("target_object_id"),
            F.concat_ws(".", "s_catalog_name", "s_schema_name", "s_object_name").alias("source_name"),
            F.concat_ws(".", "t_catalog_name", "t_schema_name", "t_object_name").alias("target_name"),
        )
    )


def name_case_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return name_case_mismatches(read_raw(spark, data_dir, "catalog_objects"))


NAME_CASE_MISMATCHES_SQL = """
WITH o AS (SELECT DISTINCT ON (object_id) * FROM catalog_objects),
s AS (SELECT * FROM o WHERE catalog_name = 'legacy'), t AS (SELECT * FROM o WHERE catalog_name = 'main')
SELECT s.object_id AS source_object_id, t.object_id AS target_object_id,
       s.catalog_name || '.' || s.schema_name || '.' || s.object_name AS source_name,
       t.catalog_name || '.' || t.schema_name || '.' || t.object_name AS target_name
FROM s JOIN t ON s.schema_name = t.schema_name AND lower(s.object_name) = lower(t.object_name)
WHERE s.object_name <> t.object_name
"""


# --- lineage_stamps / stale_lineage ---------------------------------------------


def lineage_stamps(objects: DataFrame) -> DataFrame:
    """Provenance stamps on source objects, one row per object and stamping method.

    The property list is exploded and pivoted on the fixed method and suffix
    names, so a table's stamps become columns without a driver-side loop.
    """
    key_pattern = "^(" + "|".join(STAMP_METHODS) + ")_(" + "|".join(STAMP_SUFFIXES) + ")$"
    props = (
        distinct_objects(objects, F.col("catalog_name") == SOURCE_CATALOG)
        .select(
            "object_id",
            full_name().alias("source_name"),
            F.explode("properties").alias("p"),
        )
        .where(F.col("p.key").rlike(key_pattern))
        .select(
            "object_id",
            "source_name",
            F.regexp_extract("p.key", key_pattern, 1).alias("method"),
            F.regexp_extract("p.key", key_pattern, 2).alias("suffix"),
            F.col("p.value").alias("value"),
        )
    )
    stamps = props.groupBy("object_id", "source_name", "method").agg(
        F.first(F.when(F.col("suffix") == "to", F.col("value")), ignorenulls=True).alias("target_name"),
        F.first(F.when(F.col("suffix") == "by", F.col("value")), ignorenulls=True).alias("stamped_by"),
        F.first(F.when(F.col("suffix") == "at", F.col("value")), ignorenulls=True).alias("stamped_at_text"),
        F.first(F.when(F.col("suffix") == "type", F.col("value")), ignorenulls=True).alias("stamp_type"),
    )
    return stamps.select(
        "object_id",
        "source_name",
        "method",
        "target_name",
        "stamped_by",
        parse_stamp_time(F.col("stamped_at_text")).alias("stamped_at"),
        "stamp_type",
    )


def lineage_stamps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage_stamps(read_raw(spark, data_dir, "catalog_objects"))


def stale_lineage(objects: DataFrame) -> DataFrame:
    """Stamps whose target is absent from the target catalog (compared ignoring case)."""
    stamps = lineage_stamps(objects)
    targets = (
        distinct_objects(objects, F.col("catalog_name") == TARGET_CATALOG)
        .select(F.lower(full_name()).alias("_target"))
        .distinct()
    )
    return (
        stamps.join(targets, F.lower(stamps["target_name"]) == targets["_target"], "left_anti")
        .select("object_id", "method", "target_name")
    )


def stale_lineage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stale_lineage(read_raw(spark, data_dir, "catalog_objects"))
