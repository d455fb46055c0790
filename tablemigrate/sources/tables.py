"""Declared schemas of the raw inputs and readers that apply them.

Raw inputs are read with their declared schema instead of an inferred one, so a
delivery with a changed layout fails fast at the scan instead of deep inside a
job, and Parquet column pruning and filter pushdown stay available.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KV = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])

COLUMN_INFO = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType()),
        T.StructField("comment", T.StringType()),
    ]
)

CATALOG_OBJECTS = T.StructType(
    [
        T.StructField("object_id", T.LongType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
        T.StructField("catalog_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("object_type", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("view_text", T.StringType()),
        T.StructField("partition_columns", T.ArrayType(T.StringType())),
        T.StructField("cluster_columns", T.ArrayType(T.StringType())),
        T.StructField("options", T.ArrayType(KV)),
        T.StructField("properties", T.ArrayType(KV)),
        T.StructField("columns", T.ArrayType(COLUMN_INFO)),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

DDL_TEXTS = T.StructType(
    [
        T.StructField("object_id", T.LongType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("ddl", T.StringType()),
    ]
)

FUNCTION_LINES = T.StructType(
    [
        T.StructField("function_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("function_desc", T.StringType()),
    ]
)

MOUNT_POINTS = T.StructType(
    [T.StructField("mount_point", T.StringType()), T.StructField("source", T.StringType())]
)

NEW_CLUSTER = T.StructType(
    [
        T.StructField("data_security_mode", T.StringType()),
        T.StructField("spark_version", T.StringType()),
        T.StructField("num_workers", T.IntegerType()),
        T.StructField("node_type_id", T.StringType()),
    ]
)

JOB_EXPORTS = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("creator_user_name", T.StringType()),
        T.StructField(
            "settings",
            T.StructType(
                [
                    T.StructField(
                        "job_clusters",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField("job_cluster_key", T.StringType()),
                                    T.StructField("new_cluster", NEW_CLUSTER),
                                ]
                            )
                        ),
                    ),
                    T.StructField("max_concurrent_runs", T.IntegerType()),
                    T.StructField("tags", T.ArrayType(KV)),
                ]
            ),
        ),
    ]
)

FILE_LISTINGS = T.StructType(
    [
        T.StructField("object_id", T.LongType()),
        T.StructField("listed_at", T.TimestampNTZType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("file_size", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)

_STATUS_TEXT = [
    "source_object_type",
    "source_object_full_name",
    "target_object_full_name",
    "sync_status_code",
    "sync_status_description",
    "sync_command_status_code",
    "requested_object_name",
    "source_catalog_name",
    "source_schema_name",
    "target_catalog_name",
    "target_schema_name",
    "table_location",
    "source_table_format",
]

SYNC_STATUS_LOG = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("run_strategy", T.StringType()),
        T.StructField("object_seq", T.IntegerType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("finished_at", T.TimestampNTZType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in _STATUS_TEXT]
)

ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("account_code", T.StringType()),
        T.StructField("entity_code", T.StringType()),
        T.StructField("posted_at", T.TimestampNTZType()),
        T.StructField("value_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("memo", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("batch_id", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "catalog_objects": CATALOG_OBJECTS,
    "ddl_texts": DDL_TEXTS,
    "function_lines": FUNCTION_LINES,
    "mount_points": MOUNT_POINTS,
    "job_exports": JOB_EXPORTS,
    "file_listings": FILE_LISTINGS,
    "sync_status_log": SYNC_STATUS_LOG,
    "legacy_entries": ENTRIES,
    "migrated_entries": ENTRIES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` (one Parquet dataset per table) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir``, with its declared schema when one is known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
