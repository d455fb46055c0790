"""Run one migration strategy over every selected object of a source namespace.

Objects run one after another in name order (code point), each as its own
distributed Spark job(s); the loop itself only orchestrates.  Every object
yields one status row, appended to the status log when one is given.  With
``fail_fast`` the run stops after the first failure, keeping that row;
earlier targets stay in place (there is no rollback).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemigrate.functions.names import quote_name, split_name
from tablemigrate.operators.copy import clone_table, externalize, rewrite_table
from tablemigrate.operators.register import register_table
from tablemigrate.operators.tables import FAILED, STATUS_FIELDS, STATUS_SCHEMA, Outcome
from tablemigrate.operators.udfs import migrate_function
from tablemigrate.operators.views import migrate_view
from tablemigrate.sources.live_catalog import list_tables, list_user_functions, table_exists

TABLE_STRATEGIES = ("clone", "clone_external", "ctas", "register", "externalize")
STRATEGIES = TABLE_STRATEGIES + ("view", "function")
OBJECT_TYPES = {"view": "VIEW", "function": "FUNCTION"}

REPORT_COLUMNS = [
    "object_seq",
    "source_object_type",
    "source_object_full_name",
    "target_object_full_name",
    "sync_status_code",
    "sync_status_description",
]


def selected_objects(spark: SparkSession, namespace: str, strategy: str, names: list[str] | None) -> list[str]:
    """Objects of the strategy's kind in ``namespace``, all or the named ones, in name order."""
    if strategy == "function":
        found = list_user_functions(spark, namespace)
    else:
        wanted = strategy == "view"
        found = [
            name
            for name in list_tables(spark, namespace)
            if (spark.catalog.getTable(quote_name(name)).tableType == "VIEW") == wanted
        ]
    if names is not None:
        by_lower = {split_name(n)[-1].lower(): n for n in found}
        missing = [n for n in names if n.lower() not in by_lower]
        if missing:
            raise ValueError(f"objects not found in {namespace}: {', '.join(missing)}")
        found = [by_lower[n.lower()] for n in names]
    return sorted(found, key=lambda n: split_name(n)[-1])


def apply_strategy(
    spark: SparkSession, strategy: str, source: str, target: str, location_root: str | None
) -> Outcome:
    obj = split_name(source)[-1]
    if strategy == "clone":
        return clone_table(spark, source, target)
    if strategy == "clone_external":
        return clone_table(spark, source, target, location=f"{location_root.rstrip('/')}/{obj}")
    if strategy == "ctas":
        return rewrite_table(spark, source, target)
    if strategy == "register":
        return register_table(spark, source, target)
    if strategy == "externalize":
        return externalize(spark, source, f"{location_root.rstrip('/')}/{obj}")
    if strategy == "view":
        src_ns, dst_ns = ".".join(split_name(source)[:-1]), ".".join(split_name(target)[:-1])
        return migrate_view(spark, source, target, {src_ns: dst_ns})
    if strategy == "function":
        return migrate_function(spark, source, target)
    raise ValueError(f"unknown strategy {strategy!r}")


def migrate_schema(
    spark: SparkSession,
    source_namespace: str,
    target_namespace: str,
    strategy: str,
    names: list[str] | None = None,
    fail_fast: bool = True,
    location_root: str | None = None,
    status_table: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Apply ``strategy`` to every selected object and return the run report."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {', '.join(STRATEGIES)}")
    if strategy in ("clone_external", "externalize") and not location_root:
        raise ValueError(f"strategy {strategy} needs a location root")
    objects = selected_objects(spark, source_namespace, strategy, names)
    outcomes: list[Outcome] = []
    for source in objects:
        obj = split_name(source)[-1]
        target = source if strategy == "externalize" else f"{target_namespace}.{obj}"
        outcome = apply_strategy(spark, strategy, source, target, location_root)
        outcome.object_type = OBJECT_TYPES.get(strategy, "TABLE")
        outcomes.append(outcome)
        if fail_fast and outcome.code == FAILED:
            break
    schema = T.StructType([T.StructField("object_seq", T.IntegerType())] + STATUS_SCHEMA.fields)
    rows = [(i + 1, *(o.as_row()[f] for f in STATUS_FIELDS)) for i, o in enumerate(outcomes)]
    numbered = spark.createDataFrame(rows, schema)
    if status_table:
        append_status(spark, numbered, status_table, strategy, run_id)
    return numbered.select(*REPORT_COLUMNS)


def append_status(spark: SparkSession, report: DataFrame, table: str, strategy: str, run_id: int | None) -> None:
    """Append the run's rows to the status log (never rewriting earlier rows)."""
    rows = report.select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(strategy).alias("run_strategy"),
        "object_seq",
        F.current_timestamp().cast("timestamp_ntz").alias("logged_at"),
        *STATUS_FIELDS,
    )
    if table_exists(spark, table):
        rows.select(*spark.table(quote_name(table)).columns).write.insertInto(quote_name(table))
    else:
        rows.write.format("parquet").saveAsTable(quote_name(table))


__all__ = ["migrate_schema", "selected_objects"]
