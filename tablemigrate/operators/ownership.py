"""Take files away from managed tables without moving them.

A managed table deletes its files when it is dropped.  Here it is pointed at an empty folder,
partition by partition, before it is dropped, and external tables take over the files: one
under the old name, and one in the target namespace.  Only catalog entries change.

The external table exists and has proved to hold all rows before the managed one lets go.  It
keeps a fixed interim name until then, by which the next run finds and finishes what a stopped
run began.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tablemigrate.functions.names import quote_ident, quote_name, split_name, sql_string
from tablemigrate.operators.register import register_table
from tablemigrate.operators.run import selected_objects
from tablemigrate.operators.tables import (
    FAILED,
    SUCCESS,
    MigrationError,
    drop_table,
    fresh_table,
    inside,
    rename,
    sibling_name,
    verify,
)
from tablemigrate.session import unique_suffix
from tablemigrate.sources.live_catalog import describe_table, table_exists

INTERIM = "files_kept"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
REPORT = "table_name string, source_type string, target_type string, source_rows long, target_rows long, status string, error string"


def point_at(spark: SparkSession, table: str, folder: str) -> None:
    """Make ``table`` and each of its partitions look for files in ``folder``, moving none."""
    name = quote_name(table)
    if describe_table(spark, table).partition_columns:
        for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
            pairs = [part.partition("=") for part in partition.split("/")]
            values = ", ".join(
                f"{quote_ident(unquote(key))} = {'NULL' if value == NULL_PARTITION else sql_string(unquote(value))}"
                for key, _, value in pairs
            )
            spark.sql(f"ALTER TABLE {name} PARTITION ({values}) SET LOCATION {sql_string(f'{folder}/{partition}')}")
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(folder)}")
    spark.catalog.refreshTable(name)


def release_files(spark: SparkSession, table: str) -> None:
    """Turn managed ``table`` into an external one on the same files, under the same name."""
    interim = sibling_name(table, INTERIM)
    if table_exists(spark, table) and describe_table(spark, table).type == "MANAGED":
        files = describe_table(spark, table).location
        if table_exists(spark, interim):  # a stopped run may have begun to point the table elsewhere
            files = describe_table(spark, interim).location
            point_at(spark, table, files)
        else:
            outcome = register_table(spark, table, interim, stamp=False)
            if outcome.code != SUCCESS:
                raise MigrationError(outcome.description)
        try:
            verify(fresh_table(spark, table), fresh_table(spark, interim))
            properties = describe_table(spark, table).properties
            if properties:
                pairs = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items())
                spark.sql(f"ALTER TABLE {quote_name(interim)} SET TBLPROPERTIES ({pairs})")
            point_at(spark, table, f"{files}_released_{unique_suffix()}")
            left = fresh_table(spark, table).inputFiles()
            if left or inside(describe_table(spark, table).location or files, files):
                raise MigrationError(f"{table} still holds {len(left)} files")
            drop_table(spark, table)
        except BaseException:
            if table_exists(spark, table):
                point_at(spark, table, files)
                drop_table(spark, interim)
            else:
                rename(spark, interim, table)
            raise
    if table_exists(spark, interim):
        rename(spark, interim, table)


def upgrade_in_place(
    spark: SparkSession, source_namespace: str, target_namespace: str, names: list[str] | None = None
) -> DataFrame:
    """Make the tables of a namespace external where they are, and register them in the target namespace.

    Tables are taken in name order up to the first failure; all of the namespace, or those
    named.  One row for each: its name, the types and row counts of both tables, ``status`` and
    ``error``.  A failed table keeps its rows under its own name.  Dropping either
    table later leaves the files to the other.  A second run changes nothing.
    """
    interim = f"_{INTERIM}"
    found = {n.removesuffix(interim) for n in selected_objects(spark, source_namespace, "register", None)}
    if names is not None:
        known = {split_name(n)[-1].lower(): n for n in found}
        missing = [n for n in names if n.lower() not in known]
        if missing:
            raise ValueError(f"objects not found in {source_namespace}: {', '.join(missing)}")
        found = {known[n.lower()] for n in names}
    rows = []
    for source in sorted(found, key=lambda n: split_name(n)[-1]):
        name = split_name(source)[-1]
        target, error = f"{target_namespace}.{name}", None
        try:
            exists = table_exists(spark, target)
            release_files(spark, source)
            files = describe_table(spark, source).location or ""
            if exists:
                taken = describe_table(spark, target)
                if taken.type != "EXTERNAL" or not (inside(taken.location or "", files) and inside(files, taken.location or "")):
                    raise MigrationError(f"Target {target} already exists on other files")
                verify(fresh_table(spark, source), fresh_table(spark, target))
            else:
                outcome = register_table(spark, source, target)
                if outcome.code != SUCCESS:
                    raise MigrationError(outcome.description)
        except Exception as exc:  # reported as a status row
            error = str(exc)
        sides = [
            (describe_table(spark, t).type, fresh_table(spark, t).count()) if table_exists(spark, t) else (None, None)
            for t in (source, target)
        ]
        (source_type, source_rows), (target_type, target_rows) = sides
        rows.append((name, source_type, target_type, source_rows, target_rows, FAILED if error else SUCCESS, error))
        if error:
            break
    return spark.createDataFrame(rows, REPORT)
