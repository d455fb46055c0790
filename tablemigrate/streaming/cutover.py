"""Move a table while a stream fills it: copy its rows with the stream's progress, then go on there.

The stream writes every micro-batch as one partition of its table, which a replayed batch
replaces.  So the rows up to the last batch that the checkpoint calls finished are a clean cut,
whatever a stop left behind it.  These rows are copied and verified, then the
checkpoint, and only then is the new table marked as the stream's.  Until that mark stands the
move can be repeated; from then on the stream starts on the new table only.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablemigrate.functions.names import quote_name, sql_string
from tablemigrate.operators.copy import CopySpec, copy_table
from tablemigrate.operators.tables import SUCCESS, MigrationError, Outcome, failure
from tablemigrate.sources.live_catalog import describe_table, table_exists
from tablemigrate.streaming.sinks import BATCH_COLUMN

MOVED_TO = "stream_moved_to"
MOVED_FROM = "stream_moved_from"
CHECKPOINT = "stream_checkpoint"


def write_partition(batch: DataFrame, batch_id: int, table: str) -> None:
    """Store a micro-batch as the partition of its number; a replay replaces it."""
    spark = batch.sparkSession
    if not table_exists(spark, table):
        empty = batch.limit(0).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        empty.write.partitionBy(BATCH_COLUMN).saveAsTable(quote_name(table))
    columns = ", ".join(quote_name([c]) for c in spark.table(quote_name(table)).columns if c != BATCH_COLUMN)
    into = f"INSERT OVERWRITE TABLE {quote_name(table)} PARTITION ({BATCH_COLUMN} = {batch_id})"
    spark.sql(f"{into} SELECT {columns} FROM {{rows}}", rows=batch)


def fill_table(stream: DataFrame, table: str, checkpoint: str | None = None) -> StreamingQuery:
    """Append what has arrived in ``stream`` to ``table``, going on from ``checkpoint``.

    A table that took over a stream remembers its checkpoint; one that handed it over is refused.
    """
    spark = stream.sparkSession
    properties = describe_table(spark, table).properties if table_exists(spark, table) else {}
    if MOVED_TO in properties:
        raise MigrationError(f"The stream of {table} has moved to {properties[MOVED_TO]}")
    checkpoint = properties.get(CHECKPOINT, checkpoint)
    if not checkpoint:
        raise MigrationError(f"{table} has no checkpoint yet, so one must be given")
    return (
        stream.writeStream.foreachBatch(lambda batch, batch_id: write_partition(batch, batch_id, table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", uri) if ":" in uri else f"file://{uri}")


def last_finished_batch(checkpoint: str) -> int:
    """Number of the last batch that the stream has finished; -1 before the first."""
    system, path = locate(checkpoint)
    found = system.get_file_info(fs.FileSelector(f"{path}/commits", allow_not_found=True))
    return max((int(f.base_name) for f in found if f.base_name.isdigit()), default=-1)


def check_stopped(spark: SparkSession, checkpoint: str) -> None:
    """Raise if the stream of a checkpoint runs in this session."""
    system, path = locate(checkpoint)
    with system.open_input_stream(f"{path}/metadata") as file:
        stream = json.loads(file.read())["id"]
    if any(str(query.id) == stream for query in spark.streams.active):
        raise MigrationError(f"The stream of {checkpoint} must be stopped first")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy all files below a folder, each in a task; state can be large."""
    system, path = locate(source)
    files = [f.path for f in system.get_file_info(fs.FileSelector(path, recursive=True)) if f.is_file]
    names = [(f[len(path.rstrip("/")) + 1 :],) for f in files if not f.rpartition("/")[2].startswith(".")]

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (left, here), (right, there) = locate(source), locate(target)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                right.create_dir(f"{there}/{name}".rpartition("/")[0], recursive=True)
                with left.open_input_stream(f"{here}/{name}") as old, right.open_output_stream(f"{there}/{name}") as new:
                    while data := old.read(1 << 22):
                        new.write(data)
            yield batch

    copied = spark.createDataFrame(names, "name string").repartition(max(1, min(len(names), 64)), "name")
    if copied.mapInArrow(copy, "name string").count() != len(names):
        raise MigrationError(f"Not all files of {source} were copied")


def set_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    pairs = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {quote_name(table)} SET TBLPROPERTIES ({pairs})")


def move_stream(spark: SparkSession, source: str, source_checkpoint: str, target: str, target_checkpoint: str) -> Outcome:
    """Copy table ``source`` and the progress of its stopped stream, so that it goes on with ``target``.

    Safe to repeat after a stop at any point: an unfinished move starts again, and a finished
    one only makes sure that the old table is closed.  ``source`` keeps its rows.
    """
    try:
        taken = describe_table(spark, target).properties if table_exists(spark, target) else {}
        if taken.get(MOVED_FROM) != source:
            check_stopped(spark, source_checkpoint)
            finished = f"{BATCH_COLUMN} <= {last_finished_batch(source_checkpoint)}"
            outcome = copy_table(spark, source, target, CopySpec(where=finished))
            if outcome.code != SUCCESS:
                return outcome
            copy_folder(spark, source_checkpoint, target_checkpoint)
            set_properties(spark, target, {MOVED_FROM: source, CHECKPOINT: target_checkpoint})
        set_properties(spark, source, {MOVED_TO: target})
        return Outcome(source, target, SUCCESS, "", "TABLE")
    except Exception as exc:  # reported as a status row
        return failure(source, target, exc, object_type="TABLE")
