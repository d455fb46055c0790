"""Building blocks shared by every job that writes a table.

* status rows - one typed row per processed object;
* verification - schema plus row counts (one Spark job for both sides), or
  whole-row content when a count could hide a lossy write;
* provenance stamps - table properties written on the source after a verified write;
* location guards - never write into a non-empty folder or inside the source;
* the verified swap - replace an existing table without ever losing its rows.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections import Counter
from collections.abc import Callable, Generator, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tablemigrate.functions.names import quote_name, split_name, sql_string
from tablemigrate.session import unique_suffix
from tablemigrate.sources.live_catalog import TableInfo, describe_table, table_exists

STATUS_FIELDS = [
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
    "source_table_schema",
    "source_view_text",
]
STATUS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in STATUS_FIELDS])
SUCCESS = "SUCCESS"
FAILED = "FAILED"


class MigrationError(Exception):
    """A migration step refused or failed; the message becomes the status description."""


@dataclass
class Outcome:
    """Result of one object's migration step."""

    source: str
    target: str
    code: str
    description: str = ""
    object_type: str | None = None
    location: str | None = None
    fmt: str | None = None

    def as_row(self) -> dict:
        s, t = split_name(self.source), split_name(self.target) if self.target else []
        return {
            "source_object_type": self.object_type,
            "source_object_full_name": self.source,
            "target_object_full_name": self.target,
            "sync_status_code": self.code,
            "sync_status_description": self.description,
            "sync_command_status_code": self.code,
            "requested_object_name": s[-1] if s else None,
            "source_catalog_name": s[-3] if len(s) >= 3 else None,
            "source_schema_name": s[-2] if len(s) >= 2 else None,
            "target_catalog_name": t[-3] if len(t) >= 3 else None,
            "target_schema_name": t[-2] if len(t) >= 2 else None,
            "table_location": self.location,
            "source_table_format": self.fmt,
            "source_table_schema": None,
            "source_view_text": None,
        }


def status_frame(spark: SparkSession, outcomes: list[Outcome]) -> DataFrame:
    return spark.createDataFrame([tuple(o.as_row()[f] for f in STATUS_FIELDS) for o in outcomes], STATUS_SCHEMA)


def failure(source: str, target: str, exc: BaseException, **kw) -> Outcome:
    text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
    return Outcome(source, target, FAILED, text, **kw)


# --- many objects ----------------------------------------------------------------

#: Objects in flight at once by default: the Spark driver, not the cluster's cores, limits them.
MAX_WORKERS = 32


def run_by_target(
    spark: SparkSession, step: Callable[[Any], Any], items: Iterable, target: Callable[[Any], str], parallelism: int | None = None
) -> list:
    """Results of ``step`` for all items, in their order, from a bounded pool of driver threads.

    Catalog names are case-insensitive: items that share a target run one after another.
    """
    items = list(items)
    groups: dict[str, list[int]] = {}
    for i, item in enumerate(items):
        groups.setdefault(target(item).lower(), []).append(i)
    results: list = [None] * len(items)

    def run(group: list[int]) -> None:
        for i in group:
            results[i] = step(items[i])

    workers = max(1, parallelism or min(MAX_WORKERS, 2 * spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        list(pool.map(run, groups.values()))
    return results


# --- verification ----------------------------------------------------------------


def schema_signature(df: DataFrame) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in df.schema.fields]


def count_rows(tables: list[DataFrame]) -> list[int]:
    """Row counts of one or more DataFrames computed in a single Spark job."""
    sides = [df.selectExpr(f"{i} AS number") for i, df in enumerate(tables)]
    while len(sides) > 1:  # in pairs: in a chain, each union would analyse all before it again
        sides = [a.union(b) for a, b in zip(sides[::2], sides[1::2])] + sides[len(sides) // 2 * 2 :]
    counts = {r["number"]: r["count"] for r in sides[0].groupBy("number").count().collect()}
    return [counts.get(i, 0) for i in range(len(tables))]


def count_both(expected: DataFrame, actual: DataFrame) -> tuple[int, int]:
    """Row counts of two DataFrames computed in a single Spark job."""
    e, a = count_rows([expected, actual])
    return e, a


def fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """A table with the files it has now.

    A session remembers a table's files, so those that another writer added since would be missed.
    """
    spark.catalog.refreshTable(quote_name(name))
    return spark.table(quote_name(name))


def content_difference(expected: DataFrame, actual: DataFrame) -> tuple[int, int]:
    """Rows left over in ``expected - actual`` and ``actual - expected`` as multisets."""
    cols = expected.columns
    mult = (
        expected.select(*cols, F.lit(1).alias("__expected"), F.lit(0).alias("__actual"))
        .unionByName(actual.select(*cols, F.lit(0).alias("__expected"), F.lit(1).alias("__actual")))
        .groupBy(*cols)
        .agg(F.sum("__expected").alias("__expected"), F.sum("__actual").alias("__actual"))
    )
    row = mult.agg(
        F.coalesce(F.sum(F.greatest(F.col("__expected") - F.col("__actual"), F.lit(0))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("__actual") - F.col("__expected"), F.lit(0))), F.lit(0)).alias("extra"),
    ).collect()[0]
    return int(row["missing"]), int(row["extra"])


def check_schema(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Raise unless ``actual`` has ``expected``'s column names and types; return it re-projected."""
    missing_cols = [c for c in expected.columns if c not in actual.columns]
    extra_cols = [c for c in actual.columns if c not in expected.columns]
    if missing_cols or extra_cols:
        raise MigrationError(f"Schema mismatch: missing {missing_cols}, unexpected {extra_cols}")
    if actual.columns != expected.columns:
        actual = actual.select(*expected.columns)
    if schema_signature(expected) != schema_signature(actual):
        raise MigrationError(
            f"Schema mismatch: expected {expected.schema.simpleString()}, found {actual.schema.simpleString()}"
        )
    return actual


def verify(expected: DataFrame, actual: DataFrame, content: bool = False) -> None:
    """Raise unless ``actual`` has ``expected``'s columns and types and the same rows.

    Columns are compared by name and type in ``expected``'s order (a
    partitioned table keeps its partition columns last, so ``actual`` is
    re-projected first).  Then counts, and with ``content`` every row value.
    """
    actual = check_schema(expected, actual)
    if content:
        missing, extra = content_difference(expected, actual)
        if missing or extra:
            raise MigrationError(f"Content mismatch: {missing} rows missing, {extra} rows unexpected")
        return
    e, a = count_both(expected, actual)
    if e != a:
        raise MigrationError(f"Count mismatch: difference {e - a}")


# --- many verified tables ---------------------------------------------------------

#: Pairs of tables whose row counts are compared in one Spark job, at most.
VERIFY_BATCH = 16

#: Steps of one table's migration. They stop at each pair of DataFrames that must have equally many
#: rows, and get a ``MigrationError`` there if the counts differ.
Steps = Generator[tuple[DataFrame, DataFrame], None, Any]


def count_errors(pairs: list[tuple[DataFrame, DataFrame]]) -> list[Exception | None]:
    """What is wrong with the row counts of each pair, from one Spark job.

    If that job fails, the pairs are counted in ever smaller groups, so each keeps its own error.
    """
    try:
        counts = count_rows([df for pair in pairs for df in pair])
    except Exception as exc:
        half = len(pairs) // 2
        return count_errors(pairs[:half]) + count_errors(pairs[half:]) if half else [exc]
    return [
        None if e == a else MigrationError(f"Count mismatch: difference {e - a}") for e, a in zip(counts[::2], counts[1::2])
    ]


def _advance(steps: Steps, error: Exception | None) -> tuple[tuple[DataFrame, DataFrame] | None, Any]:
    """The next pair to count, or None and the result."""
    try:
        return (steps.throw(error) if error else next(steps)), None
    except StopIteration as end:
        return None, end.value


def run_steps(steps: Steps) -> Any:
    """Result of one table's steps, each pair counted in a job of its own."""
    pair, result = _advance(steps, None)
    while pair:
        pair, result = _advance(steps, count_errors([pair])[0])
    return result


def run_verified(
    spark: SparkSession,
    steps: Callable[[Any], Steps],
    items: Iterable,
    target: Callable[[Any], str],
    parallelism: int | None = None,
    batch_size: int = VERIFY_BATCH,
) -> list:
    """Results of the steps of all items, in their order, with row counts compared in batches.

    Each of a bounded pool of driver threads takes up to ``batch_size`` items to
    their next pair of tables and counts these together, instead of in one job
    per table.  Catalog names are case-insensitive: items that share a target
    run one after another.
    """
    items, seen = list(items), Counter()
    turns: list[list[int]] = []
    for i, item in enumerate(items):
        name = target(item).lower()
        if seen[name] == len(turns):
            turns.append([])
        turns[seen[name]].append(i)
        seen[name] += 1
    results: list = [None] * len(items)

    def run(batch: list[int]) -> None:
        running = [(i, steps(items[i]), None) for i in batch]
        while running:
            waiting = []
            for i, own, error in running:
                pair, results[i] = _advance(own, error)
                if pair:
                    waiting.append((i, own, pair))
            errors = count_errors([pair for _, _, pair in waiting]) if waiting else []
            running = [(i, own, error) for (i, own, _), error in zip(waiting, errors)]

    workers = max(1, parallelism or min(MAX_WORKERS, 2 * spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for turn in turns:
            size = max(1, min(batch_size, len(turn) // workers))  # no thread idles for the sake of a full batch
            list(pool.map(run, [turn[k : k + size] for k in range(0, len(turn), size)]))
    return results


# --- stamps ----------------------------------------------------------------------

STAMP_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


_USERS: dict[tuple[str, int], str] = {}


def current_user(spark: SparkSession) -> str:
    """The session's user, asked once per session (it cannot change within one)."""
    key = (spark.sparkContext.applicationId, id(spark))
    if key not in _USERS:
        _USERS[key] = spark.sql("SELECT current_user()").collect()[0][0]
    return _USERS[key]


def stamp_source(spark: SparkSession, source: str, method: str, target: str, target_type: str) -> None:
    """Record provenance on the source table: ``<method>_to/_by/_at/_type`` properties."""
    now = dt.datetime.now(dt.timezone.utc).strftime(STAMP_TIME_FORMAT)
    props = {
        f"{method}_to": target,
        f"{method}_by": current_user(spark),
        f"{method}_at": now,
        f"{method}_type": target_type,
    }
    assignments = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
    spark.sql(f"ALTER TABLE {quote_name(source)} SET TBLPROPERTIES ({assignments})")


# --- locations ---------------------------------------------------------------------


def normalise_location(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("/"):
        p = "file:" + p
    if p.startswith("file:///"):
        p = "file:/" + p[len("file:///"):]
    return p


def inside(child: str, parent: str) -> bool:
    c, p = normalise_location(child), normalise_location(parent)
    return c == p or c.startswith(p + "/")


def holds_files(spark: SparkSession, location: str) -> bool:
    """Whether any data file lies under ``location`` (a missing folder holds none)."""
    try:
        found = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(location)
            .select("path")
            .limit(1)
            .count()
        )
    except AnalysisException:
        return False
    return found > 0


def check_fresh_location(spark: SparkSession, location: str, source: TableInfo | None) -> None:
    if source is not None and source.location and inside(location, source.location):
        raise MigrationError(f"Location {location} equals or lies inside the source location {source.location}")
    if holds_files(spark, location):
        raise MigrationError(f"Location {location} already holds files")


def same_table(spark: SparkSession, one: str, other: str) -> bool:
    """Whether two names mean one table: case and an implied catalog or schema don't matter."""
    implied = [spark.catalog.currentCatalog(), spark.catalog.currentDatabase()]

    def full(name: str) -> list[str]:
        parts = split_name(name)
        return [p.lower() for p in (implied[: 3 - len(parts)] + parts if len(parts) < 3 else parts)]

    return full(one) == full(other)


def tables_on_location(spark: SparkSession, location: str, databases: list[str], exclude: str) -> list[str]:
    """Tables of ``databases`` whose files lie in, or contain, ``location``."""
    users = []
    for db in databases:
        for t in spark.catalog.listTables(db):
            if t.isTemporary or t.tableType == "VIEW":
                continue
            name = f"{db}.{t.name}"
            if same_table(spark, name, exclude):
                continue
            info = describe_table(spark, name)
            if info.location and (inside(info.location, location) or inside(location, info.location)):
                users.append(name)
    return users


# --- partitions ---------------------------------------------------------------------


def repair_partitions(spark: SparkSession, name: str) -> None:
    """Re-sync partition metadata with the table's folders (partitioned tables only)."""
    info = describe_table(spark, name)
    if info.partition_columns:
        spark.sql(f"MSCK REPAIR TABLE {quote_name(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(quote_name(name))


# --- the verified swap ----------------------------------------------------------------


def sibling_name(name: str, suffix: str) -> str:
    parts = split_name(name)
    parts[-1] = f"{parts[-1]}_{suffix}"
    return ".".join(parts)


def rename(spark: SparkSession, old: str, new: str) -> None:
    within = split_name(new)[-2:]  # the session catalog takes no catalog in a new name
    spark.sql(f"ALTER TABLE {quote_name(old)} RENAME TO {quote_name(within)}")
    if describe_table(spark, new).type == "MANAGED":  # files of external tables do not move
        repair_partitions(spark, new)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {quote_name(name)}")


@contextmanager
def swapped_in(spark: SparkSession, final: str, stage: str) -> Iterator[None]:
    """Replace table ``final`` by the verified table ``stage`` without losing rows.

    The old table is renamed to a backup (and its partitions re-synced, as a
    rename moves a managed table's folder), the stage takes the final name
    and is verified again under it by the ``with`` block, and only then is the
    backup dropped.  On any failure the backup gets its name back, so ``final``
    stays readable.
    """
    backup = sibling_name(final, f"backup_{unique_suffix()}")
    had_old = table_exists(spark, final)
    try:
        if had_old:
            rename(spark, final, backup)
        rename(spark, stage, final)
        yield
    except BaseException:
        if had_old and table_exists(spark, backup):
            if table_exists(spark, final):
                rename(spark, final, stage)
            rename(spark, backup, final)
        raise
    if had_old:
        drop_table(spark, backup)


def swap_in(spark: SparkSession, final: str, stage: str, check: Callable[[str], None]) -> None:
    """Replace table ``final`` by ``stage``, if ``check`` finds it right under that name."""
    with swapped_in(spark, final, stage):
        check(final)
