"""Check a copy again and again, reading only the files that changed since the last check.

Each data file is read once: the number of its rows and the sums of their hashes are stored
for every range of keys.  Sums over a table's present files tell which ranges differ, and only
the files that hold such a range are read once more, to count what differs.  These counts are
stored with the sums that they belong to, so a range that differs as before is not read again.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.functions.names import quote_name
from tablemigrate.operators.column_match import EXACT_TIMES
from tablemigrate.operators.compare import row_multiplicities
from tablemigrate.operators.copy import as_literal_path, paths_of, rows_of_files
from tablemigrate.operators.tables import fresh_table, sibling_name
from tablemigrate.session import cut_lineage, unique_suffix
from tablemigrate.sources.live_catalog import table_exists

FILE = ["file_path", "file_size", "file_modification_time"]
FILE_FIELDS = [f"_metadata.{name}" for name in FILE]
SUMS = ["row_count", "hash_sum", "other_hash_sum"]
FILES_SCHEMA = """check_id string, file_path string, file_size long, file_modification_time timestamp,
    range_start long, row_count long, hash_sum decimal(38,0), other_hash_sum decimal(38,0)"""
COUNTS = ["source_rows", "target_rows", "only_in_source", "only_in_target"]
BOTH_SUMS = [f"{side}_{name}" for side in ("source", "target") for name in SUMS]


def present_files(spark: SparkSession, table: str) -> DataFrame:
    """Path, size and time of a table's files, listed once and not read."""
    paths = [as_literal_path(unquote(p)) for p in fresh_table(spark, table).inputFiles()]
    if not paths:
        return spark.createDataFrame([], FILES_SCHEMA).select(FILE)
    return cut_lineage(spark.read.format("binaryFile").load(paths).select(FILE_FIELDS))


def rows_in(spark: SparkSession, table: str, files: DataFrame) -> DataFrame:
    return rows_of_files(spark, table, [unquote(p) for p in paths_of(files)])


def stored_sums(spark: SparkSession, findings: str) -> DataFrame:
    """Sums of all files whose check got to store them all."""
    stored = fresh_table(spark, findings)
    done = stored.where("file_path is null").select("check_id")
    return stored.where("file_path is not null").join(done, "check_id", "left_semi").dropDuplicates([*FILE, "range_start"])


def store_sums(spark: SparkSession, table: str, files: DataFrame, findings: str, columns: list[str], start: Column) -> None:
    """Read the files that no earlier check has read, and store their sums by range."""
    new = files.join(stored_sums(spark, findings), FILE, "left_anti")
    if new.isEmpty():
        return
    check = unique_suffix()
    text = F.to_json(F.struct(*columns), {**EXACT_TIMES, "ignoreNullFields": "false"})
    rows = rows_in(spark, table, new).select(*FILE_FIELDS, start.alias("range_start"), text.alias("text"))
    hashes = [F.sum(F.xxhash64("text", F.lit(seed)).cast("decimal(20,0)")).cast("decimal(38,0)") for seed in (0, 1)]
    sums = rows.groupBy(*FILE, "range_start").agg(F.count("*"), *hashes)
    sums.select(F.lit(check), "*").write.insertInto(quote_name(findings))
    # Without this last row, what a stopped check has stored is left aside.
    spark.createDataFrame([(check, *[None] * 7)], FILES_SCHEMA).write.insertInto(quote_name(findings))


def check_copy(spark: SparkSession, source: str, copy: str, findings: str, key: str, width: int = 100) -> DataFrame:
    """The ranges of ``width`` keys whose rows differ between two tables, as multisets.

    Columns: ``range_start`` (a multiple of ``width``), ``source_rows`` and ``target_rows``
    (all rows of the range), ``only_in_source`` and ``only_in_target`` (those left over).
    Rows are compared in the source's columns; the copy may have more.  Rows without a key are
    a range of their own, with a NULL start.

    ``findings`` names a table that this function makes and adds to, and next to it one with
    ``_ranges`` at the end of its name.  Keep both for the next check of the same two tables;
    whoever names them also deletes them.  After a change of the source's columns, or for another
    ``width``, name new ones.
    """
    ranges = sibling_name(findings, "ranges")
    counts_schema = ", ".join(["range_start long", *(f"{c} {'long' if 'count' in c else 'decimal(38,0)'}" for c in BOTH_SUMS), *(f"{c} long" for c in COUNTS)])
    for name, schema in ((findings, FILES_SCHEMA), (ranges, counts_schema)):
        if not table_exists(spark, name):
            spark.createDataFrame([], schema).write.saveAsTable(quote_name(name))

    columns = spark.table(quote_name(source)).columns
    start = F.col(key) - F.pmod(F.col(key), F.lit(width))
    files = {"source": present_files(spark, source), "target": present_files(spark, copy)}
    for side, table in (("source", source), ("target", copy)):
        store_sums(spark, table, files[side], findings, columns, start)
    sums = []
    for side in files:  # only now, so that both sides see the same files of the findings
        held = stored_sums(spark, findings).join(files[side], FILE, "left_semi")
        found = {f"{s}_{c}": F.col(c) if s == side else F.lit(0) for s in ("source", "target") for c in SUMS}
        sums.append(held.select("range_start", *(value.alias(name) for name, value in found.items())))
    totals = sums[0].union(sums[1]).groupBy("range_start").agg(*(F.sum(c).cast("long" if "count" in c else "decimal(38,0)").alias(c) for c in BOTH_SUMS))
    differing = cut_lineage(totals.where(" or ".join(f"source_{c} != target_{c}" for c in SUMS)))

    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"k.{c}")) for c in ["range_start", *BOTH_SUMS]]
    new = cut_lineage(differing.alias("d").join(spark.table(quote_name(ranges)).alias("k"), same, "left_anti"))
    if not new.isEmpty():
        sides = []
        for side, table in (("source", source), ("target", copy)):
            wanted = stored_sums(spark, findings).alias("f").join(new.alias("n"), F.col("f.range_start").eqNullSafe(F.col("n.range_start")), "left_semi")
            rows = rows_in(spark, table, files[side].join(wanted, FILE, "left_semi")).select(columns)
            sides.append(rows.join(new.select("range_start"), start.eqNullSafe(F.col("range_start")), "left_semi"))
        left_over = [F.sum(F.greatest(F.col(a) - F.col(b), F.lit(0))) for a, b in (("source_count", "target_count"), ("target_count", "source_count"))]
        counted = row_multiplicities(*sides).groupBy(start.alias("range_start")).agg(
            F.sum("source_count").alias("source_rows"), F.sum("target_count").alias("target_rows"),
            left_over[0].alias("only_in_source"), left_over[1].alias("only_in_target"),
        )
        joined = new.alias("d").join(counted.alias("c"), F.col("d.range_start").eqNullSafe(F.col("c.range_start")))
        joined.select("d.*", *COUNTS).write.insertInto(quote_name(ranges))
    known = fresh_table(spark, ranges).dropDuplicates(["range_start", *BOTH_SUMS])
    result = known.alias("k").join(differing.alias("d"), same, "left_semi").where("only_in_source + only_in_target > 0")
    return cut_lineage(result.select("range_start", *COUNTS))
