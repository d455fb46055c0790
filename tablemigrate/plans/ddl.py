"""Captured CREATE statements as tables of clauses.

``SHOW CREATE TABLE`` text is split into its name, column list, format,
options, partitioning, clustering, properties, comment and location with one
projection of regular-expression columns.  Clauses are anchored on keywords
at line starts, so column comments and ``DECIMAL(p,s)`` never end a clause,
and parenthesised clauses match balanced parentheses outside quoted text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.functions.text import trim_ws
from tablemigrate.plans.inventory import distinct_objects
from tablemigrate.sources.tables import read_raw

# Quoted SQL text with backslash escapes, and back-quoted identifiers.
_QUOTED = r"'(?:[^'\\]|\\.)*+'"
_BACKQUOTED = r"`[^`]*+`"


def _nested(depth: int) -> str:
    """Regex for text with balanced (), <> and [] up to ``depth`` levels, outside quotes."""
    inner = "(?:" + _QUOTED + "|" + _BACKQUOTED + r"|[^'`()<>\[\]]++)"
    group = inner
    for _ in range(depth):
        group = (
            "(?:"
            + inner
            + r"|\((?:" + group + r")*+\)"
            + r"|<(?:" + group + r")*+>"
            + r"|\[(?:" + group + r")*+\]"
            + ")"
        )
    return group


_GROUP = _nested(4)

# Text between balanced parentheses (the content is group 2 of the patterns below).
_PAREN_BODY = r"(\()((?:" + _GROUP + r")*+)(\))"

NAME_PATTERN = (
    r"(?s)^(\s*CREATE\s+(?:OR\s+REPLACE\s+)?(?:TEMPORARY\s+)?(?:EXTERNAL\s+)?(?:TABLE|VIEW)\s+"
    r"(?:IF\s+NOT\s+EXISTS\s+)?)((?:`[^`]*`|[^\s(`])+)"
)
SCHEMA_PATTERN = r"(?s)^(\s*CREATE\b[^\n(]*?\()(.*?)(\)[ \t]*\n(?=(?:USING|AS)(?:\s|$)))"
USING_PATTERN = r"(?m)^(USING[ \t]+)(\S+)"
OPTIONS_PATTERN = r"(?ms)^(OPTIONS\s*)" + _PAREN_BODY
PARTITION_PATTERN = r"(?ms)^(PARTITIONED BY\s*)" + _PAREN_BODY
CLUSTER_PATTERN = r"(?ms)^(CLUSTER BY\s*)" + _PAREN_BODY
PROPERTIES_PATTERN = r"(?ms)^(TBLPROPERTIES\s*)" + _PAREN_BODY
COMMENT_PATTERN = r"(?ms)^(COMMENT[ \t]+')((?:[^'\\]|\\.)*+)(')"
LOCATION_PATTERN = r"(?ms)^(LOCATION[ \t]+')((?:[^'\\]|\\.)*+)(')"

# Clause name, pattern and the group holding its original text span.
CLAUSES = [
    ("full_table_name", NAME_PATTERN, 2),
    ("table_schema", SCHEMA_PATTERN, 2),
    ("using", USING_PATTERN, 2),
    ("options", OPTIONS_PATTERN, 3),
    ("partition_by", PARTITION_PATTERN, 3),
    ("cluster_by", CLUSTER_PATTERN, 3),
    ("table_properties", PROPERTIES_PATTERN, 3),
    ("comment", COMMENT_PATTERN, 2),
    ("location", LOCATION_PATTERN, 2),
]

_JOINED = {"table_schema", "options", "partition_by", "cluster_by", "table_properties"}


def _lines_joined(text: Column) -> Column:
    """Trim every line, drop empty ones and join the rest with one space."""
    lines = F.transform(F.split(text, "\n", -1), trim_ws)
    return F.array_join(F.filter(lines, lambda s: s != ""), " ")


def normalised_ddl(ddl: Column) -> Column:
    """Statement text with CR LF read as LF."""
    return F.replace(ddl, F.lit("\r\n"), F.lit("\n"))


def clause_value(text: Column, name: str, pattern: str, group: int) -> Column:
    raw = F.regexp_extract(text, pattern, group)
    if name == "full_table_name":
        return F.replace(raw, F.lit("`"), F.lit(""))
    if name in _JOINED:
        return _lines_joined(raw)
    if name == "comment":
        return F.replace(raw, F.lit("\\'"), F.lit("'"))
    return raw


def distinct_ddl(ddl_texts: DataFrame) -> DataFrame:
    """One captured statement per object (repeated captures are copies), CR LF read as LF."""
    return ddl_texts.dropDuplicates(["object_id"]).select("object_id", normalised_ddl(F.col("ddl")).alias("ddl"))


def ddl_clauses(ddl_texts: DataFrame) -> DataFrame:
    """One row per object with each clause of its CREATE statement ('' when absent)."""
    d = distinct_ddl(ddl_texts)
    return d.select(
        "object_id", *[clause_value(F.col("ddl"), n, p, g).alias(n) for n, p, g in CLAUSES]
    )


def ddl_clauses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ddl_clauses(read_raw(spark, data_dir, "ddl_texts"))


def ddl_template(ddl_texts: DataFrame) -> DataFrame:
    """Each statement with the text of every non-empty clause replaced by a ``<<clause>>`` token."""
    d = distinct_ddl(ddl_texts)
    text = F.col("ddl")
    out = text
    for name, pattern, group in CLAUSES:
        value = clause_value(text, name, pattern, group)
        if name in ("full_table_name", "using"):
            replacement = "$1<<" + name + ">>"
        elif group == 3:
            replacement = "$1$2<<" + name + ">>$4"
        else:
            replacement = "$1<<" + name + ">>$3"
        out = F.when(value != "", F.regexp_replace(out, pattern, replacement)).otherwise(out)
    return d.select("object_id", out.alias("dynamic_ddl"))


def ddl_template_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ddl_template(read_raw(spark, data_dir, "ddl_texts"))


# --- ddl_inventory_check ---------------------------------------------------------

# Parts of a column list: quoted text, single brackets and commas, and what lies between them.
_PART = _QUOTED + "|" + _BACKQUOTED + r"|[^'`()<>\[\],]++|[()<>\[\],]"
_ITEM_END = "\x01"


def schema_column_names(table_schema: Column) -> Column:
    """First word of each top-level item of a column list, back-quotes removed.

    Brackets are counted, so types may be nested to any depth.
    """

    def read(state: Column, part: Column) -> Column:
        opens, closes = part.isin("(", "<", "["), part.isin(")", ">", "]")
        depth = state["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0)
        outside = F.when((depth > 0) | closes, "").when(part == ",", _ITEM_END).otherwise(part)
        return F.struct(depth.alias("depth"), F.concat(state["text"], outside).alias("text"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    outside = F.aggregate(F.regexp_extract_all(table_schema, F.lit(_PART), 0), start, read)["text"]
    names = F.transform(F.split(outside, _ITEM_END), lambda it: F.regexp_extract(it, r"^\s*(`[^`]*`|[^\s`]+)", 1))
    return F.transform(F.filter(names, lambda n: n != ""), lambda n: F.replace(n, F.lit("`"), F.lit("")))


def _partition_names(partition_by: Column) -> Column:
    parts = F.transform(F.split(partition_by, ","), lambda p: F.lower(F.replace(trim_ws(p), F.lit("`"), F.lit(""))))
    return F.filter(parts, lambda p: p != "")


def ddl_inventory_check(ddl_texts: DataFrame, objects: DataFrame) -> DataFrame:
    """Per object: does the captured DDL agree with the crawl on format, location, columns, partitions?"""
    clauses = ddl_clauses(ddl_texts)
    inv = distinct_objects(objects).select("object_id", "provider", "location", "columns", "partition_columns")
    j = clauses.join(inv.withColumnRenamed("location", "stored_location"), "object_id")
    ddl_names = F.transform(schema_column_names(F.col("table_schema")), lambda n: F.lower(n))
    stored_names = F.transform(F.col("columns"), lambda c: F.lower(c["name"]))
    return j.select(
        "object_id",
        F.lower(F.nullif(F.col("using"), F.lit(""))).eqNullSafe(F.lower(F.nullif(F.col("provider"), F.lit("")))).alias(
            "format_match"
        ),
        F.nullif(F.col("location"), F.lit("")).eqNullSafe(F.nullif(F.col("stored_location"), F.lit(""))).alias(
            "location_match"
        ),
        (ddl_names == stored_names).alias("columns_match"),
        (_partition_names(F.col("partition_by")) == F.transform("partition_columns", lambda p: F.lower(p))).alias(
            "partition_match"
        ),
    )


def ddl_inventory_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ddl_inventory_check(read_raw(spark, data_dir, "ddl_texts"), read_raw(spark, data_dir, "catalog_objects"))
