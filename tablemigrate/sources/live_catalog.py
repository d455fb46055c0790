"""Descriptions of live catalog tables, read from ``DESCRIBE TABLE EXTENDED ... AS JSON``.

Catalog reads always run on the Spark driver: they are metadata calls, one per
object, and never touch table rows.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException

from tablemigrate.functions.names import quote_name


@dataclass
class TableInfo:
    """What a migration needs to know about one catalog table or view."""

    name: str
    type: str
    provider: str | None
    location: str | None
    partition_columns: list[str] = field(default_factory=list)
    cluster_columns: list[str] = field(default_factory=list)
    comment: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    options: dict[str, str] = field(default_factory=dict)
    view_text: str | None = None

    @property
    def is_view(self) -> bool:
        return self.type == "VIEW"


def describe_table(spark: SparkSession, name: str) -> TableInfo:
    """Describe table ``name``; raises if it does not exist."""
    raw = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)} AS JSON").collect()[0][0]
    d = json.loads(raw)
    return TableInfo(
        name=name,
        type=d.get("type", ""),
        provider=d.get("provider"),
        location=d.get("location"),
        partition_columns=list(d.get("partition_columns") or []),
        cluster_columns=list(d.get("clustering_columns") or d.get("cluster_columns") or []),
        comment=d.get("comment"),
        properties=dict(d.get("table_properties") or {}),
        options=dict(d.get("storage_properties") or {}),
        view_text=d.get("view_text"),
    )


def table_exists(spark: SparkSession, name: str) -> bool:
    try:
        return spark.catalog.tableExists(quote_name(name))
    except AnalysisException:
        return False


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Persistent tables and views of ``database`` (temporary views left out), sorted by code point."""
    names = [
        f"{database}.{t.name}"
        for t in spark.catalog.listTables(database)
        if not t.isTemporary
    ]
    return sorted(names)


def list_user_functions(spark: SparkSession, database: str) -> list[str]:
    """Persistent user functions of ``database``, sorted by code point."""
    rows = spark.sql(f"SHOW USER FUNCTIONS IN {quote_name(database)}").collect()
    names = []
    for r in rows:
        name = r[0]
        if "." not in name:
            name = f"{database}.{name}"
        names.append(".".join(name.split(".")[-2:]))
    return sorted(set(names))


def describe_function(spark: SparkSession, name: str) -> dict[str, str]:
    """Labelled fields of ``DESCRIBE FUNCTION EXTENDED``, with the usage JSON of SQL functions merged in."""
    fields: dict[str, str] = {}
    for row in spark.sql(f"DESCRIBE FUNCTION EXTENDED {quote_name(name)}").collect():
        line = row[0]
        label, _, value = line.partition(":")
        if label == "Usage" and value.strip().startswith("{"):
            fields.update(json.loads(value.strip()))
        elif label and value and label not in fields:
            fields[label.strip()] = value.strip()
    return fields
