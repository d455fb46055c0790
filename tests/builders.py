"""Builders of small input tables for tests, filling unspecified fields with defaults."""

from __future__ import annotations

import datetime as dt

from tablemigrate.sources import tables as T

OBJECT_DEFAULTS = dict(
    crawled_at=dt.datetime(2026, 1, 1),
    catalog_name="legacy",
    schema_name="s",
    object_type="MANAGED",
    provider="parquet",
    location=None,
    owner="owner",
    comment=None,
    view_text=None,
    partition_columns=[],
    cluster_columns=[],
    options=[],
    properties=[],
    columns=[],
    created_at=dt.datetime(2020, 1, 1),
)


def kv(key, value):
    return {"key": key, "value": value}


def col(name, data_type="int", nullable=True, comment=None):
    return {"name": name, "data_type": data_type, "nullable": nullable, "comment": comment}


def objects(spark, rows):
    full = []
    for r in rows:
        d = dict(OBJECT_DEFAULTS)
        d.update(r)
        full.append(tuple(d.get(f.name) for f in T.CATALOG_OBJECTS.fields))
    return spark.createDataFrame(full, T.CATALOG_OBJECTS)


def frame(spark, schema, rows):
    """Rows given as dicts (missing keys are NULL) in a DataFrame of ``schema``."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
