"""Managed tables that become external ones on the same files."""

from __future__ import annotations

import os
import uuid

import pytest

from tablemigrate.operators import ownership
from tablemigrate.sources.live_catalog import describe_table

# Rows made up for the tests, with NULL and odd partition values.
ROWS = [(1, "a", "x y"), (1, "a", "x y"), (2, None, None), (3, "", "50%/é=1"), (4, "b", "x y"), (5, "c", "2026-01-01")]


@pytest.fixture()
def schemas(spark, scratch):
    names = []
    for side in ("src", "dst"):
        names.append(f"own_{uuid.uuid4().hex[:8]}_{side}")
        spark.sql(f"CREATE DATABASE {names[-1]} LOCATION '{scratch}/{names[-1]}.db'")
    frame = spark.createDataFrame(ROWS, "k int, v string, p string")
    frame.write.saveAsTable(f"{names[0]}.plain")
    frame.withColumn("q", frame.k % 2).write.partitionBy("p", "q").saveAsTable(f"{names[0]}.parts")
    return names


def contents(spark, table):
    spark.catalog.refreshTable(table)
    return sorted(map(repr, spark.table(table).select("k", "v", "p").collect()))


def data_files(folder):
    found = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return {(f, os.stat(f).st_ino, os.stat(f).st_mtime_ns) for f in found}


def test_files_stay_in_place_and_survive_either_table(spark, schemas):
    src, dst = schemas
    folders = {t: describe_table(spark, f"{src}.{t}").location.removeprefix("file:") for t in ("plain", "parts")}
    before, expected = {t: data_files(f) for t, f in folders.items()}, contents(spark, f"{src}.plain")
    report = [tuple(r) for r in ownership.upgrade_in_place(spark, src, dst).collect()]
    assert report == [(t, "EXTERNAL", "EXTERNAL", 6, 6, "SUCCESS", None) for t in ("parts", "plain")]
    assert [tuple(r) for r in ownership.upgrade_in_place(spark, src, dst).collect()] == report
    assert describe_table(spark, f"{src}.parts").partition_columns == ["p", "q"]
    spark.sql(f"DROP TABLE {src}.parts")
    spark.sql(f"DROP TABLE {dst}.plain")
    assert contents(spark, f"{dst}.parts") == contents(spark, f"{src}.plain") == expected
    assert {t: data_files(f) for t, f in folders.items()} == before


@pytest.mark.parametrize("step", ["point_at", "drop_table", "verify"])
@pytest.mark.parametrize("stopped", [True, False])
def test_a_stop_or_failure_loses_nothing(spark, schemas, monkeypatch, step, stopped):
    src, dst = schemas
    expected = contents(spark, f"{src}.parts")
    work = getattr(ownership, step)

    def fail(*args, **kw):
        monkeypatch.setattr(ownership, step, work)
        if step != "verify":
            work(*args, **kw)
        if stopped:  # no clean-up either, as in a process that died
            monkeypatch.setattr(ownership, "point_at", stop)
            monkeypatch.setattr(ownership, "drop_table", stop)
        raise KeyboardInterrupt if stopped else RuntimeError("made up")

    def stop(*args, **kw):
        raise KeyboardInterrupt

    monkeypatch.setattr(ownership, step, fail)
    if stopped:
        with pytest.raises(KeyboardInterrupt):
            ownership.upgrade_in_place(spark, src, dst, ["parts"])
    else:
        (row,) = ownership.upgrade_in_place(spark, src, dst).collect()
        assert row.status == "FAILED" and contents(spark, f"{src}.parts") == expected
    monkeypatch.undo()
    rows = ownership.upgrade_in_place(spark, src, dst, ["parts"]).collect()
    assert [(r.status, r.source_type, r.source_rows, r.target_rows) for r in rows] == [("SUCCESS", "EXTERNAL", 6, 6)], rows
    assert contents(spark, f"{src}.parts") == contents(spark, f"{dst}.parts") == expected
