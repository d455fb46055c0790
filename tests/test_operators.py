"""Behaviour of the writing operators on small tables built here, including odd rows."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from tablemigrate.operators.run import migrate_schema
from tablemigrate.operators.tables import FAILED, SUCCESS, MigrationError, swap_in
from tablemigrate.sources import loaders
from tablemigrate.sources.live_catalog import table_exists
from tablemigrate.sources.tables import ENTRIES, SYNC_STATUS_LOG
from tests.builders import frame

BASE = dict(
    entry_id=1, account_code="ACC-1", entity_code="E1", posted_at=dt.datetime(2026, 1, 1, 0, 0, 0, 123456),
    value_date=dt.date(2026, 1, 1), amount=Decimal("10.00"), currency="EUR", memo=" padded ", tags=["a", "a"],
    batch_id=1,
)

# Odd rows made up for the tests: NULLs, '' versus NULL, repeated rows, a reused key,
# quotes and line breaks, non-ASCII text.
ODD_ROWS = [
    BASE,
    BASE,
    dict(BASE, entry_id=2, memo="", amount=None, tags=[]),
    dict(BASE, entry_id=2, memo=None, value_date=dt.date(2026, 1, 2)),
    dict(BASE, entry_id=3, memo='say "hi",\nnext line', currency="usd", tags=["x", None]),
    dict(BASE, entry_id=4, memo="Łódź 東京", posted_at=dt.datetime(2026, 1, 2, 3, 4, 5, 999999),
         value_date=dt.date(2026, 1, 2)),
]


def rows(df):
    return sorted((tuple(r) for r in df.select(*ENTRIES.names).collect()), key=repr)


@pytest.fixture()
def ns(spark, scratch):
    token = uuid.uuid4().hex[:8]
    made = {}

    def db(name):
        full = f"t_{token}_{name}"
        if full not in made:
            spark.sql(f"CREATE DATABASE {full} LOCATION '{scratch}/{full}.db'")
            made[full] = True
        return full

    db.root = scratch
    return db


@pytest.fixture()
def source(spark, ns):
    name = f"{ns('src')}.entries"
    frame(spark, ENTRIES, ODD_ROWS).write.format("parquet").saveAsTable(name)
    return name


def test_swap_rolls_back_when_the_final_check_fails(spark, ns, source):
    final = f"{ns('dst')}.final"
    spark.table(source).limit(2).write.saveAsTable(final)
    stage = f"{ns('dst')}.stage"
    spark.table(source).write.saveAsTable(stage)

    def failing_check(name):
        raise MigrationError("injected failure")

    with pytest.raises(MigrationError):
        swap_in(spark, final, stage, failing_check)
    assert spark.table(final).count() == 2
    assert spark.table(stage).count() == len(ODD_ROWS)


def test_run_stops_at_first_failure_and_keeps_earlier_targets(spark, ns, source):
    src_db, dst_db = ns("runsrc"), ns("rundst")
    for name in ("a_first", "b_second", "c_third"):
        spark.table(source).write.saveAsTable(f"{src_db}.{name}")
    spark.range(1).write.saveAsTable(f"{dst_db}.b_second_stage_blocker")
    spark.sql(f"CREATE VIEW {dst_db}.b_second AS SELECT 1 AS x")
    report = migrate_schema(spark, src_db, dst_db, "register").collect()
    assert [r["object_seq"] for r in report] == [1, 2]
    assert [r["sync_status_code"] for r in report] == [SUCCESS, FAILED]
    assert table_exists(spark, f"{dst_db}.a_first") and not table_exists(spark, f"{dst_db}.c_third")
    full = migrate_schema(spark, src_db, ns("rundst2"), "clone", fail_fast=False).collect()
    assert [r["sync_status_code"] for r in full] == [SUCCESS] * 3


def test_run_recreates_functions_that_read_the_target(spark, ns, source):
    src, dst = source.rsplit(".", 1)[0], ns("fn_dst")
    table = source.rsplit(".", 1)[1]
    spark.createDataFrame([(1,)], "entry_id long").write.saveAsTable(f"{dst}.{table}")
    spark.sql(f"CREATE FUNCTION {src}.entries() RETURNS BIGINT COMMENT 'made up' RETURN (SELECT count(*) FROM {source})")
    spark.sql(f"CREATE FUNCTION {src}.twice(x INT COMMENT 'a number') RETURNS INT RETURN 2 * x")
    for _ in range(2):
        report = migrate_schema(spark, src, dst, "function").collect()
        assert [(r.source_object_type, r.target_object_full_name, r.sync_status_code) for r in report] == [
            ("FUNCTION", f"{dst}.entries", SUCCESS), ("FUNCTION", f"{dst}.twice", SUCCESS)], report
    assert tuple(spark.sql(f"SELECT {src}.entries() > 1, {dst}.entries(), {dst}.twice(4)").first()) == (True, 1, 8)


def test_status_log_load_quarantines_and_is_idempotent(spark, ns):
    t0 = dt.datetime(2026, 1, 1)
    ok = dict(status_id=1, run_id=1, run_strategy="clone", object_seq=1, started_at=t0,
              finished_at=t0 + dt.timedelta(minutes=1), logged_at=t0 + dt.timedelta(minutes=2),
              source_object_full_name="legacy.s.t", target_object_full_name="main.s.t",
              sync_status_code="SUCCESS", requested_object_name="t", source_catalog_name="legacy",
              source_schema_name="s", target_catalog_name="main", target_schema_name="s")
    delivery = frame(spark, SYNC_STATUS_LOG, [
        ok, ok,
        dict(ok, status_id=2, sync_status_code="MAYBE"),
        dict(ok, status_id=3, finished_at=t0 - dt.timedelta(minutes=1)),
        dict(ok, status_id=4, sync_status_code=None),
        dict(ok, status_id=5, sync_status_code=None, finished_at=None),
    ])
    table, quarantine = f"{ns('state')}.log", f"{ns('state')}.log_quarantine"
    first = sorted(r["status_id"] for r in loaders.load_status_log(spark, delivery, table, quarantine).collect())
    second = sorted(r["status_id"] for r in loaders.load_status_log(spark, delivery, table, quarantine).collect())
    assert first == second == [1, 5]
    reasons = {r["status_id"]: r["quarantine_reason"] for r in spark.table(quarantine).collect()}
    assert reasons == {2: "UNKNOWN_STATUS_CODE", 3: "FINISHED_BEFORE_STARTED", 4: "CODE_AND_FINISH_DISAGREE"}
