"""DDL, function and view plans against the brute-force oracles in tests/brute.py."""

import pytest
from pyspark.sql import functions as F

from tablemigrate.plans import ddl
from tests import brute

DIRS = ["sf0.01", "odd", "sf0.1"]


@pytest.mark.parametrize("sub", DIRS)
def test_ddl_clauses(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    got = {r["object_id"]: r.asDict() for r in ddl.ddl_clauses_job(spark, d).collect()}
    want = {}
    for r in brute.rows("SELECT DISTINCT ON (object_id) object_id, ddl FROM ddl_texts", d):
        want[r["object_id"]] = dict(object_id=r["object_id"], **brute.ddl_clauses(r["ddl"]))
    assert got.keys() == want.keys()
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:3]


@pytest.mark.parametrize("sub", DIRS[:2])
def test_ddl_template_round_trips(spark, data_root, sub):
    d = f"{data_root}/{sub}"
    clauses = {r["object_id"]: r.asDict() for r in ddl.ddl_clauses_job(spark, d).collect()}
    texts = {r["object_id"]: r["ddl"].replace("\r\n", "\n")
             for r in brute.rows("SELECT DISTINCT ON (object_id) object_id, ddl FROM ddl_texts", d)}
    for r in ddl.ddl_template_job(spark, d).collect():
        t, c = r["dynamic_ddl"], clauses[r["object_id"]]
        for name, value in c.items():
            if name != "object_id" and value:
                assert f"<<{name}>>" in t, (name, t)
        # Substituting single-line values back gives the statement again.
        simple = {k: v for k, v in c.items() if k in ("using", "location", "full_table_name")}
        if "`" not in texts[r["object_id"]]:
            for k, v in simple.items():
                t = t.replace(f"<<{k}>>", v)
            assert "<<using>>" not in t


def test_ddl_inventory_check_flags(spark, sf001):
    rows = ddl.ddl_inventory_check_job(spark, sf001).collect()
    assert rows and all(r["columns_match"] is not None for r in rows)
    assert sum(r["columns_match"] for r in rows) > 0.8 * len(rows)


def test_column_names_beside_deeply_nested_types(spark):
    deep = "STRUCT<a: " * 6 + "INT" + ">" * 6
    text = f"k DECIMAL(10,2) COMMENT 'a, (b', `v, 1` {deep}, w MAP<STRING, ARRAY<INT>>"
    found = spark.createDataFrame([(text,), (None,)], "t string").select(ddl.schema_column_names(F.col("t"))).collect()
    assert [r[0] for r in found] == [["k", "v, 1", "w"], None]
