import pytest

from tablemigrate.plans import inventory as inv
from tablemigrate.sources.tables import read_raw
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize(
    "job,sql",
    [
        (inv.column_inventory_job, inv.COLUMN_INVENTORY_SQL),
        (inv.inventory_summary_job, inv.INVENTORY_SUMMARY_SQL),
        (inv.format_compatibility_job, inv.FORMAT_COMPATIBILITY_SQL),
        (inv.name_case_mismatches_job, inv.NAME_CASE_MISMATCHES_SQL),
        (inv.table_inventory_job, inv.TABLE_INVENTORY_SQL),
    ],
)
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_table_inventory_rejects_empty_schema_and_unknown_names(spark, sf001):
    objects = read_raw(spark, sf001, "catalog_objects")
    with pytest.raises(ValueError):
        inv.table_inventory(objects, schema="  ")
    with pytest.raises(ValueError):
        inv.table_inventory(objects, schema="sales", names=["no_such_table_xyz"])


def test_lineage_stamps_parse_and_ignore_other_properties(spark):
    import datetime as dt
    from tests.builders import kv, objects

    props = [
        kv("cloned_to", "main.s.t"), kv("cloned_at", "2026-03-04 05:06:07"),
        kv("cloned_by", "ann"), kv("owner_team", "x"), kv("synced_at", "not a time"),
        kv("Cloned_to", "ignored"),
    ]
    df = objects(spark, [dict(object_id=1, object_name="t", properties=props)] * 2)
    got = {r["method"]: r for r in inv.lineage_stamps(df).collect()}
    assert set(got) == {"cloned", "synced"}
    assert got["cloned"]["stamped_at"] == dt.datetime(2026, 3, 4, 5, 6, 7)
    assert got["cloned"]["target_name"] == "main.s.t"
    assert got["synced"]["stamped_at"] is None and got["synced"]["target_name"] is None
