"""Repeated checks of a copy against a count of all rows, and what they read."""

from collections import Counter

from tablemigrate.operators import recheck
from tablemigrate.session import unique_suffix

SCHEMA = "id long, word string, tags array<string>"


def differing(source, copy):
    found = {}
    for start in {None if r[0] is None else r[0] // 10 * 10 for r in source + copy}:
        a, b = (Counter(repr(r) for r in rows if (None if r[0] is None else r[0] // 10 * 10) == start) for rows in (source, copy))
        if a != b:
            found[start] = (a.total(), b.total(), (a - b).total(), (b - a).total())
    return found


def test_rechecks_equal_first_checks_and_read_new_files_only(spark, scratch, monkeypatch):
    db = f"recheck_{unique_suffix()}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}'")
    read = []
    original = recheck.rows_of_files
    monkeypatch.setattr(recheck, "rows_of_files", lambda s, t, paths: (read.extend(paths), original(s, t, paths))[1])
    tables = {"source": [], "copy": []}

    def add(name, rows):
        tables[name] += rows
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").saveAsTable(f"{db}.{name}")

    def check(findings="findings"):
        read.clear()
        rows = recheck.check_copy(spark, f"{db}.source", f"{db}.copy", f"{db}.{findings}", "id", 10).collect()
        assert {r[0]: tuple(r)[1:] for r in rows} == differing(tables["source"], tables["copy"])
        return len(read)

    same = [(i, f"w{i}", ["a", None]) for i in range(-15, 40)]
    add("source", [*same, (5, None, ["x"]), (None, "no key", None)])
    add("copy", [*same, (5, "x", None), (-11, "w-11", ["a", None])])
    assert check() == 4  # both files for their sums, and again for what differs
    assert check() == 0
    add("copy", [(5, None, ["x"]), (200, "new", [])])
    assert check() == 1 + 3  # the new file; then the three that hold changed ranges
    add("source", [(200, "new", []), (-11, "w-11", ["a", None])])
    check()

    # A check that stopped before its last row leaves sums that must not count.
    stored = spark.table(f"{db}.findings").where("file_path is not null").limit(3).collect()
    partial = spark.createDataFrame([("stopped", *r[1:]) for r in stored], recheck.FILES_SCHEMA)
    partial.write.saveAsTable(f"{db}.after_stop")
    assert check("after_stop") > 0
    spark.sql(f"DROP DATABASE {db} CASCADE")
