"""Files laid out for several filters, and columns paired by their values."""

from collections import Counter

import duckdb
import pytest
from tablemigrate.operators.column_match import column_match
from tablemigrate.session import unique_suffix


@pytest.fixture()
def database(spark, scratch):
    name = f"layout_{unique_suffix()}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_columns_pair_by_values(spark):
    source = spark.sql("""SELECT * FROM VALUES (1, 'a ', array('x', null), null, 5), (2, 'A', array('x'), null, 6),
        (3, null, array(null, 'x'), null, 7), (3, 'a ', null, null, 8) AS t(k, name, list, nothing, gone)""")
    copy = spark.sql("""SELECT * FROM VALUES (array('x', null), 3, 'a', null, '1'), (array('x'), 2, 'A', null, '2'),
        (array(null, 'x'), 3, 'a ', null, '3'), (null, 1, 'a ', null, '3') AS t(c1, c2, c3, c4, c5)""")

    def alike(a, b):
        a, b = (Counter(map(repr, (v for v in x if v is not None))) for x in (a, b))
        return (a & b).total() / (a | b).total()

    names = alike(["a ", "A", None, "a "], ["a", "A", "a ", "a "])
    found = {(r[0], r[1]): r[2] for r in column_match(source, copy).collect()}
    assert found == {
        ("k", "c2"): 1.0, ("list", "c1"): 1.0, ("name", "c3"): names,
        ("gone", None): None, ("nothing", None): None, (None, "c4"): None, (None, "c5"): None,
    }
    assert {r[2] for r in column_match(source.limit(0), copy).collect()} == {None}
