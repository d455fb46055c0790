"""Joins with a side that may or may not be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemigrate.session import cut_lineage

#: Rows of a few numbers that every executor can hold without strain.
SMALL_ROWS = 1_000_000


def counted(df: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """``df``, stored and counted: broadcast if it has at most ``most`` narrow rows.

    Beyond that, Spark joins it as any other table.
    """
    stored = cut_lineage(df)
    return F.broadcast(stored) if stored.count() <= most else stored
