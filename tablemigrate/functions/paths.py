"""Column expressions over storage paths.

Location matching is done by generating the bounded set of ancestor prefixes of
each path and joining on equality, so mount resolution and nesting checks are
equi-joins that Spark can hash-partition, never theta joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_one_trailing_slash(path: Column) -> Column:
    """Remove a single trailing '/' if present."""
    return F.regexp_replace(path, "/$", "")


def slash_prefixes(path: Column) -> Column:
    """Every prefix of ``path`` that is directly followed by a '/' in it.

    ``/mnt/raw/eu/t`` gives ``['', '/mnt', '/mnt/raw', '/mnt/raw/eu']``.  The
    array is as long as the path is deep, so exploding it stays cheap.
    """
    segments = F.split(path, "/", -1)
    n = F.size(segments)
    prefixes = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda k: F.array_join(F.slice(segments, 1, k), "/"),
    )
    return F.when(n > 1, prefixes).otherwise(F.array().cast("array<string>"))


def partition_of_path(path: Column) -> Column:
    """The '/'-joined ``name=value`` segments of a path in path order, NULL when none."""
    kept = F.filter(F.split(path, "/", -1), lambda s: s.rlike("^[^=]+=.*$"))
    return F.when(F.size(kept) > 0, F.array_join(kept, "/"))
