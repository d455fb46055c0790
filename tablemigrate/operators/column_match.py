"""Which column of a copy holds which source column, told by their values alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns less alike than this are not paired.
LEAST_SIMILARITY = 0.5
EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def exact_text(field: T.StructField) -> Column:
    """A text that differs for different values; NULL for NULL."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.AtomicType):
        return value.cast("string")
    return F.when(value.isNotNull(), F.to_json(F.struct(value.alias("v")), {**EXACT_TIMES, "ignoreNullFields": "false"}))


def value_counts(df: DataFrame, name: str) -> DataFrame:
    """Occurrences of each value (a 128-bit hash, with its type) in each column, NULLs left out."""
    cells = [
        F.struct(F.lit(f.name).alias(name), F.lit(f.dataType.simpleString()).alias("type"), exact_text(f).alias("text"))
        for f in df.schema.fields
    ]
    filled = df.select(F.inline(F.array(*cells))).where("text is not null")
    keys = [name, "type", F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2")]
    return filled.groupBy(*keys).agg(F.count("*").alias(f"{name}_n"))


def filled_cells(df: DataFrame) -> dict[str, int]:
    counts = df.agg(*[F.count(f"`{c}`").alias(str(i)) for i, c in enumerate(df.columns)]).first()
    return dict(zip(df.columns, counts, strict=True))


def column_match(source: DataFrame, copy: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``source_column``, ``copy_column`` and ``similarity``, one row for each pair or single column.

    Similarity compares how often each value occurs on either side: the sum of the smaller
    counts, divided by that of the larger ones.  Columns of different types are never alike.
    The most similar columns pair first, ties by name, and each column pairs once.  Columns
    that hold only NULLs, or an empty table's, stay single.
    """
    both = value_counts(source, "source_column").join(value_counts(copy, "copy_column"), ["type", "h1", "h2"])
    common = both.groupBy("source_column", "copy_column").agg(F.sum(F.least("source_column_n", "copy_column_n")).alias("n"))
    sizes, copy_sizes = filled_cells(source), filled_cells(copy)
    # There are no more rows here than pairs of columns.
    alike = [(r["n"] / (sizes[r[0]] + copy_sizes[r[1]] - r["n"]), r[0], r[1]) for r in common.collect()]
    left, right, found = set(source.columns), set(copy.columns), []
    for similarity, one, other in sorted(alike, key=lambda x: (-x[0], x[1], x[2])):
        if similarity >= least and one in left and other in right:
            found.append((one, other, similarity))
            left.remove(one)
            right.remove(other)
    found += [(one, None, None) for one in sorted(left)] + [(None, other, None) for other in sorted(right)]
    return source.sparkSession.createDataFrame(found, "source_column string, copy_column string, similarity double")
