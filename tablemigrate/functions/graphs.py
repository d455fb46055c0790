"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemigrate.session import cut_lineage


def ties(links: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Links (``a``, ``b``) between the named columns of each row, all from one reading of the rows."""
    both = F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs))
    return links.select(F.explode(both).alias("tie")).select("tie.a", "tie.b")


def only_stars(down: DataFrame) -> bool:
    """Whether each node is tied to one smaller node at most, and that one to none."""
    ends = ties(down.withColumn("none", F.lit(None).cast(down.schema["a"].dataType)), ("a", "b"), ("b", "none"))
    tied = ends.groupBy("a").agg(F.count("b").alias("smaller"), F.count("*").alias("n"))
    return tied.agg(F.count_if((F.col("smaller") > 0) & (F.col("n") > 1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node of its component, for all nodes of links (``a``, ``b``).

    Each round ties every node's larger neighbours, then its smaller ones, to the smallest
    node around it, until all components are stars.  That takes few rounds, and no row ever
    holds more than one link.
    """
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    down = cut_lineage(down)
    while not only_stars(down):
        around = ties(down, ("a", "b"), ("b", "a"))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = ties(large.join(least, "a"), ("a", "m"), ("b", "m"))
        down = cut_lineage(small.where("a > b").distinct())
    return down.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        down.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
