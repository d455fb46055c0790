"""Uniformly shuffle rows into shards whose sizes differ by one row at most.

Rows are dealt into blocks by a hash.  A communication matrix says how many rows of each
block go to each shard: drawn from the hypergeometric distribution, it has exactly the
numbers that a uniform permutation of all rows would give, and its sums are the exact block
and shard sizes.  Each block is permuted, cut by its row of the matrix and exchanged, and
what arrives is permuted again.

All choices are hashes of row contents, so a task that is run again makes the same ones.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

SHARDS = 16


def hypergeometric(good: int, bad: int, draws: int, rng: np.random.Generator) -> int:
    """How many of ``draws`` from ``good + bad`` are good; exact for numbers of any size.

    Neighbouring probabilities have a simple ratio.  These are summed over twelve standard
    deviations around the mean, beyond which no double-precision number falls.
    """
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    mean = draws * good / total
    width = 12 * math.sqrt(mean * bad / total * (total - draws) / max(1, total - 1)) + 12
    low, high = max(low, int(mean - width)), min(high, int(mean + width))
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k)) - np.log((k + 1) * (bad - draws + k + 1))
    weights = np.cumsum(np.exp((logs := np.concatenate([[0.0], np.cumsum(steps)])) - logs.max()))
    return low + int(np.searchsorted(weights, rng.random() * weights[-1], "right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows of each block for each shard, with both given sums."""
    rng, free, matrix = np.random.default_rng(seed), list(shards), []
    for size in blocks:
        row, rest = [], sum(free)
        for shard, room in enumerate(free):
            rest -= room
            row.append(hypergeometric(room, rest, size, rng))
            size -= row[-1]
            free[shard] -= row[-1]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 1, blocks: int | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Every row is kept, repeated ones too; NULLs and empty texts are values like others.
    Columns named ``shard`` or ``slot`` are replaced.  An empty table stays empty.
    ``blocks`` is the number of source blocks, by default four for each shuffle partition;
    the order depends on it and on ``seed``.
    """
    spark = docs.sparkSession
    blocks = blocks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if not isinstance(f.dataType, MapType)]
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), *hashed).alias("mark"))
    dealt = keyed.withColumn("block", F.pmod("mark", F.lit(blocks)).cast("int"))

    found = {r["block"]: r["count"] for r in dealt.groupBy("block").count().collect()}
    sizes = [found.get(b, 0) for b in range(blocks)]
    total = sum(sizes)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(sizes, room, seed)
    ends = json.dumps(np.cumsum(matrix, axis=1).tolist())
    cuts = spark.range(1).select(F.posexplode(F.from_json(F.lit(ends), "array<array<bigint>>")).alias("block", "ends"))

    inside = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "mark"), "mark")
    cells = -(-blocks // shards)
    sent = (
        dealt.withColumn("rank", F.row_number().over(inside) - 1)
        .join(cuts, "block")
        .select(
            "row",
            F.size(F.filter("ends", lambda end: end <= F.col("rank"))).alias("shard"),
            F.xxhash64(F.lit(seed + 2), "block", "rank").alias("turn"),
        )
        .withColumn("cell", F.pmod("turn", F.lit(cells)).cast("int"))
    )
    # A shard is permuted cell by cell: which cell a row goes to is random, and so is its place there.
    filled = sent.groupBy("shard", "cell").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("cell")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy(F.xxhash64(F.lit(seed + 3), "turn"), "turn"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return (
        sent.join(filled.select("shard", "cell", before.alias("before")), ["shard", "cell"])
        .withColumn("slot", place - 1 + F.col("before"))
        .select(*kept, "shard", "slot")
    )


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 16 shards; give each document's shard, slot, size and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return shuffle_into_shards(docs).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
