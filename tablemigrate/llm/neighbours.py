"""Nearest neighbours by inner product, found by counting collisions of projections.

Vectors are projected onto single random lines, and each line's values are sorted.  A query
opens a window around its own value on every line; a vector that falls into many of these
windows is probably near.  While too few vectors do, all windows are widened, which stands
for hashing anew with wider buckets.  Those with the most collisions are then compared with
the query exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 20
LINES = 128
#: Share of a block's vectors that must collide often enough before widening ends.
VERIFIED = 0.1
#: Share of the lines on which a vector must collide.
COLLISIONS = 0.6
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048


def lines(dimensions: int, seed: int = 1) -> np.ndarray:
    """``LINES`` random directions; as many as there are dimensions are at right angles."""
    rng, found = np.random.default_rng(seed), []
    while sum(map(len, found)) < LINES:
        found.append(np.linalg.qr(rng.normal(size=(dimensions, dimensions)))[0])
    return np.concatenate(found)[:LINES]


def search(queries: np.ndarray, vectors: np.ndarray, longest: float, nearest: int) -> list[np.ndarray]:
    """For each query, the rows of vectors that collide often, at least ``nearest`` if there are.

    One more dimension makes all vectors as long as the longest; then the largest inner
    product is the smallest distance.
    """
    extra = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    lengths = np.linalg.norm(queries, axis=1, keepdims=True)
    across = lines(vectors.shape[1] + 1)
    values = across @ np.column_stack([vectors, extra]).T
    asked = across @ np.column_stack([queries / lengths * longest, np.zeros(len(queries))]).T
    order = np.argsort(values, axis=1)
    ordered = np.take_along_axis(values, order, axis=1)
    ranks = np.empty(order.shape, np.uint16)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.uint16)[None], axis=1)
    least = min(len(vectors), nearest + 1 + int(VERIFIED * len(vectors)))
    found: list[np.ndarray] = [order[0]] * len(queries)
    open_, width, past = np.arange(len(queries)), longest / np.sqrt(vectors.shape[1]), np.empty_like(ranks)
    while len(open_):
        low = np.stack([np.searchsorted(o, a[open_] - width) for o, a in zip(ordered, asked, strict=True)])
        high = np.stack([np.searchsorted(o, a[open_] + width, "right") for o, a in zip(ordered, asked, strict=True)])
        spans, low, wider = (high - low).astype(np.uint16), low.astype(np.uint16), []
        for k, query in enumerate(open_):
            # A rank is in its window if its distance from the start is below the window's length.
            np.subtract(ranks, low[:, k, None], out=past)
            collisions = (past < spans[:, k, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
            near = np.flatnonzero(collisions >= COLLISIONS * LINES)
            if len(near) >= least:
                found[query] = near
            else:
                wider.append(query)
        open_, width = np.array(wider, int), width * 1.1
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product) of the nearest found.

    Both tables have ``vec_id`` and ``embedding``.  Vectors that are NULL, zero, or hold NULL
    or other than finite numbers take no part, and only those of equal length are compared.
    A query's own ``vec_id`` is no candidate; of queries repeated under one ``vec_id`` one is
    asked.  Ties go to the smaller ``vec_id``.

    Blocks of queries meet blocks of vectors, each pair of blocks in a task of bounded size.
    """

    def sound(df: DataFrame) -> DataFrame:
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        df = df.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where("vec_id is not null")
        return df.where(~F.exists("v", bad) & F.exists("v", lambda x: x != 0)).withColumn("size", F.size("v"))

    asked, known = sound(queries).dropDuplicates(["vec_id"]), sound(vectors)
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    facts = known.agg(F.count("*").alias("n"), F.sqrt(F.max(squares)).alias("longest")).first()
    rows, columns = -(-facts["n"] // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    longest = facts["longest"]
    block = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = known.select(F.lit(False).alias("asks"), "vec_id", "v", "size", block(rows, 1).alias("i"), every(columns).alias("j"))
    met = met.unionByName(asked.select(F.lit(True).alias("asks"), "vec_id", "v", "size", block(columns, 2).alias("j"), every(rows).alias("i")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asks = group["asks"].to_numpy()
        ids, all_ = group["vec_id"].to_numpy(), np.stack(group["v"].to_numpy()) if len(group) else np.zeros((0, 1))
        own, mine, found = ids[~asks], all_[~asks], []
        if len(own) and asks.any():
            # Hashing fills blocks unevenly; 16-bit ranks need parts below 65536 rows.
            for part in np.array_split(np.arange(len(own)), -(-len(own) // 60_000)):
                for key, query, near in zip(ids[asks], all_[asks], search(all_[asks], mine[part], longest, nearest), strict=True):
                    near = part[near]
                    near = near[own[near] != key]
                    scores = mine[near] @ query
                    best = np.lexsort((own[near], -scores))[:nearest]
                    found.append(pd.DataFrame({"query_id": key, "vec_id": own[near][best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.groupBy("i", "j", "size")
        .applyInPandas(compare, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
