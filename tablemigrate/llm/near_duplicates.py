"""Link documents whose sets of word shingles are alike, and find the groups they form.

Documents with equal sets are one class from the start.  Each class has a MinHash sample;
bands of it bring candidates together, and an odd sketch, the parity of the sample's
elements in a small bitmap, tells from an exclusive-or how alike two classes are.  A second
bitmap holds the parity of the whole set: it never differs in more bits than the sets in
shingles, so it rules out pairs of short texts without error.  Pairs that pass are confirmed
on the full sets.

A band can hold a great many near copies of one text, so not all of its pairs are compared in
full.  In a few turns, each class outside a band's largest group is compared with one member of
that group, another one in each turn, and of all its bands the member with the nearest sketch
is taken.  That joins nearly all near copies, in work that grows with the number of classes.
All pairs that are still in different groups, and that sizes and sketches allow, are then
compared in full; so no link that could join two groups is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.functions.graphs import connected_components
from tablemigrate.llm.joins import counted
from tablemigrate.llm.storage import new_folder
from tablemigrate.llm.words import by_bytes, column, mix, split_words

SHINGLE = 5
SIMILARITY = 0.8
BAND_ROWS = 5
SKETCH_LONGS = 8
#: Odds of missing a pair that is just alike enough.
MISSES = 1e-5
#: Comparisons with members of the largest groups before the full one.
ROUNDS = 2
#: Members of a band that one task compares with the others.
BLOCK = 1000


def bands_for(similarity: float) -> int:
    """Bands that bring together all but so few pairs of the least similarity."""
    return math.ceil(math.log(MISSES) / math.log(1 - similarity**BAND_ROWS))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and where each text's begin.

    Letters A to Z count as small ones.  A text with fewer words is one shingle.
    """
    starts, codes, distinct = split_words(pc.ascii_lower(texts))
    words = pd.util.hash_array(np.array(distinct, object), categorize=False) if distinct else np.zeros(0, np.uint64)
    marks, lengths = words[codes], np.diff(starts)
    number = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    row = np.repeat(np.arange(len(lengths)), number)
    first = starts[row] + np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    found = np.full(len(row), 7, np.uint64)
    for k in range(size):
        there = first + k < starts[row + 1]
        found = np.where(there, mix(found * np.uint64(31) + marks[np.minimum(first + k, len(marks) - 1)]), found)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(row[new], np.arange(len(lengths) + 1))


def signatures(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``class`` (of equal sets), ``bands`` and ``sketch`` of each text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in by_bytes(batches):
            sets, starts = shingle_sets(column(batch, "text"), size)
            full = np.flatnonzero(np.diff(starts))
            at = starts[full]
            lows = np.stack([np.minimum.reduceat(mix_light(sets, f), at) if len(at) else at.astype(np.uint64) for f in factors], axis=1)
            keys = np.stack([band_key(lows, b) for b in range(bands)], axis=1)
            sums = [np.add.reduceat(mix(sets + np.uint64(k)), at) if len(at) else at.astype(np.uint64) for k in (11, 13)]
            names = np.stack([*sums], axis=1).astype("<u8")

            spots = mix(lows + factors) % np.uint64(64 * SKETCH_LONGS)
            bits = np.zeros((len(full), 64 * SKETCH_LONGS), np.uint8)
            np.bitwise_xor.at(bits, (np.arange(len(full))[:, None], spots.astype(np.int64)), 1)
            sketch = np.packbits(bits, axis=1).view(np.int64)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts)) * 64 * SKETCH_LONGS
            spots = owner + (mix(sets) % np.uint64(64 * SKETCH_LONGS)).astype(np.int64)
            whole = np.bincount(spots, minlength=batch.num_rows * 64 * SKETCH_LONGS).reshape(batch.num_rows, -1) & 1
            sketch = np.hstack([sketch, np.packbits(whole[full].astype(np.uint8), axis=1).view(np.int64)])

            place = np.full(batch.num_rows, -1)
            place[full] = np.arange(len(full))
            take = pa.array(place, mask=place < 0)
            lists = lambda t: pa.ListArray.from_arrays(pa.array(np.arange(len(t) + 1, dtype=np.int32) * t.shape[1]), pa.array(np.ascontiguousarray(t).view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(starts).astype(np.int64)),
                    pa.array([n.tobytes() for n in names], pa.binary()).take(take),
                    lists(keys).take(take),
                    lists(sketch).take(take),
                ],
                ["doc_id", "n_shingles", "class", "bands", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, class binary, bands array<long>, sketch array<long>"
    )


def mix_light(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """Another order of values that are well mixed already."""
    return (values ^ (factor >> np.uint64(7))) * factor


def band_key(lows: np.ndarray, band: int) -> np.ndarray:
    key = np.full(len(lows), band, np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key * np.uint64(31) + lows[:, band * BAND_ROWS + k])
    return key


def distance(first: int) -> Column:
    """Bits in which ``sketch_a`` and ``sketch_b`` differ, in the bitmap that begins at long ``first``."""
    longs = range(first, first + SKETCH_LONGS)
    return sum(F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in longs)


def may_be_alike(similarity: float, samples: int) -> Column:
    """Whether set sizes ``size_a`` and ``size_b`` and the bitmaps allow the similarity.

    Sizes and the bitmap of whole sets never rule out a pair that is alike.  For the bitmap
    of samples, each sample that differs flips two bits; five standard deviations are granted.
    """
    differing = samples * (1 - similarity) + 5 * math.sqrt(samples * similarity * (1 - similarity))
    size = 64 * SKETCH_LONGS
    most = size / 2 * (1 - math.exp(-4 * differing / size)) + 2 * math.sqrt(differing)
    percent = round(100 * similarity)
    sizes = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    sets = (100 + percent) * distance(SKETCH_LONGS) <= (100 - percent) * (F.col("size_a") + F.col("size_b"))
    return sizes & sets & (distance(0) <= most)


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Of pairs (``a``, ``b``), those whose full sets are alike enough."""
    theirs = lambda side: sets.select(F.col("class").alias(side), F.col("shingles").alias(f"set_{side}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - both
    percent = round(100 * similarity)
    return pairs.join(theirs("a"), "a").join(theirs("b"), "b").where(100 * both >= percent * either).select("a", "b")


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest ``doc_id``) and ``kept``.

    A row for each row of ``docs`` (``doc_id``, ``text``).  Texts without words, NULL ones
    among them, are linked with nothing.  Rows without a ``doc_id`` have no component and are
    kept.  Repeated rows get equal results.
    """
    spark, bands = docs.sparkSession, bands_for(similarity)
    folder = new_folder(spark, "near-duplicates")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    signatures(docs, size, bands).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    named = signed.where("doc_id is not null and class is not null")

    # One row for each class and band, then only bands that several classes share.
    classes = named.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    members = classes.select("class", "doc_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members.join(shared, "band").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found, starts = shingle_sets(column(batch, "text"), size)
            lists = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("class"), lists.cast(pa.list_(pa.int64()))], ["class", "shingles"])

    wanted = counted(members.select("class", "doc_id").distinct())
    texts = docs.select("doc_id", "text").join(wanted, "doc_id")
    texts.mapInArrow(full_sets, "class binary, shingles array<long>").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    sketches = named.join(wanted.select("doc_id", "class"), ["doc_id", "class"], "left_semi")
    sketches = sketches.groupBy("class").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    possible = may_be_alike(similarity, bands * BAND_ROWS)

    labels = None
    for turn in range(ROUNDS + 1):
        label = F.col("class")
        current = members.select("class", "band")
        if labels is not None:
            current = current.join(labels, F.col("class") == F.col("node"), "left")
            label = F.coalesce("label", "class")
        current = current.select("class", "band", label.alias("label"))
        order = F.struct(F.xxhash64(F.lit(turn), "class").alias("order"), F.col("class"))
        groups = current.groupBy("band", "label").agg(F.count("*").alias("n"), F.min(order).alias("centre"))
        main = groups.groupBy("band").agg(
            F.max_by(F.struct("label", "centre.class"), F.struct("n", "label")).alias("main"),
            F.count("*").alias("groups"),
            F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"),
        )
        main = main.where("groups > 1").select("band", "blocks", F.col("main.label").alias("main"), F.col("main.class").alias("b"))
        if turn < ROUNDS:
            centres = main.join(sketches.toDF("b", "size_b", "sketch_b"), "b")
            pairs = current.withColumnRenamed("class", "a").join(centres, "band").where("label != main")
            pairs = pairs.join(sketches.toDF("a", "size_a", "sketch_a"), "a").where(possible)
            near = F.min(F.struct(distance(SKETCH_LONGS).alias("distance"), F.col("b"))).alias("near")
            pairs = pairs.groupBy("a").agg(near).select("a", F.col("near.b").alias("b"))
        else:
            mixed = current.join(main.drop("b"), "band").join(sketches, "class")
            block = F.pmod(F.xxhash64("class"), "blocks").cast("int")
            left = mixed.where("label != main").select("band", block, "label", "class", "size", "sketch")
            blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
            right = mixed.select("band", blocks, "label", "class", "size", "sketch")
            left = left.toDF("band", "block", "label_a", "a", "size_a", "sketch_a").repartition(tasks, "band", "block")
            right = right.toDF("band", "block", "label_b", "b", "size_b", "sketch_b").repartition(tasks, "band", "block")
            # Bitmaps are compared where the band is joined, so only possible pairs move on.
            pairs = left.join(right, ["band", "block"]).where((F.col("label_a") != F.col("label_b")) & possible)
            pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = confirmed(pairs, sets, similarity)
        # Groups found before enter as one link for each member, which says all about them.
        labels = connected_components(links if labels is None else links.union(labels.where("node != label")))

    grouped = (
        classes.select("class", "doc_id")
        .join(labels, F.col("class") == F.col("node"))
        .groupBy("label")
        .agg(F.min("doc_id").alias("least"))
    )
    grouped = labels.join(grouped.select("label", "least"), "label").select(F.col("node").alias("class"), "least")
    own = named.groupBy("class").agg(F.min("doc_id").alias("own"))
    found = own.join(grouped, "class", "left").select("class", F.coalesce("least", "own").alias("component"))
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component"))
    result = signed.select("doc_id", "n_shingles", "class").join(found, "class", "left")
    return result.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept"),
    )


def without_duplicates(docs: DataFrame, size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, that with the smallest ``doc_id``.

    Rows are compared by their own texts, so ``doc_id`` may be NULL, repeated, or stand for
    several texts.  Rows without words all stay.
    """
    folder = new_folder(docs.sparkSession, "numbered")
    # Stored, as numbers may change when rows are computed again.
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = docs.sparkSession.read.parquet(folder)
    groups = near_duplicate_groups(numbered.select(F.col("_row").alias("doc_id"), "text"), size, similarity)
    members = numbered.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first._row")
    dropped = counted(numbered.select("_row").join(kept, "_row", "left_anti"))
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are 85 percent alike or more."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 0.85)
