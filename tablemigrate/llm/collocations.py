"""Phrases whose words belong together, from counts kept in weighted acyclic automata.

A phrase can only be frequent if its parts are, so the texts are read three times: for words,
for pairs of frequent words, and for longer phrases made of frequent pairs.  Each shard of
text sorts its phrases into an automaton that shares their beginnings and has a count at each
end.  Spark deals these out by ranges of beginnings, and each range's automata are united,
adding their counts.  The counts of a phrase's parts come from the ranges that hold them,
where the parts asked for are composed with the automaton.

Words are known by 64-bit marks made of their letters and language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemigrate.llm.storage import new_folder
from tablemigrate.llm.words import by_bytes, column, mix

LONGEST = 4
LEAST_COUNT = 30
#: A phrase is dropped if a longer one around it has this share of its count, in percent.
SWALLOWED = 80
TOP = 2_000
NO_LANGUAGE = "und"
SPACES = b"\x20\x09"
PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
#: Size of the sets that rule out rare words and pairs.  When one fills up, more rare phrases
#: are counted, and the result stays the same.
BITS = 1 << 26
#: Phrases in one shard's automaton, and about as many in one range.
SHARD = 1_000_000
#: Bytes of text whose words or phrases are listed at once.
LISTED_BYTES = 1 << 20
AUTOMATON = "part int, automaton binary"


class Marked(NamedTuple):
    """The words of a batch: a mark, the number of its piece, and its text and place in it."""

    marks: np.ndarray
    pieces: np.ndarray
    rows: np.ndarray
    text: bytes
    starts: np.ndarray
    ends: np.ndarray


@functools.cache
def byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: its kind (0 space, 1 letter, 2 end of a piece), small form, and hash."""
    kind, small = np.ones(256, np.uint8), np.arange(256, dtype=np.uint8)
    kind[list(SPACES)], kind[list(PIECE_ENDS)] = 0, 2
    small[ord("A") : ord("Z") + 1] += 32
    return kind, small, mix(small.astype(np.uint64) + np.uint64(1))


@functools.lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``2 ** bits`` powers of an odd number and of its inverse, modulo ``2 ** 64``."""
    base = 0x9E3779B97F4A7C15
    both = (np.full(1 << bits, b % 2**64, np.uint64) for b in (base, pow(base, -1, 2**64)))
    return tuple(np.cumprod(b, dtype=np.uint64) for b in both)


def mark_words(batch: pa.RecordBatch) -> Marked:
    """Hash all words of a batch (``lang``, ``text``) at once, by differences of one running sum."""
    texts = pa.concat_arrays([column(batch, "text")])
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8, offsets[-1] - offsets[0], offsets[0]) if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kinds, small, hashes = byte_tables()
    kind = kinds[raw]
    # A text's first and last bytes are edges of words, whatever stands in the next text.
    inside = kind == 1
    before, after = np.concatenate([[False], inside])[: len(raw)], np.concatenate([inside[1:], [False]])[: len(raw)]
    filled = np.flatnonzero(np.diff(offsets))
    before[offsets[filled]] = after[offsets[filled + 1] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    power, inverse = powers(max(20, int(len(raw)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes[raw] * power[: len(raw)], dtype=np.uint64)])
    rows = np.searchsorted(offsets, starts, "right") - 1
    langs = batch.column("lang").cast(pa.string()).fill_null(NO_LANGUAGE).dictionary_encode()
    names = np.array(langs.dictionary.to_pylist(), object)
    salts = pd.util.hash_array(names, categorize=False)[np.asarray(langs.indices)] if len(names) else np.zeros(0, np.uint64)
    marks = np.maximum(mix((sums[ends] - sums[starts]) * inverse[starts] + salts[rows]), np.uint64(1))
    return Marked(marks, np.cumsum(kind == 2)[starts] + rows, rows, small[raw].tobytes(), starts, ends)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``mark`` and ``n`` (occurrences) of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, most=LISTED_BYTES):
            words = mark_words(batch)
            marks, first, n = np.unique(words.marks, return_index=True, return_counts=True)
            spans = zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)
            texts = pa.array([words.text[i:j] for i, j in spans], pa.binary()).cast(pa.string())
            langs = batch.column("lang").cast(pa.string()).fill_null(NO_LANGUAGE).take(pa.array(words.rows[first]))
            yield pa.RecordBatch.from_arrays([langs, texts, pa.array(marks.view(np.int64)), pa.array(n)], ["lang", "word", "mark", "n"])

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, word string, mark long, n long")
    return counted.groupBy("lang", "word", "mark").agg(F.sum("n").alias("n"))


def bit_set(df: DataFrame, name: str) -> np.ndarray:
    """A set of ``BITS`` bits with those of all values of a column, whatever their number."""
    place = f"pmod({name}, {BITS}L)"
    longs = df.groupBy(F.expr(f"cast({place} div 64 as int)").alias("at"))
    found = longs.agg(F.expr(f"bit_or(shiftleft(1L, cast({place} % 64 as int)))").alias("bits")).toPandas()
    bits = np.zeros(BITS // 64, np.int64)
    bits[found["at"].to_numpy(int)] = found["bits"].to_numpy(np.int64)
    return bits.view(np.uint8)


def holds(bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which marks are in a set of bits, and maybe a few more."""
    place = marks & np.uint64(BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def pair_marks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(31) + second)


def phrases_at(words: Marked, frequent: np.ndarray, pairs: np.ndarray | None) -> np.ndarray:
    """The phrase that begins at each word, as a row of marks that ends in zeros.

    Without ``pairs``, these are all pairs of frequent words.  With them, phrases go on while
    their pairs are frequent, and each frequent word is a phrase as well.
    """
    marks, known = words.marks, holds(frequent, words.marks)
    tied = known[:-1] & known[1:] & (words.pieces[:-1] == words.pieces[1:])
    if pairs is None:
        at = np.flatnonzero(tied)
        return np.stack([marks[at], marks[at + 1]], axis=1)
    tied &= holds(pairs, pair_marks(marks[:-1], marks[1:]))
    at = np.flatnonzero(tied)
    tied, after = np.concatenate([tied, np.zeros(LONGEST, bool)]), np.concatenate([marks, np.zeros(LONGEST, np.uint64)])
    columns, going = [marks[at]], np.ones(len(at), bool)
    for k in range(1, LONGEST):
        going = going & tied[at + k - 1]
        columns.append(np.where(going, after[at + k], np.uint64(0)))
    single = np.zeros((known.sum(), LONGEST), np.uint64)
    single[:, 0] = marks[known]
    return np.concatenate([np.stack(columns, axis=1), single])


def unite(phrases: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases in order, and the sums of their counts."""
    rows, weights = np.concatenate(phrases), np.concatenate(counts)
    order = np.lexsort(rows.T[::-1])
    rows, weights = rows[order], weights[order]
    new = np.flatnonzero(np.concatenate([np.ones(len(rows[:1]), bool), (rows[1:] != rows[:-1]).any(axis=1)]))
    return rows[new], np.add.reduceat(weights, new) if len(new) else weights


def pack(phrases: np.ndarray, counts: np.ndarray) -> bytes:
    """An automaton of sorted phrases: for each depth, the marks on its arcs and the number of
    phrases through each; counts stand at the ends."""
    new, levels = np.zeros(len(phrases), bool), []
    new[:1] = True
    for marks in phrases.T:
        new[1:] |= marks[1:] != marks[:-1]
        at = np.flatnonzero(new)
        levels += [marks[at].view(np.int64), np.diff(at, append=len(phrases))]
    levels[-1] = counts
    return np.concatenate([[len(levels)], [len(x) for x in levels], *levels]).astype(np.int64).tobytes()


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The phrases and counts of an automaton."""
    values = np.frombuffer(data, np.int64)
    ends = 1 + values[0] + np.cumsum(values[: 1 + values[0]]) - values[0]
    *levels, last, counts = (values[i:j] for i, j in zip(ends, ends[1:], strict=False))
    columns = [np.repeat(marks, through) for marks, through in zip(levels[::2], levels[1::2], strict=True)]
    return np.stack([*columns, last], axis=1).view(np.uint64), counts


def ranges_of(phrases: np.ndarray, ranges: int) -> np.ndarray:
    """The range that holds each phrase: phrases with the same first two words share one."""
    return (pair_marks(phrases[:, 0], phrases[:, 1]) >> np.uint64(32)).astype(np.int64) * ranges >> 32


def automata(docs: DataFrame, ranges: int, frequent: np.ndarray, pairs: np.ndarray | None = None) -> DataFrame:
    """One automaton for each range, with all phrases that occur ``LEAST_COUNT`` times or more."""
    known = docs.sparkSession.sparkContext.broadcast((frequent, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def shard() -> pa.RecordBatch:
            phrases, counts = unite(*zip(*held, strict=True))
            part = ranges_of(phrases, ranges)
            order = np.argsort(part, kind="stable")
            parts, first = np.unique(part[order], return_index=True)
            packed = [pack(phrases[some], counts[some]) for some in np.split(order, first[1:])] if len(parts) else []
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array(packed, pa.binary())], ["part", "automaton"])

        for batch in by_bytes(batches, most=LISTED_BYTES):
            phrases = phrases_at(mark_words(batch), *known.value)
            held.append(unite([phrases], [np.ones(len(phrases), np.int64)]))
            if sum(len(c) for _, c in held) >= SHARD:
                yield shard()
        if held:
            yield shard()

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        phrases, counts = unite(*zip(*map(unpack, group["automaton"]), strict=True))
        found, sums = [phrases[phrases[:, 1] == 0]], [counts[phrases[:, 1] == 0]]
        new = np.ones(len(phrases), bool)
        new[1:] = phrases[1:, 0] != phrases[:-1, 0]
        for k in range(1, phrases.shape[1]):  # a phrase's count is that of all that begin with it
            new[1:] |= phrases[1:, k] != phrases[:-1, k]
            at = np.flatnonzero(new)
            begun = phrases[at] * (np.arange(phrases.shape[1]) <= k).astype(np.uint64)
            real = phrases[at, k] != 0
            found.append(begun[real])
            sums.append(np.add.reduceat(counts, at)[real])
        phrases, counts = unite(found, sums)
        often = counts >= LEAST_COUNT
        return pd.DataFrame({"part": group["part"].iloc[:1], "automaton": [pack(phrases[often], counts[often])]})

    shards = docs.select("lang", "text").mapInArrow(count, AUTOMATON)
    return shards.groupBy("part").applyInPandas(merge, AUTOMATON)


def as_lists(phrases: np.ndarray) -> pa.Array:
    """Phrases as lists of marks, without the zeros at their ends."""
    sizes = (phrases != 0).sum(axis=1)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(phrases[phrases != 0].view(np.int64)))


def unfold(united: DataFrame) -> DataFrame:
    """``phrase`` (marks), ``a`` (its count) and ``pair`` (of its first two words), from two words on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data in (x for batch in batches for x in batch.column("automaton").to_pylist()):
            phrases, counts = unpack(data)
            phrases, counts = phrases[phrases[:, 1] != 0], counts[phrases[:, 1] != 0]
            pairs = pair_marks(phrases[:, 0], phrases[:, 1]).view(np.int64)
            yield pa.RecordBatch.from_arrays([as_lists(phrases), pa.array(counts), pa.array(pairs)], ["phrase", "a", "pair"])

    return united.select("automaton").mapInArrow(run, "phrase array<long>, a long, pair long")


def counts_of(sought: DataFrame, united: DataFrame, ranges: int) -> DataFrame:
    """``phrase`` and ``n``, its count, for phrases that the automata hold."""

    def rows(lists: pd.Series | list) -> np.ndarray:
        found = np.zeros((len(lists), LONGEST), np.int64)
        for row, marks in zip(found, lists, strict=True):
            row[: len(marks)] = marks
        return found.view(np.uint64)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = ranges_of(rows(batch.column("phrase").to_pylist()), ranges)
            yield pa.RecordBatch.from_arrays([batch.column("phrase"), pa.array(part, pa.int32())], ["phrase", "part"])

    def compose(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"phrase": [], "n": []})
        phrases, counts = unpack(held["automaton"].iloc[0])
        # Both are walked in the order of their phrases; only common ones have a count.
        both, place = np.unique(np.concatenate([phrases, rows(asked["phrase"])]), axis=0, return_inverse=True)
        weights = np.zeros(len(both), np.int64)
        weights[place[: len(phrases)]] = counts
        return pd.DataFrame({"phrase": asked["phrase"], "n": weights[place[len(phrases) :]]})

    placed = sought.select("phrase").distinct().mapInArrow(locate, "phrase array<long>, part int")
    return placed.groupBy("part").cogroup(united.groupBy("part")).applyInPandas(compose, "phrase array<long>, n long")


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words for each ``lang``, those that hold together best first.

    ``docs`` has ``lang`` and ``text``.  ``a`` counts a phrase, ``l`` and ``r`` its two parts at
    the cut where they are least tied together, and ``n`` all words of the language.  ``score``
    is two million times ``a``, divided by ``l + r``.  Phrases end at marks of punctuation
    and line ends.  NULL texts count as empty, a NULL language as ``und``, repeated rows
    count each time, and an empty table gives no phrases.
    """
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "collocations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (words.agg(F.sum("n")).first()[0] or 0) // SHARD)
    words = words.where(F.col("n") >= LEAST_COUNT)
    frequent = bit_set(words, "mark")
    # Stored first: uniting and unfolding in one stage would keep two Python workers a task.
    pairs = bit_set(unfold(stored(automata(docs, ranges, frequent), "pairs")), "pair")
    united = stored(automata(docs, ranges, frequent, pairs), "automata")

    phrases = stored(unfold(united).drop("pair"), "phrases")
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut")).select(
        "phrase", "a", "cut", F.expr("slice(phrase, 1, cut)").alias("head"), F.expr("slice(phrase, cut + 1, size(phrase))").alias("rest")
    )
    parts = cuts.select(F.col("head").alias("phrase")).union(cuts.select("rest"))
    counts = stored(counts_of(parts, united, ranges), "parts")
    score = F.expr("cast(2000000 as decimal(20,0)) * a div (cast(l as decimal(20,0)) + r)")
    scored = (
        cuts.join(counts.toDF("head", "l"), "head")
        .join(counts.toDF("rest", "r"), "rest")
        .withColumn("score", score)
        .groupBy("phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
        .select("phrase", "a", "least.l", "least.r", "least.score")
    )
    inner = F.expr("""filter(flatten(transform(sequence(2, size(phrase) - 1),
        k -> transform(sequence(1, size(phrase) - k + 1), i -> slice(phrase, i, k)))), x -> size(x) > 1)""")
    around = phrases.where(F.size("phrase") > 2).select("a", F.explode(inner).alias("phrase"))
    around = around.groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, "phrase", "left").where(f"longer is null or 100 * cast(longer as decimal(20,0)) < {SWALLOWED} * cast(a as decimal(20,0))")

    # Ties are only broken by the phrases' texts, so they are put together for the best ones.
    names = words.select("mark", "lang", "word")
    known = kept.withColumn("mark", F.col("phrase")[0]).join(names.drop("word"), "mark")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    known = known.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= top)
    keys = ["lang", "phrase", "a", "l", "r", "score"]
    spelled = (
        known.select(*keys, F.posexplode("phrase").alias("place", "mark"))
        .join(names.drop("lang"), "mark")
        .groupBy(keys)
        .agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .withColumn("phrase", F.array_join("words.word", " "))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best, over all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
