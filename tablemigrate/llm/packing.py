"""Pack documents into as few token sequences of a fixed capacity as possible.

Only the number of pieces of each length matters for the plan, and there are no more
lengths than the capacity, so the plan is made from that table alone, whatever the corpus:

1. lengths over a quarter of the capacity are put into groups of equal numbers of pieces
   and rounded up to the longest of their group;
2. sequences are composed of these few sizes: the largest size left, with those that fill
   it best, as often as the numbers allow;
3. real lengths take the places of the rounded ones, which leaves gaps;
4. the short pieces follow, longest first, each into the tightest gap that holds it.

Steps work on runs of alike sequences, not on single ones.  Pieces then find their place by
their rank among the pieces of equal length.
"""

from __future__ import annotations

import bisect
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemigrate.llm.storage import new_folder
from tablemigrate.llm.tokens import default_tokenizer, encoder
from tablemigrate.llm.words import by_bytes, column

CAPACITY = 2048
END_ID = 0
#: More groups round less; with these, plans stay within a thousandth of the least possible.
GROUPS = 3000
#: Bytes of text encoded at once: less takes more time, as words repeat less, and more takes more memory.
ENCODED_BYTES = 2 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


class Run(NamedTuple):
    """Pieces ``first .. first + count - 1`` of a length go to as many sequences in turn."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


def fill(sizes: list[int], left: dict[int, int], room: int, deep: int = 3) -> list[int]:
    """Up to ``deep`` of the ascending ``sizes`` that fill ``room`` best, no more of any than are left."""
    best: list[int] = []
    at = bisect.bisect_right(sizes, room)
    for size in reversed(sizes[:at]) if deep else ():
        if size * deep <= sum(best):
            break
        if left[size]:
            left[size] -= 1
            found = [size, *fill(sizes[: bisect.bisect_right(sizes, size)], left, room - size, deep - 1)]
            left[size] += 1
            if sum(found) > sum(best):
                best = found
            if sum(best) == room:
                break
    return best


def take(parts: list[list[int]], number: int) -> list[list[int]]:
    """Remove the first ``number`` pieces from a list of [length, pieces]."""
    taken = []
    while number:
        length, there = parts[0]
        taken.append([length, min(there, number)])
        number -= taken[-1][1]
        parts[0][1] -= taken[-1][1]
        if not parts[0][1]:
            parts.pop(0)
    return taken


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Run]:
    """Runs that place every piece, given the number of pieces of each length."""
    runs: list[Run] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: first sequence, number
    used: dict[int, int] = defaultdict(int)
    large = sorted((n for n in counts if n > capacity // 4), reverse=True)
    share = max(1, -(-sum(counts[n] for n in large) // groups))

    stock: dict[int, list[list[int]]] = {}  # rounded size: [length, pieces] of its group
    size, inside = 0, share
    for length in large:
        todo = counts[length]
        while todo:
            if inside == share:
                size, inside = length, 0
            some = min(todo, share - inside)
            stock.setdefault(size, []).append([length, some])
            inside, todo = inside + some, todo - some
    left = {s: sum(n for _, n in parts) for s, parts in stock.items()}

    sequence = 0
    while sizes := sorted(s for s, n in left.items() if n):
        top = sizes[-1]
        left[top] -= 1
        chosen = [top, *fill(sizes, left, capacity - top)]
        left[top] += 1
        times = min(left[s] // chosen.count(s) for s in chosen)
        for s in chosen:
            left[s] -= times
        slots = [take(stock[s], times) for s in chosen]
        while slots[0]:  # as many at a time as have the same real lengths
            alike, offset = min(slot[0][1] for slot in slots), 0
            for slot in slots:
                ((length, _),) = take(slot, alike)
                runs.append(Run(length, used[length], alike, sequence, offset))
                used[length] += alike
                offset += length
            gaps[capacity - offset].append((sequence, alike))
            sequence += alike

    rooms = sorted(gaps)
    for length in sorted((n for n in counts if n <= capacity // 4), reverse=True):
        todo = counts[length]
        while todo:
            i = bisect.bisect_left(rooms, length)
            if i == len(rooms):
                each = capacity // length
                new = -(-todo // each)
                gaps[capacity].append((sequence, new))
                sequence += new
                rooms.append(capacity)
                continue
            room = rooms[i]
            first, number = gaps[room].pop()
            each = min(room // length, todo)
            here = min(number, todo // each)
            for k in range(each):
                runs.append(Run(length, used[length], here, first, capacity - room + k * length))
                used[length] += here
            todo -= each * here
            if here < number:
                gaps[room].append((first + here, number - here))
            if not gaps[room]:
                rooms.pop(i)
            rest = room - each * length
            if rest not in rooms:
                bisect.insort(rooms, rest)
            gaps[rest].append((first, here))
    return runs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Ids of whole documents, each ended by ``end_id``, those over ``capacity`` cut.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` and ``ids`` (little-endian unsigned 32-bit integers).  A NULL
    or empty text is one piece that holds the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, most=ENCODED_BYTES):
            ids, begins = encoder(tokenizer).encode(column(batch, "text"))
            ids = np.insert(ids, begins[1:], end_id).astype("<u4")
            begins = begins + np.arange(len(begins))
            number = -(-np.diff(begins) // capacity)
            row = np.repeat(np.arange(len(number)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            start = piece * capacity
            at = begins[row] + start
            length = np.minimum(capacity, begins[row + 1] - at)
            data = ids.tobytes()
            parts = [data[i : i + n] for i, n in zip((at * 4).tolist(), (length * 4).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()).take(pa.array(row)),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([*map(zlib.crc32, parts)], pa.int64()),
                    pa.array(parts, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` is read several times and should be a stored table.  Its other columns must
    not be named ``share``, ``before`` or ``rank``.  Pieces of one length are ranked in as
    many shares as there are shuffle partitions, so a length that most of them have, as
    full pieces do, is no single task's work.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in pieces.columns if c != "length"]
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(*others), F.lit(shares)))
    counts = dealt.groupBy("length", "share").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    ranked = dealt.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "share").orderBy(*others)) - 1
    ).join(counts.select("length", "share", before.alias("before")), ["length", "share"])

    totals = {r["length"]: r["count"] for r in counts.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    runs = np.array(sorted(plan(totals, capacity, groups)), np.int64).reshape(-1, 5)
    table = spark.sparkContext.broadcast(runs)
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = table.value
        # Length and rank as one number, since runs are sorted by both.
        step = int(runs[:, 1].max(initial=0)) + int(runs[:, 2].max(initial=0)) + 1
        firsts = runs[:, 0] * step + runs[:, 1]
        for batch in batches:
            length, rank = (np.asarray(batch.column(c)).astype(np.int64) for c in ("length", "rank"))
            run = runs[np.searchsorted(firsts, length * step + rank, "right") - 1]
            placed = [pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), *placed], [*names, "sequence_id", "offset"]
            )

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*names, (F.col("rank") + F.col("before")).alias("rank")).mapInArrow(place, schema)


def sequences(placed: DataFrame, pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ``ids``, at most one capacity long."""
    full = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return full.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"])).alias("ids")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode, cut and place all documents; the ids stay in a table in the shared folder."""
    table = new_folder(spark, "token-pieces")
    token_pieces(docs, tokenizer or default_tokenizer()).write.option("compression", "zstd").parquet(table)
    return place_pieces(spark.read.parquet(table).drop("ids"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    return pack_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
