"""Token ids in files of compressed bit or byte planes.

Ids are cut into blocks of a fixed number.  Of each block, byte (or bit) ``k`` of every id
is stored together as plane ``k``: high planes are nearly constant and almost vanish under
zstandard.  A file is::

    MAGIC | plane | plane | ... | index (zstandard over JSON) | index length, 8 bytes | MAGIC

The index lists each block's offset, number of ids and plane lengths, and the documents
with their numbers of ids, so a reader can fetch any block, or any document, by itself.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemigrate.llm.storage import locate, new_file, new_folder
from tablemigrate.llm.tokens import default_tokenizer, encoder
from tablemigrate.llm.words import by_bytes, column
from tablemigrate.session import unique_suffix

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 18
END_ID = 2
#: Documents are handed on once so many ids are gathered.
BATCH_IDS = 1 << 21


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Transpose unsigned 32-bit ids into 4 byte planes or 32 bit planes."""
    table = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        table = np.packbits(np.unpackbits(table, axis=1, bitorder="little"), axis=0)
    return [np.ascontiguousarray(plane).tobytes() for plane in table.T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of ``to_planes``; the number of planes tells their kind."""
    table = np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        table = np.packbits(np.unpackbits(table, axis=0, count=count), axis=1, bitorder="little")
    return np.ascontiguousarray(table).view("<u4").ravel()


class PlaneWriter:
    """Writes ids to an open stream, block by block; holds at most one block and one batch."""

    def __init__(self, out, block_ids: int = BLOCK_IDS, bits: bool = False):
        self.out, self.block_ids, self.bits = out, block_ids, bits
        self.pack = zstandard.ZstdCompressor(level=1)
        self.at, self.rest = out.write(MAGIC) or len(MAGIC), np.zeros(0, np.uint32)
        self.blocks: list[dict] = []
        self.keys: list[int | None] = []
        self.counts: list[int] = []

    def add(self, keys: list, counts: list[int], ids: np.ndarray) -> None:
        self.keys += keys
        self.counts += counts
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) - len(ids) % self.block_ids
        for i in range(0, whole, self.block_ids):
            self._block(ids[i : i + self.block_ids])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        planes = [self.pack.compress(p) for p in to_planes(ids, self.bits)]
        self.blocks.append({"at": self.at, "ids": len(ids), "planes": [len(p) for p in planes]})
        self.at += sum(map(len, planes))
        self.out.write(b"".join(planes))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        index = {"blocks": self.blocks, "documents": self.keys, "counts": self.counts}
        packed = self.pack.compress(json.dumps(index).encode())
        self.out.write(packed + len(packed).to_bytes(8, "little") + MAGIC)


def read_index(file) -> dict:
    """The index of an open file; refuses a file that is cut short or of another kind."""
    size = file.size()
    file.seek(max(0, size - 16))
    tail = file.read(16)
    if tail[8:] != MAGIC:
        raise ValueError("not a complete file of token planes")
    length = int.from_bytes(tail[:8], "little")
    file.seek(size - 16 - length)
    return json.loads(zstandard.ZstdDecompressor().decompress(file.read(length)))


def read_block(file, block: dict) -> np.ndarray:
    """The ids of one block of the index."""
    file.seek(block["at"])
    unpack = zstandard.ZstdDecompressor()
    return from_planes([unpack.decompress(file.read(n)) for n in block["planes"]], block["ids"])


def read_documents(file) -> Iterator[tuple[list, list[int], np.ndarray]]:
    """Runs of whole documents in file order: keys, counts, and their ids in one array."""
    index = read_index(file)
    blocks, held, first, total = iter(index["blocks"]), [np.zeros(0, np.uint32)], 0, 0
    for i, n in enumerate(index["counts"], 1):
        total += n
        if total >= BATCH_IDS or i == len(index["counts"]):
            while sum(map(len, held)) < total:
                held.append(read_block(file, next(blocks)))
            ids = np.concatenate(held)
            yield index["documents"][first:i], index["counts"][first:i], ids[:total]
            held, first, total = [ids[total:]], i, 0


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, bits: bool = False) -> DataFrame:
    """Encode ``text`` whole and write the ids in ascending ``doc_id`` order.

    Each task writes one file, a range of ``doc_id``.  NULL texts count as empty; every
    document ends with ``end_id``; rows with a NULL ``doc_id`` come first; repeated rows are
    kept.  Returns the list of files: ``file``, ``number`` (ascending with ``doc_id``),
    ``ids`` and ``documents``.  Running it writes the files, so run it once.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number, writer = TaskContext.get().partitionId(), None
        name = f"{folder}/{number:06d}-{unique_suffix()}.planes"
        with new_file(name) as out:
            writer = PlaneWriter(out, bits=bits)
            for batch in by_bytes(batches):
                ids, begins = encoder(tokenizer).encode(column(batch, "text"))
                ids = np.insert(ids, begins[1:], end_id)
                writer.add(batch.column("doc_id").to_pylist(), (np.diff(begins) + 1).tolist(), ids)
            writer.close()
        yield pa.RecordBatch.from_pydict(
            {"file": [name], "number": [number], "ids": [sum(writer.counts)], "documents": [len(writer.counts)]}
        )

    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ranged.mapInArrow(write, "file string, number long, ids long, documents long")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of a list of files: ``doc_id``, ``start`` (ids before it in all files),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, path = locate(row["file"])
            with system.open_input_file(path) as file:
                start = row["start"]
                for keys, counts, ids in read_documents(file):
                    ends = np.cumsum([0, *counts])
                    data = pa.py_buffer(ids.astype("<u4").tobytes())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys, pa.int64()),
                            pa.array(start + ends[:-1]),
                            pa.array(np.diff(ends)),
                            pa.Array.from_buffers(
                                pa.binary(), len(counts), [None, pa.py_buffer((ends * 4).astype(np.int32)), data]
                            ),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    start += int(ends[-1])

    before = F.sum("ids").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return placed.repartition(max(1, files.count()), "file").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents, then read the files back and give each document's
    place, number of ids and checksum."""
    folder = new_folder(spark, "token-planes")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, folder, default_tokenizer()).write.parquet(f"{folder}/files")
    back = read_token_files(spark.read.parquet(f"{folder}/files"))
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
