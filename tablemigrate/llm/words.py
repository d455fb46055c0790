"""Vectorised handling of many texts as runs of words.

Texts arrive in Arrow batches.  A batch is split once, each distinct word is worked on
once, and what was found for it is spread over all places where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; the arrays made of them take many times as much.
BATCH_BYTES = 3 << 20


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``, as rows of ``distinct``."""

    starts: np.ndarray
    codes: np.ndarray
    distinct: list[str]


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column of a batch, with NULL as the empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def by_bytes(batches: Iterable[pa.RecordBatch], name: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of one longer text.

    Spark cuts batches by rows, so a few long texts could fill a worker's memory.
    Parts are copies: some Arrow functions misread views of a longer column.
    Memory that Arrow freed but kept for later is given back after each batch.
    """

    def part(batch: pa.RecordBatch, first: int, end: int) -> pa.RecordBatch:
        return batch if end - first == batch.num_rows else batch.take(pa.array(np.arange(first, end)))

    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(name)), 0)).astype(np.int64)
        first, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if held and held + size > most:
                yield part(batch, first, row)
                first, held = row, 0
            held += size
        if first < batch.num_rows:
            yield part(batch, first, batch.num_rows)
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split texts at the six ASCII white-space characters; empty texts have no words."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    starts = np.asarray(parts.offsets).astype(np.int64)
    coded = parts.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
    codes, distinct = np.asarray(coded.indices), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    starts = starts - starts[0]
    if "" in distinct:
        real = codes != distinct.index("")
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
    return Words(starts, codes, distinct)


def spread(codes: np.ndarray, starts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[starts[c]:starts[c + 1]]`` for each code; also where each one begins."""
    lengths = np.diff(starts)[codes]
    begins = np.concatenate([[0], np.cumsum(lengths)])
    index = np.arange(begins[-1]) + np.repeat(starts[codes] - begins[:-1], lengths)
    return values[index], begins


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
