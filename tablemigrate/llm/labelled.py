"""What text classifiers share: a bounded training sample, and scores for all documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tablemigrate.llm.words import by_bytes, column

#: Bytes of text that are scored or hashed at once; many tasks share a machine's memory.
SCORED_BYTES = 1 << 20


def remainder(key: str, number: int) -> Column:
    """A document's fold: the checksum of its key as text, modulo ``number``; 0 without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % number, F.lit(0)).cast("int")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` of at most ``most`` labelled documents, chosen by a hash of ``doc_id``.

    Rows without a key, label or text are left out; of several labels for one document the
    largest counts.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def with_scores(docs: DataFrame, keep: list[str], score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The columns ``keep`` and ``score`` of every row's whole ``text``; NULL counts as empty."""
    keep = [c for c in keep if c.lower() != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, most=SCORED_BYTES):
            scores = pa.array(score(column(batch, "text")).astype(float))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), scores], [*keep, "score"])

    schema = StructType([docs.schema[c] for c in keep]).add("score", DoubleType())
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)
