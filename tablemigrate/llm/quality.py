"""Quality scores from supervised subword embeddings.

Words and their runs of three and four characters are hashed to learned vectors; a
document's vector is their mean, and a softmax layer over it gives the probabilities.
A word that repeats the one before it is replaced by a sign for that, so stuttering text
looks alike whatever it repeats.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.llm.labelled import SCORED_BYTES, remainder, training_sample, with_scores
from tablemigrate.llm.toxicity import segment_sums, sigmoid
from tablemigrate.llm.words import Words, by_bytes, column, mix, split_words, spread

FOLDS, HELD_OUT = 5, 0
TRAINING_ROWS = 4_000
THRESHOLD = 0.3
BUCKETS = 1 << 16
DIMENSIONS = 8
RUNS = (3, 4)
AGAIN = "\x02again"


class Embeddings(NamedTuple):
    vectors: np.ndarray  # a row for each bucket
    output: np.ndarray  # dimensions by classes
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of good quality.

        With two classes the softmax depends on the difference of two linear outputs, so
        each word's share of it is summed once, however often the word stands there.
        """
        words, starts, buckets = subwords(texts)
        shares = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        sums = segment_sums(shares[buckets], starts)[words.codes]
        counts = np.diff(starts)[words.codes]
        mean = segment_sums(sums, words.starts) / np.maximum(1, segment_sums(counts, words.starts))
        return sigmoid(mean + self.bias[1] - self.bias[0])


def subwords(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The texts' words, and the buckets of each distinct word: of itself and its runs."""
    starts, codes, distinct = split_words(texts)
    first = np.zeros(len(codes) + 1, bool)
    first[starts] = True
    again = np.concatenate([[False], codes[1:] == codes[:-1]])[: len(codes)] & ~first[:-1]
    codes = np.where(again, len(distinct), codes)
    distinct = [*distinct, AGAIN]

    edged = [f"<{w}>" for w in distinct]
    letters = np.frombuffer("".join(edged).encode("utf-32-le"), "<u4").astype(np.uint64)
    ends = np.cumsum([len(w) for w in edged])
    word = np.repeat(np.arange(len(edged)), [len(w) for w in edged])
    # A word's own hash: the sum of its letters' hashes, each tied to its place.
    place = np.arange(len(letters)) - np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0))
    marks = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(letters + (place.astype(np.uint64) << np.uint64(32))))])
    owners, hashes = [np.arange(len(edged))], [mix(marks[ends] - marks[np.concatenate([[0], ends[:-1]])])]
    for size in RUNS:
        run = np.full(max(0, len(letters) - size + 1), size, np.uint64)
        for k in range(size):
            run = mix(run * np.uint64(1_000_003) + letters[k : k + len(run)])
        inside = word[: len(run)] == word[size - 1 :][: len(run)]
        owners.append(word[: len(run)][inside])
        hashes.append(run[inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    buckets = (np.concatenate(hashes)[order] % np.uint64(BUCKETS)).astype(np.int64)
    return Words(starts, codes, distinct), np.searchsorted(owner[order], np.arange(len(edged) + 1)), buckets


def fit(counts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 12, seed: int = 1) -> Embeddings:
    """Stochastic gradient descent over documents given as buckets and their shares.

    Both classes weigh the same in total, then the bias is moved to their real shares.
    """
    rng = np.random.default_rng(seed)
    model = Embeddings(rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS, np.zeros((DIMENSIONS, 2)), np.zeros(2))
    totals = np.maximum(1, np.bincount(labels, minlength=2))
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for i in rng.permutation(len(labels)):
            buckets, shares = counts[i]
            mean = shares @ model.vectors[buckets]
            logits = mean @ model.output + model.bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= len(labels) / 2 / totals[labels[i]]
            back = model.output @ error
            model.output[:] -= rate * np.outer(mean, error)
            model.bias[:] -= 0.1 * rate * error
            model.vectors[buckets] -= rate * shares[:, None] * back
    return model._replace(bias=model.bias + np.log(totals / totals.sum()))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAINING_ROWS) -> Embeddings:
    """Fit on at most ``most`` labelled documents; their subwords are counted in Spark's tasks."""

    def count(batches):
        for batch in by_bytes(batches, most=SCORED_BYTES):
            words, starts, buckets = subwords(column(batch, "text"))
            parts = []
            for i, j in zip(words.starts, words.starts[1:], strict=False):
                found, number = np.unique(spread(words.codes[i:j], starts, buckets)[0], return_counts=True)
                parts.append((found.astype(np.uint16).tobytes(), (number / max(1, number.sum())).astype(np.float32).tobytes()))
            columns = [pa.array([p[k] for p in parts], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *columns], ["label", "buckets", "shares"])

    sample = training_sample(docs, labels, label, most).mapInArrow(count, "label int, buckets binary, shares binary")
    sample = sample.toPandas().sort_values(["label", "buckets", "shares"])
    counts = [(np.frombuffer(b, np.uint16), np.frombuffer(s, np.float32)) for b, s in zip(sample["buckets"], sample["shares"], strict=True)]
    return fit(counts, sample["label"].clip(0, 1).to_numpy(int))


def score_quality(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Score every document, having learnt from the labels of the folds that aren't held out.

    The result has the columns ``keep`` and ``score``, which replaces a column of that name.
    NULL counts as the empty text, repeated rows get equal scores, and an empty table stays empty.
    """
    model = train(docs, labels.where(remainder("doc_id", FOLDS) != HELD_OUT))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_scores(docs, keep, lambda texts: shared.value.score(texts))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document, marked where its label was held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(docs, labels, ["doc_id"]).select(
        "doc_id",
        (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
