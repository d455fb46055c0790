"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its distinct terms.  Beside a weight, each term has a short vector,
and the products of all pairs of vectors enter the score: an insult may count only beside
the mention of a group, which no sum of single weights can express.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemigrate.llm.labelled import SCORED_BYTES, remainder, training_sample, with_scores
from tablemigrate.llm.words import by_bytes, column, split_words

FOLDS, HELD_OUT = 3, 1
TRAINING_ROWS = 8_000
THRESHOLD = 0.7
#: Standard deviations by which a term's count among toxic documents must differ from its
#: share, for it to have weights.  In long documents the many others would only add noise.
#: A term that is neutral alone has weights if it deviates as much beside a telling one.
LEAST_DEVIATION = 4.0
FACTORS = 4
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~«»„“”‘’…–—¿¡"


class Machine(NamedTuple):
    terms: np.ndarray  # sorted hashes
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of being toxic, for each text."""
        rows, terms = document_terms(texts, self.terms)
        starts = np.searchsorted(rows, np.arange(len(texts) + 1))
        return sigmoid(self.margin(terms, starts))

    def margin(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        vectors = self.vectors[terms]
        sums = segment_sums(vectors, starts)
        pairs = (sums**2 - segment_sums(vectors**2, starts)).sum(axis=1) / 2
        return self.bias + segment_sums(self.weights[terms], starts) + pairs


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def segment_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values[starts[i]:starts[i + 1]]``; empty segments give 0."""
    total = np.concatenate([np.zeros_like(values[:1], float) if len(values) else np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=float)])
    return total[starts[1:]] - total[starts[:-1]]


def document_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms as (text, term) in order: places in ``known``, or else hashes."""
    starts, codes, distinct = split_words(texts)
    words = np.array([w.strip(EDGES).lower() for w in distinct], object)
    hashes = pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)
    rows = np.repeat(np.arange(len(texts)), np.diff(starts))
    if known is None:
        found = pd.DataFrame({"row": rows, "term": hashes[codes]}).drop_duplicates()
        return found["row"].to_numpy(), found["term"].to_numpy()
    place = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
    there = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
    kept = there[codes]
    pairs = np.unique(rows[kept] * max(1, len(known)) + place[codes[kept]])
    return np.divmod(pairs, max(1, len(known)))


def telling_beside(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, telling: np.ndarray) -> np.ndarray:
    """Which terms change the share of toxic documents among those with some ``telling`` term.

    The evidence is the log-likelihood ratio, half the square of the deviation where counts are
    large; small counts don't exceed it by chance.  More is asked for the more terms are tried.
    """
    least = LEAST_DEVIATION**2 / 2 + np.log(max(1, telling.sum()))
    chosen = np.flatnonzero(telling[terms])
    chosen = chosen[np.argsort(terms[chosen], kind="stable")]
    cuts = np.flatnonzero(np.diff(terms[chosen])) + 1
    beside = np.split(rows[chosen], cuts) if len(chosen) else []
    # One document adds at most the logarithm of their number, so rarer terms cannot reach it.
    tried = ~telling & (np.bincount(terms, minlength=len(telling)) * np.log(max(2, len(labels))) >= least)
    kept, size = tried[terms], tried.sum()
    rows, terms = rows[kept], (np.cumsum(tried) - 1)[terms[kept]]
    starts, found = np.searchsorted(rows, np.arange(len(labels) + 1)), np.zeros(size, bool)
    for docs in beside:
        lengths = starts[docs + 1] - starts[docs]
        at = np.arange(lengths.sum()) + np.repeat(starts[docs] - np.cumsum(lengths) + lengths, lengths)
        both = np.bincount(terms[at], minlength=size)
        toxic = np.bincount(terms[at], np.repeat(labels[docs], lengths), size)
        share = np.clip(labels[docs].mean(), 1e-9, 1 - 1e-9)
        own = np.clip(toxic / np.maximum(both, 1), 1e-9, 1 - 1e-9)
        found |= toxic * np.log(own / share) + (both - toxic) * np.log((1 - own) / (1 - share)) >= least
    result = np.zeros(len(telling), bool)
    result[tried] = found
    return result


def fit(rows: np.ndarray, terms: np.ndarray, labels: np.ndarray, steps: int = 5_000, seed: int = 1) -> Machine:
    """Fit by mini-batch gradient descent with a step of its own for each parameter.

    ``rows`` and ``terms`` name each document's distinct terms, in order of ``rows``.
    Weights shrink towards 0 by a constant, so terms that tell little end at 0.
    """
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    known, terms, counts = np.unique(terms, return_inverse=True, return_counts=True)
    toxic = np.bincount(terms, labels[rows], len(known))
    telling = np.abs(toxic - counts * share) >= LEAST_DEVIATION * np.sqrt(counts * share * (1 - share))
    telling |= telling_beside(rows, terms, labels, telling)
    kept, number = telling[terms], np.cumsum(telling) - 1
    rows, terms, known = rows[kept], number[terms[kept]], known[telling]
    starts = np.searchsorted(rows, np.arange(len(labels) + 1))
    rng = np.random.default_rng(seed)
    params = np.concatenate([np.zeros((len(known), 1)), rng.normal(0, 0.01, (len(known), FACTORS))], axis=1)
    squares, bias = np.full_like(params, 1e-2), float(np.log(share / (1 - share)))
    raised = np.sqrt((1 - share) / share)  # toxic documents are few, and missing one costs more
    batches = max(1, len(labels) // 64)
    for _ in range(-(-steps // batches) if len(known) else 0):
        for some in np.array_split(rng.permutation(len(labels)), batches):
            sizes = starts[some + 1] - starts[some]
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            at = np.arange(cuts[-1]) + np.repeat(starts[some] - cuts[:-1], sizes)
            used = terms[at]
            model = Machine(known, params[:, 0], params[:, 1:], bias)
            error = (sigmoid(model.margin(used, cuts)) - labels[some]) * np.where(labels[some] > 0, raised, 1)
            sums = segment_sums(params[used, 1:], cuts)
            each = np.repeat(np.arange(len(some)), sizes)
            slopes = np.concatenate([np.ones((len(used), 1)), sums[each] - params[used, 1:]], axis=1) * error[each, None]
            mine, place = np.unique(used, return_inverse=True)
            step = np.stack([np.bincount(place, slopes[:, k], len(mine)) for k in range(1 + FACTORS)], axis=1) / len(some)
            squares[mine] += step**2
            rate = 0.3 / np.sqrt(squares[mine])
            moved = params[mine] - rate * step
            params[mine] = np.sign(moved) * np.maximum(0, np.abs(moved) - rate * 1e-5)
            bias -= 0.05 * error.mean()
    return Machine(known, params[:, 0].copy(), params[:, 1:].copy(), bias)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = TRAINING_ROWS) -> Machine:
    """Fit on at most ``most`` labelled documents; their terms are hashed in Spark's tasks."""

    def terms(batches):
        for batch in by_bytes(batches, most=SCORED_BYTES):
            rows, found = document_terms(column(batch, "text"))
            cuts = np.searchsorted(rows, np.arange(batch.num_rows + 1))
            parts = [found[i:j].tobytes() for i, j in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(parts, pa.binary())], ["label", "terms"])

    sample = training_sample(docs, labels, label, most).mapInArrow(terms, "label int, terms binary").toPandas()
    sample = sample.sort_values(["label", "terms"])
    sizes = sample["terms"].map(len).to_numpy(int) // 8
    return fit(
        np.repeat(np.arange(len(sample)), sizes),
        np.frombuffer(b"".join(sample["terms"]), np.uint64),
        sample["label"].to_numpy(float),
    )


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """Score every document, having learnt from the labels of the folds that aren't held out.

    The result has the columns ``keep`` and ``score``, which replaces a column of that name.
    NULL counts as the empty text, repeated rows get equal scores, and an empty table stays empty.
    """
    model = train(docs, labels.where(remainder("doc_id", FOLDS) != HELD_OUT))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_scores(docs, keep, lambda texts: shared.value.score(texts))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, marked where its label was held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, labels, ["doc_id"]).select(
        "doc_id",
        (remainder("doc_id", FOLDS) == HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
