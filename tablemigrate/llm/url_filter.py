"""Allow or block web addresses, by rules for hosts and paths or else by a learned judgement.

The judgement comes from gradient-boosted trees over what an address looks like: its length and
depth, shares of digits, entropy, parameters, and how often its suffix was blocked.  The trees
are fitted on a bounded sample of labelled addresses; suffixes are counted over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tablemigrate.llm.joins import counted
from tablemigrate.llm.toxicity import sigmoid
from tablemigrate.llm.words import by_bytes, column

TRAINING_ROWS = 20_000
THRESHOLD = 0.5
TREES = 80
DEPTH = 3
RATE = 0.3
BINS = 64
#: Suffixes with a smaller share of the labelled addresses count as unknown, so at most as many
#: as the inverse are kept.
LEAST_SUFFIX = 1e-4
#: Addresses with the overall share of blocked ones that each suffix is mixed with.
PRIOR = 20


class Trees(NamedTuple):
    """Complete binary trees: feature and limit of each inner node, and values at the leaves."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    bias: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.bias)
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > limits[node])
            total += leaves[node - len(features)]
        return total


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = TREES) -> Trees:
    """Boost trees on the logistic loss; splits are looked for between ``BINS`` quantiles."""
    inner, share = 2**DEPTH - 1, min(max(labels.mean(), 1e-3), 1 - 1e-3) if len(labels) else 0.5
    model = Trees(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if not len(labels):
        return model
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) for x in rows.T]
    bins = np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T, strict=True)], axis=1)
    total = np.full(len(labels), model.bias)
    for features, limits, leaves in zip(model.features, model.limits, model.leaves, strict=True):
        chance = sigmoid(total)
        slope, bend, node = labels - chance, chance * (1 - chance), np.zeros(len(labels), int)
        for depth in range(DEPTH):
            first, nodes = 2**depth - 1, 2**depth
            best = np.full(nodes, 1e-9)
            for feature, edge in enumerate(edges):
                place = (node - first) * BINS + bins[:, feature]
                left, weight = (np.bincount(place, v, nodes * BINS).reshape(nodes, BINS).cumsum(axis=1) for v in (slope, bend))
                right, rest = left[:, -1:] - left, weight[:, -1:] - weight
                gain = left**2 / (weight + 1) + right**2 / (rest + 1) - left[:, -1:] ** 2 / (weight[:, -1:] + 1)
                cut = gain[:, : len(edge)].argmax(axis=1)
                found = gain[np.arange(nodes), cut]
                better = np.flatnonzero(found > best)
                features[first + better], limits[first + better], best[better] = feature, edge[cut[better]], found[better]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > limits[node])
        sums, weights = (np.bincount(node - inner, v, inner + 1) for v in (slope, bend))
        leaves[:] = RATE * sums / (weights + 1)
        total += leaves[node - inner]
    return model


def with_parts(df: DataFrame) -> DataFrame:
    """Add ``host`` (A to Z in small letters) and ``path`` of ``url``; both are empty without ``://``."""
    rest = F.expr("substring(url, locate('://', url) + 3)")
    there = F.coalesce(F.locate("://", "url") > 0, F.lit(False))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return df.withColumns({"host": F.when(there, host).otherwise(""), "path": F.when(there, path).otherwise("")})


def suffix(host: str = "host") -> Column:
    """The last part of a host's name."""
    return F.substring_index(host, ".", -1)


def features(batch: pa.RecordBatch) -> np.ndarray:
    """What the trees look at, for a batch with ``url``, ``host``, ``path`` and what is known of the suffix."""
    urls, hosts, paths = (column(batch, c) for c in ("url", "host", "path"))

    def count(texts: pa.Array, pattern: str) -> np.ndarray:
        return np.asarray(pc.count_substring_regex(texts, pattern)).astype(float)

    def entropy(texts: pa.Array) -> np.ndarray:
        texts = pa.concat_arrays([texts])
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        sizes = np.diff(offsets)
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        place, n = np.unique(np.repeat(np.arange(len(texts)), sizes) * 256 + raw, return_counts=True)
        share = n / sizes[place // 256]
        return np.bincount(place // 256, -share * np.log2(share), len(texts))

    length, host_length = (np.asarray(pc.utf8_length(x)).astype(float) for x in (urls, hosts))
    known = [np.asarray(batch.column(c)).astype(float) for c in ("suffix_blocked", "suffix_share")]
    return np.column_stack(
        [
            length,
            host_length,
            np.asarray(pc.utf8_length(paths)).astype(float),
            count(paths, "/[^/]"),
            count(hosts, r"\."),
            count(hosts, "-"),
            count(urls, "[0-9]") / np.maximum(1, length),
            count(hosts, "[0-9]") / np.maximum(1, host_length),
            count(urls, r"[?&][^=&#]+="),
            count(urls, "%[0-9A-Fa-f]{2}"),
            entropy(hosts),
            entropy(urls),
            *known,
        ]
    )


def suffix_counts(labelled: DataFrame) -> DataFrame:
    """``suffix``, ``suffix_blocked`` (share of its addresses) and ``suffix_share`` (of all addresses)."""
    counts = with_parts(labelled).groupBy(suffix().alias("suffix")).agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    total = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).first()
    number, overall = total["n"] or 1, (total["blocked"] or 0) / (total["n"] or 1)
    return counts.where(F.col("n") >= LEAST_SUFFIX * number).select(
        "suffix",
        ((F.col("blocked") + PRIOR * overall) / (F.col("n") + PRIOR)).alias("suffix_blocked"),
        (F.col("n") / number).alias("suffix_share"),
    )


def rule_for(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` for addresses that some rule fits.

    A rule (``host``, ``path``, ``verdict``) fits its host and all hosts below it, if the path
    begins with the rule's.  The longest wins, and of equally long ones that with the longer host.
    """
    rules = counted(rules.select(F.lower("host").alias("below"), F.col("path").alias("begin"), "verdict").distinct())
    most = rules.agg(F.max(F.size(F.split("below", r"\.")))).first()[0] or 0
    above = F.expr(f"transform(sequence(1, least(size(split(host, '[.]')), {most})), i -> substring_index(host, '.', -i))")
    met = addresses.select("host", "path").distinct().where((F.col("host") != "") & F.lit(most > 0))
    met = met.withColumn("below", F.explode(above)).join(rules, "below").where(F.startswith("path", "begin"))
    rule = F.concat("below", "begin")
    longest = F.struct(F.length(rule), F.length("below"), F.col("verdict"))
    return met.groupBy("host", "path").agg(F.max_by(F.struct(rule.alias("rule"), "verdict"), longest).alias("won")).select(
        "host", "path", "won.*"
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every page, and ``host``, ``path``, ``score``, ``rule`` and ``verdict``.

    ``labelled`` has ``url`` and ``label`` (1: to be blocked); rows with a NULL are left out.  ``verdict``
    is that of the rule, or else ``block`` if ``score``, the chance of label 1, is at least one half.
    NULL and broken addresses have an empty host and path and are judged like the empty
    text; repeated rows get equal results.  Without labels, all is allowed that no rule blocks.
    """
    added = ["host", "path", "score", "rule", "verdict"]
    keep = [c for c in keep if c.lower() not in added]
    labelled = labelled.where("url is not null and label is not null").select("url", F.col("label").cast("int").alias("label"))
    known = counted(suffix_counts(labelled))
    overall = labelled.agg(F.avg("label")).first()[0] or 0.0

    def prepared(df: DataFrame) -> DataFrame:
        found = with_parts(df).withColumn("suffix", suffix()).join(known, "suffix", "left").drop("suffix")
        return found.fillna({"suffix_blocked": overall, "suffix_share": 0.0})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "url"):
            rows = features(batch)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), lists], ["label", "features"])

    sample = labelled.distinct().orderBy(F.xxhash64("url"), "url", "label").limit(TRAINING_ROWS)
    sample = prepared(sample).mapInArrow(measure, "label int, features array<double>").toPandas()
    sample = sample.assign(key=sample["features"].map(tuple)).sort_values(["key", "label"])
    rows = np.stack(sample["features"].to_list()) if len(sample) else np.zeros((0, 1))
    labels = sample["label"].clip(0, 1).to_numpy(float)
    shared = pages.sparkSession.sparkContext.broadcast(fit(rows, labels) if labels.any() else None)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "url"):
            scores = sigmoid(shared.value.margin(features(batch))) if shared.value else np.zeros(batch.num_rows)
            names = [*keep, "host", "path"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(scores)], [*names, "score"])

    asked = prepared(pages.select(*dict.fromkeys([*keep, "url"])))
    schema = StructType([asked.schema[c] for c in [*keep, "host", "path"]]).add("score", DoubleType())
    scored = asked.mapInArrow(score, schema)
    judged = F.when(F.col("score") >= THRESHOLD, "block").otherwise("allow")
    fitting = rule_for(with_parts(pages.select("url")), rules)
    return scored.join(fitting, ["host", "path"], "left").select(
        *keep, "host", "path", "score", "rule", F.coalesce("verdict", judged).alias("verdict")
    )
