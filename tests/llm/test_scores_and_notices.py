"""Classifiers on documents held out from training, license notices, and rows out of the ordinary."""

import random

import numpy as np
from pyspark.sql import functions as F

from tablemigrate.llm.labelled import remainder, with_scores
from tablemigrate.llm.licenses import NOTICES, find_notices, license_texts
from tablemigrate.llm.quality import score_quality
from tablemigrate.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, score string, label string"
ODD = [(None, "a b", "x", "y"), (1001, None, None, None), (1002, "", "", ""), (1003, "ab " * 50_000, "x", "y"), (1003, "ab " * 50_000, "x", "y")]


def made_up_documents(mark):
    """Made-up texts of random words; every fourth holds ``mark`` and has label 1."""
    rng = random.Random(5)
    rows = []
    for key in range(600):
        words = [f"word{rng.randrange(60)}" for _ in range(20)]
        if key % 4 == 0:
            words[rng.randrange(20)] = mark
        rows.append((key, " ".join(words), "x", "y"))
    return rows


def check(spark, score, column, folds, held_out):
    docs = spark.createDataFrame(made_up_documents("glorp") + ODD, SCHEMA)
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias(column))
    labels = labels.unionByName(spark.createDataFrame([(None, 1), (3, None)], f"doc_id long, {column} int"))
    scored = score(docs, labels, ["doc_id"]).withColumn("fold", remainder("doc_id", folds)).collect()
    assert len(scored) == 605 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.fold == held_out and r.doc_id is not None and r.doc_id < 600]
    ranked = sorted(held, key=lambda r: -r.score)
    positive = sum(r.doc_id % 4 == 0 for r in held)
    assert positive and sum(r.doc_id % 4 == 0 for r in ranked[:positive]) >= 0.95 * positive
    empty = score(docs.where("false"), labels, ["doc_id"])
    assert empty.count() == 0


def test_toxicity_of_held_out_documents(spark):
    check(spark, score_toxicity, "toxic", 3, 1)


def test_quality_of_held_out_documents(spark):
    check(spark, score_quality, "quality", 5, 0)


def test_notices_are_found_with_changed_words(spark):
    notice = NOTICES[3][1]
    changed = notice.replace("free of charge", "wholly free of charge")
    rows = [(1, f"some code {notice} and more", "", ""), (2, changed, "", ""), (3, "permission to enter is granted", "", "")]
    found = find_notices(spark.createDataFrame(rows + ODD, SCHEMA)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "MIT")} and len(found) == 2
    first = next(r for r in found if r.doc_id == 1)
    assert (first.coverage, first.first_word, first.last_word) == (1.0, 2, 1 + len(notice.split()))


def test_variants_of_licenses_are_told_apart(spark):
    gnu = "the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = dict(license_texts())
    expected = {
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        f"You can redistribute it and/or modify it under {gnu.format('Affero ', 3)}": "AGPL-3.0-or-later",
        f"You can redistribute it and/or modify it under {gnu.format('Lesser ', 2.1)}": "LGPL-2.1-or-later",
        f"You can redistribute it and/or modify it under {gnu.format('', 2)}": "GPL-2.0-or-later",
        f"You can redistribute it and/or modify it under {gnu.format('', 3)}": "GPL-3.0-or-later",
        "Released under the Unheard-of License": None,
    } | {f"Some project. Copyright 2020 Its Authors. {text} End": name for name, text in texts.items()}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = {}
    for row in find_notices(docs).collect():
        found.setdefault(row.doc_id, []).append(row.license)
    assert {k: found.get(k) for k in range(len(expected))} == {k: n and [n] for k, n in enumerate(expected.values())}


def test_texts_are_scored_a_megabyte_at_a_time(spark):
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), 50_000).alias("text"))
    sizes = with_scores(docs, ["doc_id"], lambda texts: np.full(len(texts), sum(map(len, texts.to_pylist())))).collect()
    assert len(sizes) == 40 and max(r.score for r in sizes) <= 1 << 20
