"""Find license notices in documents, also when words were added, dropped or changed.

Runs of three words are hashed, and of each two neighbouring hashes the smaller one is kept
as a fingerprint; a run of four equal words always shares one.  An inverted index of the
notices' fingerprints picks the places to look at, where an alignment within a narrow band
counts the matched words.  Long texts are looked for in parts, which are then put together.

Licenses differ from their variants in a word or a number.  So these must be the same in a
notice and where it was found, whatever share of the other words is.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablemigrate.llm.words import by_bytes, column, mix, split_words, spread

RUN = 3
BAND = 4
LEAST_COVERAGE = 0.8
#: Words of a part of a long text; parts of texts are looked at where two fingerprints agree.
PART = 40
#: Words that tell licenses apart.
NAMES = (
    "apache mit gnu gpl lgpl agpl lesser library affero bsd isc mpl mozilla epl eclipse bsl boost zlib artistic gfdl "
    "unlicense cc0 0bsd creative cc nd sa nc noderivatives noderivs derivatives derivs sharealike alike noncommercial commercial"
).split()
#: Words that tell versions apart, in short notices; long texts number their sections with them.
VERSIONS = "1 2 3 4 5 v1 v2 v3 v4 gplv2 gplv3 lgplv2 lgplv3 agplv3 only later newer".split()
#: Public notices, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or any later version"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
]


def gnu_notices() -> Iterator[tuple[str, str]]:
    """Headers of the GNU licenses, for one version only, for later ones too, and without saying which."""
    known = [("GPL", "", "1"), ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library ", "2"), ("LGPL", "Lesser ", "2.1")]
    for short, kind, version in [*known, ("LGPL", "Lesser ", "3"), ("AGPL", "Affero ", "3")]:
        name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        full = f"GNU {kind}General Public License"
        terms = f"under the terms of the {full}"
        published = "as published by the Free Software Foundation"
        for later in ("or (at your option) any later version", "or any later version"):
            yield f"{name}-or-later", f"{terms} {published}, either version {version} of the License, {later}"
            yield f"{name}-or-later", f"{terms} {published}; version {version} of the License, {later}"
            yield f"{name}-or-later", f"{terms}, version {version} {later}"
            yield f"{name}-or-later", f"licensed under the {full}, version {version} {later}"
        yield f"{name}-only", f"{terms} {published}; version {version} of the License"
        yield f"{name}-only", f"{terms} {published}, version {version}"
        yield f"{name}-only", f"{terms} version {version} {published}"
        for number in (f"version {version}", f"v{version}"):
            yield f"{name}-or-later", f"licensed under the {full} {number} or later"
            yield f"{name}-only", f"licensed under the {full} {number} only"
            yield name, f"licensed under the {full} {number}"
            yield f"{name}-or-later", f"licensed under the {short} {number} or later"
            yield f"{name}-only", f"licensed under the {short} {number} only"
            yield name, f"licensed under the {short} {number}"


def creative_commons_notices() -> Iterator[tuple[str, str]]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(words[k] for k in kind.split("-"))
        spelt = {full, full.replace("NoDerivatives", "NoDerivs"), re.sub("(?<=[a-z])(?=[A-Z])", " ", full)}
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}"
            for name in sorted(spelt):
                yield f"CC-{kind}-{version}", f"licensed under a Creative Commons {name} {version} License"
                yield f"CC-{kind}-{version}", f"licensed under the Creative Commons {name} {version} International License"


def other_notices() -> Iterator[tuple[str, str]]:
    for license, name in [
        ("Apache-2.0", "Apache License 2.0"),
        ("MIT", "MIT License"),
        ("BSD-2-Clause", "BSD 2-Clause License"),
        ("BSD-3-Clause", "BSD 3-Clause License"),
        ("ISC", "ISC License"),
        ("MPL-1.1", "Mozilla Public License, Version 1.1"),
        ("MPL-2.0", "Mozilla Public License, Version 2.0"),
        ("EPL-1.0", "Eclipse Public License 1.0"),
        ("EPL-2.0", "Eclipse Public License 2.0"),
        ("BSL-1.0", "Boost Software License, Version 1.0"),
        ("Zlib", "zlib License"),
        ("CC0-1.0", "CC0 1.0 Universal"),
        ("Unlicense", "Unlicense"),
    ]:
        yield license, f"Licensed under the {name}"
        yield license, f"under the terms of the {name}"
    yield "CC0-1.0", "has waived all copyright and related or neighboring rights to this work"
    yield "CC0-1.0", "have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"
    yield "Unlicense", "This is free and unencumbered software released into the public domain"


def license_texts() -> Iterator[tuple[str, str]]:
    """Whole texts of licenses."""
    for file in sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda f: f.name):
        yield file.name.removesuffix(".txt"), file.read_text("utf-8")


NOTICES += [*gnu_notices(), *creative_commons_notices(), *other_notices()]
NOTICES += [(n, f"SPDX-License-Identifier: {n}") for n in dict.fromkeys(n for n, _ in NOTICES)]
NOTICES += license_texts()


def word_marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words (letters and digits, in lower case), where each text's begin,
    and each word's white-space-separated place in its text."""
    starts, codes, distinct = split_words(texts)
    found = [re.findall(r"[^\W_]+", w.lower()) for w in distinct]
    marks = np.array([int.from_bytes(w.encode()[:8].ljust(8, b"\0"), "little") ^ (hash_rest(w) << 1) for f in found for w in f], np.uint64)
    begins = np.cumsum([0, *map(len, found)])
    marks, at = spread(codes, begins, mix(marks))
    place = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))
    return marks, at[starts], np.repeat(place, np.diff(at))


def hash_rest(word: str) -> int:
    """What the first eight bytes don't tell of a word, in 63 bits."""
    return int.from_bytes(word.encode()[8:], "little") % ((1 << 63) - 25)


def fingerprints(marks: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the runs kept; runs don't cross from text to text."""
    n = max(0, len(marks) - RUN + 1)
    runs = np.zeros(n, np.uint64)
    for k in range(RUN):
        runs = mix(runs * np.uint64(31) + marks[k : k + n])
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    whole = text[:n] == text[RUN - 1 :][:n]
    # A run next to a text's edge has no rival there.
    high = np.where(whole, runs, np.uint64(2**64 - 1))
    before = np.concatenate([[np.uint64(2**64 - 1)], high[:-1]]) if n else high
    after = np.concatenate([high[1:], [np.uint64(2**64 - 1)]]) if n else high
    at = np.flatnonzero(whole & ((runs <= before) | (runs <= after)))
    return at, runs[at]


def align(notice: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order in ``words``, with word ``i`` at ``shift + i``
    give or take the band; also the first and last place used."""
    best: dict[int, tuple[int, int, int]] = {}  # last place used: matched, minus first place, last place
    for i, word in enumerate(notice):
        for j in range(min(len(words) - 1, shift + i + BAND), max(0, shift + i - BAND) - 1, -1):
            if words[j] == word:
                before = max((v for k, v in best.items() if k < j), default=(0, -j, j))
                best[j] = max(best.get(j, (0, 0, 0)), (before[0] + 1, before[1], j))
    matched, first, last = max(best.values(), default=(0, 0, 0))
    return matched, -first, last


def whole_texts(pieces: list[tuple[int, int, int, int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """Matched words, first and last place of each copy of a text with ``length`` words.

    ``pieces`` name the place where the text would begin, the part, its matched words, and
    its first and last place.  Those of one copy agree on the beginning, but for words
    added or dropped on the way.
    """
    pieces = sorted(pieces)
    cuts = [i for i in range(1, len(pieces)) if pieces[i][0] - pieces[i - 1][0] > max(PART // 2, length // 20)]
    for i, j in zip([0, *cuts], [*cuts, len(pieces)], strict=True):
        best: dict[int, tuple[int, int, int]] = {}
        for _, part, *spot in pieces[i:j]:
            best[part] = max(best.get(part, (0, 0, 0)), tuple(spot))
        matched, first, last = zip(*best.values(), strict=True)
        yield sum(matched), min(first), max(last)


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = LEAST_COVERAGE) -> DataFrame:
    """Notices in ``text``: ``doc_id``, ``license``, ``notice`` (its row in ``notices``),
    ``coverage`` (share of its words), ``first_word`` and ``last_word`` (of the document's
    white-space-separated words, from 0).

    Each place yields its best notice only.  NULL, empty and unlicensed texts yield no row,
    rows with a NULL ``doc_id`` keep it, and repeated rows are reported each time.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, begins, _ = word_marks(pa.array([t for _, t in notices]))
        names, versions = (set(word_marks(pa.array([" ".join(w)]))[0].tolist()) for w in (NAMES, VERSIONS))
        lengths = np.diff(begins)
        number = np.maximum(1, lengths // PART)
        owner = np.repeat(np.arange(len(notices)), number)
        parts = np.concatenate([np.linspace(i, j, n, endpoint=False).astype(int) for i, j, n in zip(begins, begins[1:], number)] + [begins[-1:]])
        telling = [names if number[row] > 1 else names | versions for row in owner]
        told = [telling[p] & set(known[parts[p] : parts[p + 1]].tolist()) for p in range(len(owner))]
        index = defaultdict(list)
        for at, run in zip(*fingerprints(known, parts), strict=True):
            part = int(np.searchsorted(parts, at, "right")) - 1
            index[int(run)].append((part, int(at - parts[part])))
        keys = np.sort(np.fromiter(index, np.uint64, len(index)))
        for batch in by_bytes(batches):
            marks, starts, place = word_marks(column(batch, "text"))
            at, runs = fingerprints(marks, starts)
            hit = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, runs), len(keys) - 1)] == runs)
            spots = []
            for i, run in zip(at[hit].tolist(), runs[hit].tolist(), strict=True):
                doc = int(np.searchsorted(starts, i, "right")) - 1
                spots += [(doc, part, i - int(starts[doc]) - offset) for part, offset in index[run]]
            agree = Counter((doc, part) for doc, part, _ in spots)
            looked, found, pieces = set(), defaultdict(list), defaultdict(list)
            for doc, part, shift in spots:
                row = int(owner[part])
                if looked & {(doc, part, shift + k) for k in range(-1, 2)} or (number[row] > 1 and agree[doc, part] < 2):
                    continue
                looked.add((doc, part, shift))
                notice = known[parts[part] : parts[part + 1]]
                low = max(0, shift - BAND)
                words = marks[starts[doc] + low : min(starts[doc + 1], starts[doc] + shift + len(notice) + BAND)]
                matched, first, last = align(notice, words, shift - low)
                if matched < least * len(notice) or telling[part] & set(words[first : last + 1].tolist()) != told[part]:
                    continue
                if number[row] == 1:
                    found[doc].append((matched, matched / len(notice), first + low, last + low, row))
                else:
                    begin = shift - int(parts[part] - begins[row])
                    pieces[doc, row].append((begin, part, matched, first + low, last + low))
            for (doc, row), some in pieces.items():
                for matched, first, last in whole_texts(some, int(lengths[row])):
                    if matched >= least * lengths[row]:
                        found[doc].append((matched, matched / int(lengths[row]), first, last, row))
            rows = []
            for doc, places in found.items():
                taken: list[tuple[int, int]] = []
                for _, coverage, first, last, row in sorted(places, reverse=True):
                    if all(last < a or first > b for a, b in taken):
                        taken.append((first, last))
                        spot = place[[starts[doc] + first, starts[doc] + last]].tolist()
                        rows.append((doc, notices[row][0], row, coverage, *spot))
            cols = list(zip(*rows, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()).take(pa.array(cols[0], pa.int64()))]
                + [pa.array(c, t) for c, t in zip(cols[1:], [pa.string(), pa.int32(), pa.float64(), pa.int64(), pa.int64()], strict=True)],
                ["doc_id", "license", "notice", "coverage", "first_word", "last_word"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, notice int, coverage double, first_word long, last_word long"
    )


def licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with coverage and place."""
    return find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
