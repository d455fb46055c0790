"""Groups of spelling variants: words one edit apart, tied to the usual spelling.

The vocabulary's minimal acceptor is composed with a transducer that makes one edit, and with
the acceptor again; what the result accepts are the pairs of words one edit apart.  Before the
edit, both acceptors are in the same state, so enumeration starts from the states that a
beginning of some length leads to, and beginnings can be dealt out to Spark's tasks.  Pairs
that differ within the beginning agree on the end instead, and are found in the same way with
all words reversed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemigrate.llm.storage import new_folder
from tablemigrate.llm.words import by_bytes, column, mix, split_words

SHORTEST = 7
LEAST_COUNT = 2
#: The usual spelling is at least so many times as frequent as its variant.
RATIO = 10
#: Letters that one acceptor is made of at most, unless one beginning has more.
LETTERS = 3_000_000
#: Pairs of states that are followed at once.
FOLLOWED = 2_000_000


def letter_runs(texts: pa.Array) -> pa.Array:
    """The texts with A to Z in small letters, and a space for all but letters up to U+00FF."""
    texts = pa.concat_arrays([texts])
    table = np.full(256, ord(" "), np.uint8)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    out = table[raw]
    accented = np.flatnonzero(raw[:-1] == 0xC3)  # the first of two bytes, for U+00C0 to U+00FF
    out[accented], out[accented + 1] = 0xC3, raw[accented + 1]
    return pa.LargeStringArray.from_buffers(len(texts), texts.buffers()[1], pa.py_buffer(out), None, 0, texts.offset)


def count_words(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``word`` and ``n``, its occurrences in all ``text``, for words of ``shortest`` letters or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            _, codes, distinct = split_words(letter_runs(column(batch, "text")))
            words, n = pa.array(distinct, pa.string()), pa.array(np.bincount(codes, minlength=len(distinct)))
            found = pa.RecordBatch.from_arrays([words, n], ["word", "n"])
            yield found.filter(pc.greater_equal(pc.utf8_length(words), shortest))

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor(NamedTuple):
    """A minimal acyclic acceptor.  Arcs are sorted by state and letter; each knows how many
    words of its state come before those behind it.  Letter 0 ends a word, in state 0."""

    starts: np.ndarray  # the first arc of each state, and the number of arcs
    letters: np.ndarray
    targets: np.ndarray
    skipped: np.ndarray
    keys: np.ndarray  # state and letter in one number


def accept(letters: np.ndarray) -> tuple[Acceptor, list[tuple[np.ndarray, np.ndarray]]]:
    """The acceptor of sorted distinct words, given as rows of letters with zeros behind them.

    Also, for each depth, the first word and the state of each beginning of that length.
    States are alike if the same endings follow, which is judged by a hash of these.
    """
    differs = letters[1:] != letters[:-1]
    shared = np.concatenate([[-1], np.where(differs.any(axis=1), differs.argmax(axis=1), letters.shape[1])])
    firsts = [np.flatnonzero((shared < d) & (letters[:, d - 1] > 0 if d else True)) for d in range(letters.shape[1])]
    size, below = len(letters), np.zeros(len(letters), np.uint64)
    hashes, arcs = [], []
    for depth in reversed(range(letters.shape[1])):
        # Each word's arc from this depth; those that end here lead to the last state.
        at = np.flatnonzero(shared <= depth)
        at = at[(letters[at, depth - 1] > 0) if depth else slice(None)]
        parent = np.searchsorted(firsts[depth], at, "right") - 1
        behind = np.where(letters[at, depth] > 0, below[at], np.uint64(1))
        mine = mix(behind * np.uint64(0x9E3779B97F4A7C15) + letters[at, depth].astype(np.uint64))
        state = np.zeros(len(firsts[depth]), np.uint64)
        np.add.at(state, parent, mine)
        state = np.maximum(mix(state), np.uint64(2))
        arcs.append((state[parent], letters[at, depth], behind, at - firsts[depth][parent]))
        hashes.append(state)
        below = np.zeros(size, np.uint64)
        below[firsts[depth]] = state
    names = np.unique(np.concatenate([[np.uint64(1)], *hashes]))
    states, marks, behind, skipped = (np.concatenate(x) for x in zip(*arcs, strict=True))
    states, behind = np.searchsorted(names, states), np.searchsorted(names, behind)
    keys, one = np.unique(states << 21 | marks, return_index=True)
    starts = np.searchsorted(keys, np.arange(len(names) + 1) << 21)
    places = [(first, np.searchsorted(names, state)) for first, state in zip(firsts, reversed(hashes), strict=True)]
    return Acceptor(starts, marks[one].astype(np.int64), behind[one], skipped[one], keys), places


def arcs_of(acceptor: Acceptor, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All arcs that leave the states, and the place in ``states`` of each."""
    number = acceptor.starts[states + 1] - acceptor.starts[states]
    owner = np.repeat(np.arange(len(states)), number)
    first = np.cumsum(number) - number
    return acceptor.starts[states][owner] + np.arange(len(owner)) - first[owner], owner


def common_endings(acceptor: Acceptor, p: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that both states of a pair accept: the pair, and the word's number in each state."""
    owner, x, y, found = np.arange(len(p)), np.zeros(len(p), np.int64), np.zeros(len(p), np.int64), []
    while len(p):
        arc, row = arcs_of(acceptor, p)
        key = q[row] << 21 | acceptor.letters[arc]
        other = np.minimum(np.searchsorted(acceptor.keys, key), len(acceptor.keys) - 1)
        both = acceptor.keys[other] == key
        arc, other, row = arc[both], other[both], row[both]
        owner, x, y = owner[row], x[row] + acceptor.skipped[arc], y[row] + acceptor.skipped[other]
        p, q, ended = acceptor.targets[arc], acceptor.targets[other], acceptor.letters[arc] == 0
        found.append((owner[ended], x[ended], y[ended]))
        p, q, owner, x, y = (v[~ended] for v in (p, q, owner, x, y))
    return tuple(np.concatenate(v) for v in zip(*found, strict=True)) if found else (owner, x, y)


def one_edit_pairs(letters: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows one edit apart, whose first ``depths`` letters (of the first row) are the same.

    ``letters`` are sorted distinct words as in ``accept``.  Each pair comes once, with the
    longer word, or else the later one, second.
    """
    acceptor, places = accept(letters)
    first = np.concatenate([f[depths[f] <= d] for d, (f, _) in enumerate(places)])
    state = np.concatenate([s[depths[f] <= d] for d, (f, s) in enumerate(places)])
    # One letter more: one word goes on from the state, the other from behind an arc.
    arc, row = arcs_of(acceptor, state)
    arc, row = (v[acceptor.letters[arc] > 0] for v in (arc, row))
    starts = [(state[row], acceptor.targets[arc], first[row], first[row] + acceptor.skipped[arc])]
    # Another letter: the two go on from behind different arcs of the state.
    ends = np.searchsorted(row, row, "right")
    later = ends - np.arange(len(row)) - 1
    one = np.repeat(np.arange(len(row)), later)
    two = one + 1 + np.arange(len(one)) - (np.cumsum(later) - later)[one]
    starts.append((acceptor.targets[arc[one]], acceptor.targets[arc[two]], *(first[row[k]] + acceptor.skipped[arc[k]] for k in (one, two))))
    p, q, x, y = (np.concatenate(v) for v in zip(*starts, strict=True))

    # Many beginnings lead to the same two states, which are followed once.
    pairs, place = np.unique(p * len(acceptor.starts) + q, return_inverse=True)
    order = np.argsort(place, kind="stable")
    begins = np.searchsorted(place[order], np.arange(len(pairs) + 1))
    found = []
    for i in range(0, len(pairs), FOLLOWED):
        some = pairs[i : i + FOLLOWED]
        owner, left, right = common_endings(acceptor, *np.divmod(some, len(acceptor.starts)))
        number = np.diff(begins)[owner + i]
        each = np.repeat(np.arange(len(owner)), number)
        start = order[begins[owner + i][each] + np.arange(len(each)) - (np.cumsum(number) - number)[each]]
        found.append((x[start] + left[each]) * len(letters) + y[start] + right[each])
    # A letter added to a run of its like can stand anywhere in it.
    return np.divmod(np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64), len(letters))


def near_words(words: DataFrame) -> DataFrame:
    """For words (``word``, ``n``) with others one edit apart: their number ``n_near``, and the
    most frequent one (``form``, ``form_n``; ties to the smallest).

    Words of some length and those one letter longer meet where they begin with the same half
    of the shorter length, or end with the same other half.
    """
    kinds = F.explode(F.expr("""flatten(transform(array(length(word), length(word) - 1),
        m -> array(struct(m, true as ahead), struct(m, false as ahead))))"""))
    half = F.expr("cast(m div 2 as int)")
    dealt = (
        words.select("word", "n", kinds.alias("kind"))
        .select("word", "n", "kind.*")
        .where("m > 0")
        .withColumn("same", F.when(F.col("ahead"), half).otherwise(F.col("m") - half))
        .withColumn("path", F.when(F.col("ahead"), F.col("word")).otherwise(F.reverse("word")))
        .withColumn("begin", F.expr("substring(path, 1, same)"))
        .withColumn("front", F.expr("xxhash64(substring(word, 1, cast(m div 2 as int)))"))
    )

    def pairs(group: pd.DataFrame) -> pd.DataFrame:
        """The pairs of words with some beginnings, summed up for each word."""
        width = int(group["path"].str.len().max())
        letters = np.array(group["path"].to_list(), f"<U{width}").view(np.uint32).reshape(len(group), width)
        # The kind comes first, so that words of different kinds never meet.
        kind = pd.factorize(group["m"] * 2 + group["ahead"])[0].astype(np.uint32) + 1
        letters = np.column_stack([kind, letters, np.zeros(len(group), np.uint32)])
        order = np.lexsort(letters.T[::-1])
        group = group.iloc[order]
        x, y = one_edit_pairs(letters[order], group["same"].to_numpy() + 1)
        ahead, front, length = group["ahead"].to_numpy(), group["front"].to_numpy(), group["word"].str.len().to_numpy()
        # Two longer words meet as the shorter ones of another kind, and some pairs meet both ways.
        kept = (np.minimum(length[x], length[y]) == group["m"].to_numpy()[x]) & (ahead[x] | (front[x] != front[y]))
        x, y = np.append(x[kept], y[kept]), np.append(y[kept], x[kept])
        names, number = np.unique(group["word"].to_numpy(str), return_inverse=True)
        n = group["n"].to_numpy()
        best = np.lexsort((number[y], -n[y], number[x]))
        mine, first, near = np.unique(number[x][best], return_index=True, return_counts=True)
        form = y[best][first]
        return pd.DataFrame({"word": names[mine], "n_near": near, "form": names[number[form]], "form_n": n[form]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in chain(frames, [None]):
            whole = pd.concat([f for f in (rest, frame) if f is not None] or [pd.DataFrame()], ignore_index=True)
            if whole.empty:
                continue
            keys = whole[["m", "ahead", "begin"]]
            cuts = np.flatnonzero((keys != keys.shift()).any(axis=1)).tolist()
            if frame is None:
                cuts.append(len(whole))
            lengths, start, before = whole["m"].to_numpy(), 0, 0
            for cut in cuts[1:]:
                if before > start and (cut - start) * (lengths[cut - 1] + 3) > LETTERS:
                    yield pairs(whole[start:before])
                    start = before
                before = cut
            if frame is None:
                yield pairs(whole[start:])
            rest = whole[start:]

    keys = ["m", "ahead", "begin"]
    met = dealt.repartition(*keys).withColumn("met", F.count("*").over(Window.partitionBy(keys))).where("met > 1").drop("met")
    found = met.sortWithinPartitions(*keys).mapInPandas(run, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")
    )


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Tie distinct words (``word``, ``n``) to their usual spelling.

    ``n_near`` counts the words that differ by one letter added, left out or replaced.
    ``form`` is the most frequent of them (``form_n``; ties to the smallest) if it is
    ``ratio`` times as frequent, or else NULL.  ``root`` is the last word that is reached
    from form to form; for that, ``ratio`` must be more than 1.  An empty vocabulary gives no rows.
    """
    spark, folder = words.sparkSession, new_folder(words.sparkSession, "spellings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = stored(words.where("word is not null").select("word", "n"), "words")
    usual = F.col("form_n") >= ratio * F.col("n")
    formed = stored(
        words.join(near_words(words), "word", "left").select(
            "word",
            F.when(usual, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    # Each turn doubles the steps taken; as counts grow with each step, there are few.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    turn = 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), f"roots-{turn}")
        if roots.where("next is not null").isEmpty():
            break
        roots, turn = roots.drop("next"), turn + 1
    return formed.join(roots.drop("next"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
