"""Phrases and their counts against a count of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

from tablemigrate.llm.collocations import collocations


def brute_collocations(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", small):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        dropped = {
            p[i : i + k]
            for p, longer in often.items()
            for k in range(2, len(p))
            for i in range(len(p) - k + 1)
            if 100 * longer >= 80 * f[p[i : i + k]]
        }
        scored = []
        for p, a in often.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in dropped:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(found)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["New", "york", "CITY", "the", "of", "é", "x y", "日本", "a-b"]
    rows = [("en", None), (None, ""), ("de", "only. once"), ("en", "word " * 30_000), ("en", "x" * 100_000)]
    for _ in range(900):
        text = "".join(rng.choice(words[: rng.choice([3, 9])]) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ".", " ? "]) for _ in range(15))
        rows += [(rng.choice(["en", "en", "de", None]), text)] * rng.choice([1, 1, 2])
    docs = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, n string").repartition(3)
    for top in (2_000, 7):
        found = sorted(tuple(r) for r in collocations(docs, top).collect())
        assert found == brute_collocations(rows, top) and len(found) >= 20
    assert collocations(docs.where("false")).count() == 0
