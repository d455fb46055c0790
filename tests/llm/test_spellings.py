"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from tablemigrate.llm.spellings import count_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (len(a) == len(b) and a[k + 1 :] == b[k + 1 :] or len(b) == len(a) + 1 and a[k:] == b[k + 1 :])


def brute_variants(counts, ratio):
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), form[word] and counts[form[word]]))
    return sorted(rows)


def test_variants_equal_brute_force(spark):
    rng = random.Random(7)
    for letters, least, number in (("ab", 1, 300), ("abÿ", 6, 1500)):
        made_up = {"".join(rng.choice(letters) for _ in range(rng.randint(least, 9))) for _ in range(number)}
        counts = {w: int(10 ** rng.uniform(0, 5)) for w in made_up | {"q" * 3000, "q" * 3001}}
        words = spark.createDataFrame([(*r, "x") for r in counts.items()], "word string, n long, form string").repartition(3)
        assert sorted(map(tuple, spelling_variants(words).collect())) == brute_variants(counts, 10)
    assert spelling_variants(words.where("false")).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Straße STRASSE Übergröße übergröße", "naïvely×x Ωmegamega日本abcdefg-Abcdefg", "longword " * 20_000, "Ā" + "yz" * 4 + "Ł"]
    found = count_words(spark.createDataFrame([(t, 1) for t in texts * 2], "text string, n int")).collect()
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert {r.word: r.n for r in found} == Counter(w for w in runs if len(w) >= 7)
