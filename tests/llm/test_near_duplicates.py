"""Near-duplicate groups against a comparison of all pairs."""

import random

from tablemigrate.llm.near_duplicates import near_duplicate_groups, without_duplicates


def brute_groups(rows, size, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        found = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
        sets[key] = set(found)
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {k: (len(s), label[k]) for k, s in sets.items()}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \t"), (3, "one two"), (4, "One  two"), (5, "one"), (6, "x " * 3000)]
    for group in range(4):
        words = [f"w{rng.randrange(500)}" for _ in range(80)]
        for copy in range(8):
            changed = list(words)
            for _ in range(copy % 4):
                changed[rng.randrange(80)] = f"new{rng.randrange(99)}"
            rows.append((10 + 10 * group + copy, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(docs, 3, 0.85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_groups(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_row_of_each_group_stays(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, one), (1, one), (None, two), (None, two), (5, three), (6, three), (6, four), (7, None), (None, "")]
    kept = without_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, one), (None, two), (5, three), (6, four), (7, None), (None, "")]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))
