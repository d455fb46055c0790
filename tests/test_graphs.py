"""Connected components against plain Python, and how much Spark does for them."""

import random

from tablemigrate.functions import graphs


def least_reachable(links):
    label = {node: node for link in links for node in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {node: label[node] for a, b in links if a != b for node in (a, b)}


def components(spark, links):
    found = graphs.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len({r.node for r in found}) == len(found)
    return {r.node: r.label for r in found}


def test_components_are_named_by_their_smallest_node(spark):
    rng = random.Random(5)
    path = [(i, i + 1) for i in range(100, 120)]
    mixed = [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    links = [*path, *mixed, (7, 7), (3, 900), (900, 3), (901, 3), (902, 901)]
    assert components(spark, links) == least_reachable(links)


def test_links_that_form_stars_are_stored_once(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(graphs, "cut_lineage", lambda df, keep=graphs.cut_lineage: stored.append(1) or keep(df))
    links = [(1, 5), (6, 1), (2, 9), (9, 2), (4, 4)]
    assert components(spark, links) == {1: 1, 5: 1, 6: 1, 2: 2, 9: 2}
    assert len(stored) == 1
