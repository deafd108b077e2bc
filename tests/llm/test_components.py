from __future__ import annotations

import random

import pytest

from tickwise.llm import components as graph


def smallest(edges):
    """The smallest node that each node reaches, by handing it on until nothing changes."""
    found = {n: n for e in edges if e[0] != e[1] for n in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and found[a] != found[b]:
                found[a] = found[b] = min(found[a], found[b])
                changed = True
    return found


@pytest.mark.parametrize("edges", [
    [(5, 5)],
    [(k, k + 1) for k in range(40)],
    [(9, k) for k in range(20)] + [(30, 31), (31, 30), (30, 31)],
    [(a, b) for r in [random.Random(4)] for a, b in ((r.randrange(90), r.randrange(90)) for _ in range(60))],
])
def test_components_equal_those_of_a_plain_search(spark, edges):
    rows = graph.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in rows) == sorted(smallest(edges).items())


def test_stars_are_left_as_they_are(spark, monkeypatch):
    written = []
    kept = graph.kept
    monkeypatch.setattr(graph, "kept", lambda df, name: written.append(name) or kept(df, name))
    edges = spark.createDataFrame([(1, 5), (6, 1), (2, 3), (3, 2)], "a long, b long")
    assert {(r.node, r.component) for r in graph.components(edges).collect()} == {(1, 1), (5, 1), (6, 1), (2, 2), (3, 2)}
    assert len(written) == 1
