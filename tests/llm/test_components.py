"""Connected components against a plain search, on chains, rings, stars and repeated edges."""

from __future__ import annotations

import random

from cormorant.llm.components import components


def plain_components(edges):
    least = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {node: low for node, low in least.items() if node != low}


def found(spark, edges):
    rows = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_components_of_many_shapes(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    star = [(399, i) for i in range(300, 330)]
    loose = [(rng.randrange(500, 560), rng.randrange(500, 560)) for _ in range(40)]
    edges = chain + ring + star + star[:5] + loose + [(7, 7)]
    rng.shuffle(edges)
    assert found(spark, edges) == plain_components(edges)


def test_stars_and_no_edges(spark):
    assert found(spark, [(2, 1), (3, 1), (9, 8)]) == {2: 1, 3: 1, 9: 8}
    assert found(spark, []) == {}
