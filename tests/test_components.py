"""Connected components and team correlation on small graphs made by the tests."""

from __future__ import annotations

import random

import pytest
from pitlens.operators.components import connected_components


def _components(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = connected_components(df).collect()
    labels = {r.node: r.component for r in rows}
    assert len(labels) == len(rows)
    return labels


def test_long_chain_is_one_component(spark):
    ids = list(range(300))
    random.Random(3).shuffle(ids)
    labels = _components(spark, list(zip(ids, ids[1:])))
    assert labels == dict.fromkeys(range(300), 0)


def test_matches_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(7, 7), (None, 3)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and a != b:
            a, b = sorted((find(a), find(b)))
            parent[b] = a
    assert _components(spark, edges) == {x: find(x) for x in list(parent)}


def test_no_edges(spark):
    assert _components(spark, []) == {}
