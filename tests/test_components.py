"""Connected components against a union-find on shaped graphs."""

from __future__ import annotations

import random

import pytest

from lodgelink.operators.components import component_labels, label_vertices


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def labels_of(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r["vertex"]: r["component"] for r in component_labels(df).collect()}


def chain(n, start=0):
    return [(start + i, start + i + 1) for i in range(n - 1)]


@pytest.mark.parametrize(
    "edges",
    [
        chain(1000),
        [(0, i) for i in range(1, 300)],
        [(i, 1000) for i in range(300)],
        [(1, 2), (2, 3), (3, 1), (5, 6), (6, 5), (5, 6), (7, 7), (8, 7)],
        list(reversed(chain(200, 50))) + [(b, a) for a, b in chain(50, 400)],
        [(10, 3), (3, 8), (8, 1), (20, 21)],
    ],
    ids=["chain", "star-low-centre", "star-high-centre", "cycles-duplicates", "reversed-chains", "mixed"],
)
def test_components_equal_union_find(spark, edges):
    assert labels_of(spark, edges) == union_find([(a, b) for a, b in edges if a != b])


def test_random_graph(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(2000), rng.randrange(2000)) for _ in range(1500)]
    edges = [(a, b) for a, b in edges if a != b]
    assert labels_of(spark, edges) == union_find(edges)


def test_no_edges_and_isolated_vertices(spark):
    vertices = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, listing_id string")
    edges = spark.createDataFrame([], "src long, dst long")
    got = {r["id"]: r["component"] for r in label_vertices(vertices, edges).collect()}
    assert got == {1: 1, 2: 2, 3: 3}
    edges = spark.createDataFrame([(3, 2)], "src long, dst long")
    got = {r["id"]: r["component"] for r in label_vertices(vertices, edges).collect()}
    assert got == {1: 1, 2: 2, 3: 2}


def test_hub_with_skew_handling_off(spark):
    """A vertex that nearly all edges share, without adaptive execution splitting its rows."""
    edges = [(0, i) for i in range(1, 3000)] + [(2999, 3000), (4000, 4001)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert labels_of(spark, edges) == union_find(edges)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
