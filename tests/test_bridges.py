"""Bridges against a brute-force search: remove each edge, recount components."""

from __future__ import annotations

import random

import pytest

from lodgelink.operators.bridges import bridge_edges
from test_components import chain, union_find


def brute_bridges(edges):
    simple = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    vertices = {v for e in simple for v in e}
    labels = union_find(simple)
    found = {}
    for e in simple:
        rest = union_find(simple - {e})
        rest.update({v: v for v in vertices if v not in rest})
        if rest[e[0]] != rest[e[1]]:
            found[e] = labels[e[0]]
    return found


def bridges_of(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {(r["u"], r["v"]): r["component"] for r in bridge_edges(df).collect()}


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2)],
        chain(40),
        [(1, 2), (2, 3), (3, 1)],
        [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4), (6, 7)],
        [(1, 2), (2, 1), (1, 2), (3, 3), (3, 4)],
        [(0, i) for i in range(1, 30)] + [(5, 6)],
        [(10, 3), (3, 8), (8, 1), (20, 21), (21, 22), (22, 20), (22, 23)],
        chain(12) + [(0, 11)] + [(11, 12), (12, 13), (13, 14), (14, 12)],
    ],
    ids=[
        "one-edge", "chain", "triangle", "two-cycles-joined", "repeats-and-loops",
        "star-with-chord", "mixed-components", "ring-with-tail",
    ],
)
def test_bridges_equal_brute_force(spark, edges):
    assert bridges_of(spark, edges) == brute_bridges(edges)


def test_random_sparse_graph(spark):
    rng = random.Random(11)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(130)]
    assert bridges_of(spark, edges) == brute_bridges(edges)


def test_no_edges(spark):
    assert bridges_of(spark, []) == {}


def test_group_bridges_on_tables(spark):
    from conftest import data_folder
    from lodgelink.plans import standard

    folder = data_folder("sf0.001")
    links = [
        (r["listing_id_a"], r["listing_id_b"])
        for r in standard.linked_pairs(spark, folder).collect()
        if r["listing_id_a"] is not None and r["listing_id_b"] is not None
    ]
    names = sorted({n for e in links for n in e})
    number = {n: i for i, n in enumerate(names)}
    numbered = [(number[a], number[b]) for a, b in links]
    expected = {
        (names[u], names[v], names[root]) for (u, v), root in brute_bridges(numbered).items()
    }
    got = {
        (r["listing_id_a"], r["listing_id_b"], r["group_key"])
        for r in standard.group_bridge_edges(spark, folder).collect()
    }
    assert got == expected
