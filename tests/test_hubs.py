"""Hubs against a brute-force search: remove each vertex, count the pieces of its component."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import model
from lodgelink.operators.hubs import hub_vertices
from test_components import chain, union_find

LADDER = chain(20) + [(100 + a, 100 + b) for a, b in chain(20)] + [(i, 100 + i) for i in range(20)]
CLIQUES = [(a + c, b + c) for c in (0, 10, 19) for a in range(10) for b in range(a)]


def brute_hubs(edges):
    simple = {(min(a, b), max(a, b)) for a, b in edges if a != b}
    neighbours = {}
    for a, b in simple:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    found = {}
    for v, near in neighbours.items():
        labels = union_find({e for e in simple if v not in e})
        pieces = len({labels.get(n, n) for n in near})
        if pieces > 1:
            found[v] = pieces
    return found


SHAPES = {
    "chain": chain(30),
    "ring": [*chain(25), (24, 0)],
    "star with a chord": [(0, i) for i in range(1, 30)] + [(5, 6)],
    "cliques": CLIQUES,
    "ladder": LADDER + [(5, 200), (119, 201), (201, 202)],
    "two triangles": [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 3), (2, 2), (1, 2), (50, 51)],
    "rings on a ring": [*chain(9), (8, 0), (3, 20), (20, 21), (21, 3), (20, 22), (22, 23), (23, 20), (6, 0)],
}


def test_hubs_equal_brute_force(spark):
    rng = random.Random(12)
    graphs = [*SHAPES.values(), *([(rng.randrange(90), rng.randrange(90)) for _ in range(75 + 15 * k)] for k in range(4))]
    edges = [(1000 * k + a, 1000 * k + b) for k, graph in enumerate(graphs) for a, b in graph]
    found = hub_vertices(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.vertex: r.pieces for r in found.collect()} == brute_hubs(edges)


def test_no_edges(spark):
    assert hub_vertices(spark.createDataFrame([], "src long, dst long")).count() == 0
