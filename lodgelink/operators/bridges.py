"""Bridges of an undirected graph held as an edge DataFrame.

A bridge is an edge whose removal splits its component: in a match graph, a
single link that alone holds two clusters of listings together. The search
is distributed and never gathers a component into one task:

1. Components come from ``component_labels``; each is rooted at its
   smallest vertex.
2. A breadth-first spanning forest grows one level per round from the roots.
   A neighbour of a level-``d`` vertex lies on level ``d - 1``, ``d`` or
   ``d + 1``, so each round only compares the new frontier with the two
   levels before it, never with every vertex seen so far.
3. Every non-tree edge gets two independent 64-bit hashes, xor-ed into both
   of its endpoints. The xor of these values over the subtree below a vertex
   is the xor of the hashes of the non-tree edges leaving that subtree (an
   edge with both ends inside cancels out). A tree edge lies on a cycle
   exactly when some non-tree edge leaves the subtree below it, so it is a
   bridge when that xor is zero. The subtree xors are summed level by level
   from the deepest level up, with map-side combined ``bit_xor``. A cycle is
   missed only if distinct hashes xor to zero in both 64-bit halves, which has
   a chance of about 2^-128 per edge.

Rounds scale with the depth of the spanning forest (the largest distance from
a component's root), each round working on one level's vertices and edges.
Every level is checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.operators.components import component_labels, normalize_edges
from lodgelink.session import cut_lineage


def spanning_levels(edges: DataFrame, labels: DataFrame) -> list[DataFrame]:
    """Breadth-first spanning forest as one DataFrame per level.

    ``edges`` are normalized ``(u, v)`` pairs and ``labels`` the
    ``(vertex, component)`` rows of ``component_labels``. Level ``d`` holds
    ``(vertex, parent)`` for the vertices at distance ``d`` from their
    component's root; level 0 holds the roots with a null parent. A vertex
    with several parents on the level above takes the smallest.
    """
    adjacent = edges.select(F.col("u").alias("x"), F.col("v").alias("y")).union(
        edges.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    roots = labels.where(F.col("vertex") == F.col("component")).select(
        "vertex", F.lit(None).cast("long").alias("parent")
    )
    levels = [cut_lineage(roots)]
    previous = None
    while True:
        frontier = levels[-1]
        reached = frontier.select(F.col("vertex").alias("x")).join(adjacent, "x").select(
            F.col("y").alias("vertex"), F.col("x").alias("parent")
        )
        seen = frontier.select("vertex")
        if previous is not None:
            seen = seen.union(previous.select("vertex"))
        fresh = reached.join(seen, "vertex", "left_anti").groupBy("vertex").agg(F.min("parent").alias("parent"))
        fresh = cut_lineage(fresh)
        if fresh.isEmpty():
            return levels
        previous = frontier
        levels.append(fresh)


def bridge_edges(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    labels: DataFrame | None = None,
) -> DataFrame:
    """``(u, v, component)`` for every bridge, with ``u < v``.

    Vertex ids are longs; direction, repeated edges and self loops are
    ignored. ``component`` is the smallest vertex of the bridge's component.
    ``labels`` may pass the ``component_labels`` of the same edges when the
    caller has them already.
    """
    graph = cut_lineage(normalize_edges(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))))
    if labels is None:
        labels = cut_lineage(component_labels(graph, "u", "v"))
    levels = spanning_levels(graph, labels)

    tree = None
    for level in levels[1:]:
        part = level.select(F.least("vertex", "parent").alias("u"), F.greatest("vertex", "parent").alias("v"))
        tree = part if tree is None else tree.union(part)
    if tree is None:
        return graph.select("u", "v", F.col("u").alias("component")).limit(0)

    crossing = graph.join(tree, ["u", "v"], "left_anti").select(
        "u", "v",
        F.xxhash64("u", "v").alias("h1"),
        F.xxhash64(F.lit("second hash"), "u", "v").alias("h2"),
    )
    ends = crossing.select(F.col("u").alias("vertex"), "h1", "h2").union(
        crossing.select(F.col("v").alias("vertex"), "h1", "h2")
    )
    marks = cut_lineage(ends.groupBy("vertex").agg(F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2")))

    found = []
    below = None  # (parent, c1, c2): xor of the subtree values of the level below, per parent
    for level in reversed(levels[1:]):
        own = level.join(marks, "vertex", "left")
        if below is not None:
            own = own.join(below.withColumnRenamed("parent", "vertex"), "vertex", "left")
        else:
            own = own.withColumns({"c1": F.lit(0).cast("long"), "c2": F.lit(0).cast("long")})
        zero = F.lit(0).cast("long")
        subtree = cut_lineage(
            own.select(
                "vertex", "parent",
                F.coalesce("h1", zero).bitwiseXOR(F.coalesce("c1", zero)).alias("s1"),
                F.coalesce("h2", zero).bitwiseXOR(F.coalesce("c2", zero)).alias("s2"),
            )
        )
        found.append(
            subtree.where((F.col("s1") == 0) & (F.col("s2") == 0)).select(
                F.least("vertex", "parent").alias("u"), F.greatest("vertex", "parent").alias("v")
            )
        )
        below = subtree.groupBy("parent").agg(F.bit_xor("s1").alias("c1"), F.bit_xor("s2").alias("c2"))

    bridges = found[0]
    for part in found[1:]:
        bridges = bridges.union(part)
    return bridges.join(labels.select(F.col("vertex").alias("u"), "component"), "u")
