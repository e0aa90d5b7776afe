"""Vertices that alone hold a component together (articulation points).

A vertex splits its component when its edges belong to more than one *block*, a
largest set of edges in which any two lie on a common cycle, and it leaves as many
pieces as it has blocks. Blocks are found without gathering a component:

1. A breadth-first spanning forest is grown from the components' smallest vertices
   (see ``bridges``). Each of its edges is named by its lower vertex.
2. Every other edge closes a cycle with the forest, so the forest's edges on the
   two ways up to the nearest common ancestor belong to one block. Pairs of
   vertices of equal depth climb together, all at once: each pair ties its two edges
   to each other and to those above, until both have the same parent. A pair
   that was met before goes no further. As breadth-first trees are as shallow as
   possible, few rounds are needed, at most half the length of the longest ring.
3. Connected components of these ties are the blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.operators.bridges import spanning_levels
from lodgelink.operators.components import component_labels, normalize_edges
from lodgelink.session import cut_lineage


def _pairs(rows: DataFrame) -> DataFrame:
    """Pairs ``x``, ``y`` of different vertices, each once with ``x < y``."""
    return rows.where("x != y").select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()


def hub_vertices(edges: DataFrame, src: str = "src", dst: str = "dst", labels: DataFrame | None = None) -> DataFrame:
    """``vertex`` and ``pieces`` for every vertex whose removal leaves its component in two or more pieces.

    Vertex ids are longs; direction, repeated edges and self loops are ignored.
    ``labels`` may pass the ``component_labels`` of the same edges.
    """
    graph = cut_lineage(normalize_edges(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))))
    if labels is None:
        labels = cut_lineage(component_labels(graph, "u", "v"))
    levels = spanning_levels(graph, labels)
    forest = reduce(DataFrame.union, [level.withColumn("depth", F.lit(d)) for d, level in enumerate(levels)])
    forest = cut_lineage(forest)
    lower = forest.where("parent is not null").select("vertex", "parent")

    ends = [
        forest.select(F.col("vertex").alias(end), F.col("parent").alias(f"parent_{end}"), F.col("depth").alias(f"depth_{end}"))
        for end in "uv"
    ]
    others = graph.join(ends[0], "u").join(ends[1], "v").where(
        ~(F.col("u").eqNullSafe(F.col("parent_v")) | F.col("v").eqNullSafe(F.col("parent_u")))
    )
    # Where one end is deeper, its parent takes part in its place; the two lower edges are tied at once.
    deeper_u, deeper_v = F.col("depth_u") > F.col("depth_v"), F.col("depth_v") > F.col("depth_u")
    others = cut_lineage(others.select(
        "u", "v", (deeper_u | deeper_v).alias("uneven"),
        F.when(deeper_u, F.col("parent_u")).otherwise(F.col("u")).alias("x"),
        F.when(deeper_v, F.col("parent_v")).otherwise(F.col("v")).alias("y"),
    ))
    ties = [others.where("uneven").select("u", "v")]
    met = current = cut_lineage(_pairs(others))
    while not current.isEmpty():
        above = current.join(lower.toDF("x", "above_x"), "x").join(lower.toDF("y", "above_y"), "y")
        above = cut_lineage(above)
        apart = above.where("above_x != above_y")
        ties += [above.select("x", "y"), apart.select("x", "above_x")]
        current = cut_lineage(_pairs(apart.select(F.col("above_x").alias("x"), F.col("above_y").alias("y"))).join(met, ["x", "y"], "left_anti"))
        met = met.union(current)

    blocks = component_labels(reduce(DataFrame.union, ties).toDF("src", "dst"))
    named = lower.join(blocks, "vertex", "left").select("vertex", "parent", F.coalesce("component", "vertex").alias("block"))
    touching = named.select(F.explode(F.array("vertex", "parent")).alias("vertex"), "block").distinct()
    return touching.groupBy("vertex").agg(F.count(F.lit(1)).alias("pieces")).where("pieces > 1")
