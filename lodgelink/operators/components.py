"""Connected components of an undirected graph held as an edge DataFrame.

The graph is reduced with alternating large-star and small-star rounds
(Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond", SoCC 2014). Both rounds keep each component's
connectivity while pulling every node towards the smallest id it can reach;
the loop ends when every component is a star around its smallest node, which
takes a logarithmic number of rounds in practice, unlike label propagation,
which needs one round per hop of the longest path.

Every round is a pair of aggregations and joins over the edges only, with map-
side combining for the minima. Each round's edges are checkpointed to the
shared checkpoint folder, which cuts the lineage and lets a lost executor
restart from the last round. Nothing reaches the driver but one small
convergence check per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.session import cut_lineage


def normalize_edges(edges: DataFrame) -> DataFrame:
    """Edges as (u, v) with u < v, no self loops, no repeats."""
    return (
        edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour-or-self."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    larger = both.where(F.col("v") > F.col("u"))
    linked = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return normalize_edges(linked)


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("v").alias("node"), F.col("u").alias("nb"))  # nb < node
    smallest = down.groupBy("node").agg(F.min("nb").alias("m"))
    neighbours = down.join(smallest, "node").select(F.col("nb").alias("u"), F.col("m").alias("v"))
    itself = smallest.select(F.col("node").alias("u"), F.col("m").alias("v"))
    return normalize_edges(neighbours.union(itself))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when each node is either a centre or a leaf with exactly one edge to a smaller centre."""
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("centre"), F.lit(0).alias("leaf")).union(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("centre"), F.lit(1).alias("leaf"))
    )
    per_node = roles.groupBy("node").agg(F.max("centre").alias("centre"), F.sum("leaf").alias("leaf"))
    bad = per_node.where((F.col("leaf") > 1) | ((F.col("leaf") == 1) & (F.col("centre") == 1)))
    return bad.limit(1).count() == 0


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` for every vertex that has an edge.

    ``component`` is the smallest vertex id of the vertex's connected
    component, direction ignored. Vertex ids are longs. Every round that
    changes the graph lowers some vertex's neighbours, so the loop always ends.
    """
    current = cut_lineage(normalize_edges(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))))
    while not _is_star_forest(current):
        current = cut_lineage(small_star(large_star(current)))
    leaves = current.select(F.col("v").alias("vertex"), F.col("u").alias("component"))
    centres = current.select(F.col("u").alias("vertex"), F.col("u").alias("component")).distinct()
    return leaves.union(centres)


def label_vertices(
    vertices: DataFrame, edges: DataFrame, id_col: str = "id", src: str = "src", dst: str = "dst"
) -> DataFrame:
    """All vertex rows with a ``component`` column; an isolated vertex labels itself."""
    labels = component_labels(edges, src, dst).withColumnRenamed("vertex", id_col)
    joined = vertices.join(labels, id_col, "left")
    return joined.withColumn("component", F.coalesce(F.col("component"), F.col(id_col)))


def nested_components(edges: DataFrame, weight: str, thresholds: list[int]) -> dict[int, DataFrame]:
    """``component_labels`` of the edges with at least each weight in ``thresholds``, all in one descent.

    Components only merge as the threshold falls, so each step joins the components of
    the one above by the edges that are new; no edge is looked at twice.
    ``edges`` are ``src``, ``dst`` and the weight column.
    """
    found: dict[int, DataFrame] = {}
    labels, above = None, None
    for threshold in sorted(set(thresholds), reverse=True):
        new = edges.where(F.col(weight) >= threshold)
        if labels is None:
            labels = component_labels(new)
        else:
            new = new.where(F.col(weight) < above).select("src", "dst")
            for end in ("src", "dst"):
                known = labels.select(F.col("vertex").alias(end), "component")
                new = new.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
            merged = cut_lineage(component_labels(new))
            lifted = labels.join(merged.toDF("component", "_merged"), "component", "left")
            lifted = lifted.select("vertex", F.coalesce("_merged", "component").alias("component"))
            # Vertices without an earlier component stand for themselves among the merged ones.
            labels = lifted.union(merged.join(labels, "vertex", "left_anti").select("vertex", "component"))
        found[threshold] = labels = cut_lineage(labels)
        above = threshold
    return found
