"""Totals over every subtree of a forest, by parallel tree contraction.

Rounds of joins shrink the forest: *rake* removes all leaves and adds their totals
to their parents, and *compress* takes nodes out of chains in which every node has
one child, leaving their values on the link above the child. Chains lose about
half of their nodes in a round, so the number of rounds grows with the logarithm
of the deepest branch and not with its length. Afterwards the compressed nodes
are put back in reverse order: each one's total follows from its child's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.session import materialize


def _turn(node: Column, depth: Column) -> Column:
    """Order in which chain nodes are taken out: odd depths first, then odd multiples of 2, of 4, ..."""
    lowest_bit = depth.bitwiseAND(-depth)
    return F.struct(F.when(depth == 0, F.lit(1 << 62)).otherwise(lowest_bit).alias("bit"), F.xxhash64(node).alias("tie"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of ``values``, its sum over the node and everything below it.

    ``tree`` has one row per node: ``node`` (an id of any type that can be
    joined), ``parent`` (null for a root), ``depth`` (long, one more than the
    parent's) and the value columns (long, not null). A table without rows gives none.
    """
    up = [f"up_{v}" for v in values]  # what the parent gets besides the node's own total
    links = [F.col("parent"), F.col("parent_depth")]
    active = tree.select(
        "node", "parent", "depth", F.when(F.col("parent").isNotNull(), F.col("depth") - 1).alias("parent_depth"),
        *values, *(F.lit(0).cast("long").alias(u) for u in up),
    )
    rounds: list[DataFrame] = []
    while True:
        children = active.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
            F.count(F.lit(1)).alias("children"), F.min(F.struct("node", "depth")).alias("child")
        )
        own_turn = _turn(F.col("node"), F.col("depth"))
        in_chain = (F.col("children") == 1) & F.col("parent").isNotNull()
        leaves_chain = F.coalesce(
            in_chain
            & (own_turn < _turn(F.col("child.node"), F.col("child.depth")))
            & (own_turn < _turn(*links)),
            F.lit(False),
        )
        here = active.join(children, "node", "left").withColumn("leaves_chain", leaves_chain).drop("child")
        taken = here.where("leaves_chain").select(
            F.col("node").alias("parent"), F.struct("parent", "parent_depth", *values, *up).alias("taken")
        )
        # A node below one that is taken out now hangs from the next node up.
        joined = here.where(~F.col("leaves_chain")).join(taken, "parent", "left")
        out = F.col("taken").isNotNull()
        joined = joined.select(
            "node", "depth", "children", *values,
            F.when(out, F.col("parent")).alias("removed"),
            *(F.when(out, F.col(f"taken.{v}") + F.col(u)).alias(f"gap_{v}") for v, u in zip(values, up, strict=True)),
            F.when(out, F.col("taken.parent")).otherwise(F.col("parent")).alias("parent"),
            F.when(out, F.col("taken.parent_depth")).otherwise(F.col("parent_depth")).alias("parent_depth"),
            *(
                (F.col(u) + F.when(out, F.col(f"taken.{v}") + F.col(f"taken.{u}")).otherwise(0)).alias(u)
                for v, u in zip(values, up, strict=True)
            ),
        )
        joined = materialize(joined, "contraction-round")
        rounds.append(joined)
        inner = joined.where(F.col("children").isNotNull())
        if inner.isEmpty():
            break
        gains = joined.where(F.col("children").isNull() & F.col("parent").isNotNull()).groupBy(
            F.col("parent").alias("node")
        ).agg(*(F.sum(F.col(v) + F.col(u)).alias(f"gain_{v}") for v, u in zip(values, up, strict=True)))
        active = inner.join(gains, "node", "left").select(
            "node", "parent", "depth", "parent_depth",
            *((F.col(v) + F.coalesce(f"gain_{v}", F.lit(0))).alias(v) for v in values), *up,
        )

    known: list[DataFrame] = []
    for joined in reversed(rounds):
        known.append(joined.where(F.col("children").isNull()).select("node", *values))
        removed = joined.where(F.col("removed").isNotNull()).select("node", "removed", *(f"gap_{v}" for v in values))
        put_back = removed.join(reduce(DataFrame.union, known), "node").select(
            F.col("removed").alias("node"), *((F.col(v) + F.col(f"gap_{v}")).alias(v) for v in values)
        )
        known.append(materialize(put_back, "expansion-round"))
    return reduce(DataFrame.union, known)
