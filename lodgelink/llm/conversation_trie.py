"""The prefix trie of a collection of conversations, with totals for every subtree.

Conversations that start with the same turns share the nodes of those turns, so
the trie shows what training on whole threads at once would save over training on
every conversation by itself. A node stands for one sequence of first turns. It
is found by the combined hash of its numbered turns, kept twice in 64 bits, and
named by its depth and the smallest conversation that starts with it. Totals
over subtrees come from tree contraction, in rounds that follow the logarithm of
the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.llm.tree_contraction import subtree_totals
from lodgelink.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A long conversation is numbered and hashed in stretches of so many turn numbers.
STRETCH = 1000
#: Ids of conversations that end at one node are joined to texts by ranges of so many ids.
ID_RANGE = 4096
KEY = ["depth", "hash_a", "hash_b"]


def _before(parts: DataFrame, function, column: str):
    """``function`` of ``column`` over the stretches before a conversation's current one."""
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(function(column).over(earlier), F.lit(0)).cast("long")


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, stretch, position, role, text`` and the conversation's number of turns as ``length``.

    Positions start at 1 and follow ``turn``, a missing one first; turns of equal
    number follow role and text. Missing roles and texts become empty. Rows
    without ``conv_id`` belong to no conversation.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).cast("long").alias("stretch"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    sizes = rows.groupBy("conv_id", "stretch").agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.select(
        "conv_id", "stretch", _before(sizes, F.sum, "rows").alias("before"),
        F.sum("rows").over(Window.partitionBy("conv_id")).alias("length"),
    )
    order = Window.partitionBy("conv_id", "stretch").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return (
        rows.withColumn("place", F.row_number().over(order))
        .join(sizes, ["conv_id", "stretch"])
        .select("conv_id", "stretch", (F.col("before") + F.col("place")).alias("position"), "role", "text", "length")
    )


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and number of first turns, 0 included.

    ``depth, hash_a, hash_b`` name the sequence of first turns, ``above_a`` and
    ``above_b`` the one without its last turn; ``words`` are those of the last turn
    and ``ends`` tells that the conversation has no more turns.
    """
    hashes = {
        "a": F.xxhash64("position", "role", "text"),
        "b": F.xxhash64(F.lit("second"), "text", "role", "position"),
    }
    rows = number_turns(turns).select(
        "conv_id", "stretch", "position", "length", *(h.alias(f"turn_{k}") for k, h in hashes.items()),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
    )
    rows = materialize(rows, "conversation-turns")
    sums = rows.groupBy("conv_id", "stretch").agg(*(F.bit_xor(f"turn_{k}").alias(f"turn_{k}") for k in hashes))
    sums = sums.select("conv_id", "stretch", *(_before(sums, F.bit_xor, f"turn_{k}").alias(f"before_{k}") for k in hashes))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select("*", *(F.bit_xor(f"turn_{k}").over(so_far).alias(f"run_{k}") for k in hashes))
    full = running.join(sums, ["conv_id", "stretch"]).withColumns(
        {f"hash_{k}": F.col(f"run_{k}").bitwiseXOR(F.col(f"before_{k}")) for k in hashes}
    )
    zero = F.lit(0).cast("long")
    below = full.select(
        "conv_id", F.col("position").alias("depth"), "hash_a", "hash_b",
        *(F.col(f"hash_{k}").bitwiseXOR(F.col(f"turn_{k}")).alias(f"above_{k}") for k in hashes),
        "words", (F.col("position") == F.col("length")).alias("ends"),
    )
    with_turns = rows.where("position = 1").select(F.col("conv_id"), F.lit(False).alias("ends"))
    if conversations is None:
        starts = with_turns
    else:
        ids = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long"), F.lit(True).alias("ends"))
        starts = with_turns.union(ids).groupBy("conv_id").agg(F.min("ends").alias("ends"))
    roots = starts.select(
        "conv_id", *(zero.alias(c) for c in (*KEY, "above_a", "above_b", "words")), "ends"
    )
    return below.union(roots)


def id_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, ascending and joined by commas.

    Ids are joined by ranges first; one pass over the sorted ranges then feeds the
    digest, so a node where most conversations end needs no more memory than others.
    """
    ranges = ends.groupBy(*KEY, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    keys = [f"{k} long" for k in KEY]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*KEY, "ids")), strict=True):
                if key == current:
                    state.update(b",")
                else:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], [*KEY, "ends_sha256"])
                done = []
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*current, state.hexdigest())], [*KEY, "ends_sha256"])

    ordered = ranges.repartition(*KEY).sortWithinPartitions(*KEY, "range").select(*KEY, "ids")
    return ordered.mapInArrow(digest, ", ".join([*keys, "ends_sha256 string"]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (``conv_id, turn, role, text``).

    - ``conv_id``, ``depth``: the smallest conversation that starts with the
      sequence, and its number of turns; the root has depth 0 and no text;
    - ``parent_conv_id``: the ``conv_id`` of the node one turn shorter;
    - ``n_convs``: conversations that start with the sequence; ``n_children``: next turns;
    - ``n_leaves``: nodes without children in the subtree, itself included;
    - ``saved_tokens``: words that sharing saves in the subtree: for every node, the
      words of its last turn for all its conversations but one;
    - ``ends_sha256``: digest of the ids of conversations that end there.

    ``conversations`` may name further ids, so that those without turns count at
    the root. Turns are ordered as ``number_turns`` tells. Repeated turns count as
    often as they occur. Without any conversation there is no node.
    """
    rows = materialize(prefixes(turns, conversations), "conversation-prefixes")
    nodes = rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.first(c).alias(c) for c in ("above_a", "above_b", "words")),
    )
    nodes = materialize(nodes, "trie-nodes")
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("hash_a").alias("above_a"), F.col("hash_b").alias("above_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("above_a").alias("hash_a"), F.col("above_b").alias("hash_b")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    named = (
        nodes.join(above, ["depth", "above_a", "above_b"], "left")
        .join(children, KEY, "left")
        .join(id_digests(rows.where("ends").select(*KEY, "conv_id")), KEY, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
    named = materialize(named, "named-trie-nodes")
    tree = named.select(
        F.struct("conv_id", "depth").alias("node"),
        F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("parent"),
        "depth", "n_leaves", "saved_tokens",
    )
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"]).select("node.*", "n_leaves", "saved_tokens")
    return named.drop("n_leaves", "saved_tokens").join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
