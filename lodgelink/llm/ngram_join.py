"""Groups of documents whose word n-grams overlap, by exact Jaccard similarity.

The join looks for documents that occur on enough of each other's inverted
lists (T-occurrence search with DivideSkip): short lists are merged into
occurrence counts, long lists are only probed for the candidates left, and pairs
that reach the required overlap are linked.

1. A fixed-size sketch counts all shingles, which tells rare from common ones.
2. Documents with equal shingle sets form one class. Two classes that reach the
   similarity must share several of their rarest shingles. Classes that share
   enough with any others are searched together with those on a common list, in
   blocks of bounded size.
3. Classes of one component need no further comparison, so each search returns a
   spanning forest of links and never all pairs of a group. Where a group takes
   several blocks, only classes outside its largest component go on to the
   other blocks.

Nothing is sampled or capped: the components are those of all linked pairs.
"""

from __future__ import annotations

import zlib
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelink.llm.text_columns import with_text_columns
from lodgelink.llm.word_hashes import mix, shingle_sets, text_slices
from lodgelink.operators.components import component_labels
from lodgelink.session import materialize

SKETCH_BITS = 24
SKETCH_BLOCK = 1 << 14
#: Cost of a probe against a merge step in DivideSkip's choice of the long lists.
PROBE_COST = 0.0085
#: Shingles that one search task holds; larger groups are split into blocks.
BLOCK_SHINGLES = 2_000_000
SET_KEY = ["set_a", "set_b"]


def shingle_cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def count_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """How common shingles are, by the leading bits of their hashes, in steps of 9 % (2**24 bytes)."""

    def blocks(rows: dict) -> pa.RecordBatch:
        packed = [zlib.compress(np.ascontiguousarray(counts), 1) for counts in rows.values()]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(packed, pa.binary())], ["block", "counts"])

    def count(batches):
        total = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                np.add.at(total, shingle_cells(np.concatenate(shingle_sets(texts, size))), 1)
        yield blocks(dict(enumerate(total.reshape(-1, SKETCH_BLOCK))))

    def add(batches):
        totals = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                totals[block] = totals.get(block, np.int64(0)) + np.frombuffer(zlib.decompress(counts), np.uint32)
        yield blocks({block: np.minimum(8 * np.log2(n + 1), 255).astype(np.uint8) for block, n in totals.items()})

    kind = "block int, counts binary"
    parts = documents.select("text").mapInArrow(count, kind).repartition("block").mapInArrow(add, kind)
    total = np.zeros((1 << SKETCH_BITS) // SKETCH_BLOCK * SKETCH_BLOCK, np.uint8).reshape(-1, SKETCH_BLOCK)
    for row in parts.collect():
        total[row["block"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint8)
    return total.ravel()


def set_keys(shingles: np.ndarray) -> tuple[int, int]:
    """A 128-bit key of a shingle set."""
    a, b = mix(shingles).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles + np.uint64(1)))
    return int(a.view(np.int64)), int(b.view(np.int64))


def needed_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` must share with any set of the required similarity."""
    return -(-n * percent // 100)


def with_set_keys(documents: DataFrame, size: int) -> DataFrame:
    """``documents`` with the size and key of each shingle set."""

    def make():
        def compute(column: pa.Array) -> list:
            sets = [own for texts in text_slices(column) for own in shingle_sets(texts, size)]
            keys = [set_keys(own) if len(own) else (None, None) for own in sets]
            return [[len(own) for own in sets], [a for a, _ in keys], [b for _, b in keys]]

        return compute

    long = T.LongType()
    fields = [("n_shingles", long), ("set_a", long), ("set_b", long)]
    return with_text_columns(documents, fields, make, keep_column=False)


def with_shingles(documents: DataFrame, size: int, percent: int = 100, counts: np.ndarray | None = None) -> DataFrame:
    """``documents`` with set key and sorted shingles: all, or with ``counts`` the rarest that decide."""
    shared = documents.sparkSession.sparkContext.broadcast(counts) if counts is not None else None

    def make():
        def compute(column: pa.Array) -> list:
            keys, lists = [], []
            for texts in text_slices(column):
                for own in shingle_sets(texts, size):
                    keys.append(set_keys(own) if len(own) else (None, None))
                    if shared is not None and len(own):
                        rarity = np.argsort(shared.value[shingle_cells(own)], kind="stable")
                        differing = len(own) - needed_overlap(len(own), percent)
                        own = own[rarity[: differing + 1 + len(own) // 20]]
                    lists.append(own.view(np.int64))
            offsets = np.zeros(len(lists) + 1, np.int32)
            np.cumsum([len(own) for own in lists], out=offsets[1:])
            lists = pa.ListArray.from_arrays(offsets, np.concatenate(lists))
            return [[a for a, _ in keys], [b for _, b in keys], lists]

        return compute

    long = T.LongType()
    fields = [("set_a", long), ("set_b", long), ("shingles", T.ArrayType(long))]
    return with_text_columns(documents, fields, make, keep_column=False)


def link_sets(ids: np.ndarray, sets: list[np.ndarray], labels: np.ndarray, asks: np.ndarray, percent: int) -> list:
    """Links that join the components of ``sets``: a spanning forest of all pairs that reach ``percent``.

    ``labels`` are the components known before, and only sets with ``asks`` look
    for others. Each set is sorted and without repeats.
    """
    sizes = np.array([len(own) for own in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    on_list = np.repeat(np.arange(len(sets)), sizes)[order]
    first = np.flatnonzero(np.concatenate([[True], np.diff(tokens[order]) != 0]))
    length = np.diff(np.append(first, len(tokens)))
    list_of = np.empty(len(tokens), np.int64)
    list_of[order] = np.repeat(np.arange(len(first)), length)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    links = []
    for x in np.flatnonzero(asks).tolist():
        own = list_of[offsets[x] : offsets[x + 1]]
        by_length = np.argsort(length[own], kind="stable")
        need = needed_overlap(len(own), percent)
        n_long = min(need - 1, int(need / (PROBE_COST * log(length[own[by_length[-1]]] + 1) + 1)))
        short = own[by_length[: len(own) - n_long]]
        short = short[length[short] > 1]
        if not len(short):
            continue
        long_tokens = sets[x][by_length[len(own) - n_long :]]
        merged = np.concatenate([on_list[first[k] : first[k] + length[k]] for k in short.tolist()])
        counts = np.bincount(merged, minlength=len(sets))
        found = np.flatnonzero((counts >= need - n_long) & (labels != labels[x]))
        found = found[(100 * sizes[found] >= percent * len(own)) & (100 * len(own) >= percent * sizes[found])]
        for y in found[np.argsort(-counts[found], kind="stable")].tolist():
            if labels[y] == labels[x]:
                continue
            at = np.minimum(np.searchsorted(sets[y], long_tokens), sizes[y] - 1)
            overlap = int(counts[y]) + int((sets[y][at] == long_tokens).sum())
            if 100 * overlap >= percent * (len(own) + int(sizes[y]) - overlap):
                links.append((int(ids[x]), int(ids[y])))
                labels[labels == labels[y]] = labels[x]
    return links


def search_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) within each (leader, cell) of ``members``."""

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, labels = (group.column(c).to_numpy().copy() for c in ("class_id", "label"))
        sets = [own.values.to_numpy().view(np.uint64) for own in group.column("shingles")]
        links = link_sets(ids, sets, labels, group.column("asks").to_numpy(), percent)
        return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})

    # Dealt by both columns, since a join before may leave all cells of a leader in one task.
    columns = members.select("leader", "cell", "class_id", "label", "asks", "shingles").repartition("leader", "cell")
    return columns.groupBy("leader", "cell").applyInArrow(search, "src long, dst long")


def class_links(members: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links between the classes of each leader; ``members`` has leader, class_id, n_shingles and shingles."""
    sized = members.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("blocks"))
    placed = members.join(sized, "leader").withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")))
    every = placed.select("*", F.col("block").alias("cell"), F.col("class_id").alias("label"), F.lit(True).alias("asks"))
    links = materialize(search_blocks(every, percent), "links-in-blocks")
    split = placed.where("blocks > 1")
    if split.isEmpty():
        return links
    # Two linked classes of different components are not both in the largest one, so one of them asks.
    labels = component_labels(links).withColumnRenamed("vertex", "class_id").withColumnRenamed("component", "label")
    split = materialize(
        split.join(labels, "class_id", "left").withColumn("label", F.coalesce("label", "class_id")), "split-groups"
    )
    largest = (
        split.groupBy("leader", "label").agg(F.count("*").alias("n"))
        .groupBy("leader").agg(F.max_by("label", F.struct("n", "label")).alias("largest"))
    )
    asking = split.join(largest, "leader").where("label != largest").drop("largest")
    asked = asking.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / block_shingles).alias("ask_blocks"))
    both = split.join(asked, "leader").select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ask_blocks") - 1)).alias("ask_block"), F.lit(False).alias("asks")
    ).unionByName(
        asking.join(asked, "leader").withColumn("ask_block", F.pmod(F.xxhash64("class_id", F.lit(1)), F.col("ask_blocks")))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).withColumn("asks", F.lit(True))
    )
    cells = both.withColumn("cell", F.col("ask_block") * F.col("blocks") + F.col("block"))
    return links.union(materialize(search_blocks(cells, percent), "links-across-blocks"))


def similar_groups(
    documents: DataFrame, size: int = 5, percent: int = 80, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Words are runs of other than ASCII white space with A-Z read as a-z. A text's
    set holds its distinct ``size``-word shingles, or its whole word sequence if
    that is shorter. Two documents are linked when their sets' Jaccard similarity
    is at least ``percent``; ``component_id`` is the smallest ``doc_id`` reachable
    over links. A null text or one without words has no shingles and no links.
    Rows with equal ids are compared like others; a group without any id has a
    null component. Other columns are not read.
    """
    narrow = documents.select("doc_id", "text")
    counts = count_shingles(narrow, size)
    profile = materialize(with_set_keys(narrow, size), "shingle-sets")
    classes = materialize(
        profile.where("n_shingles > 0").groupBy(*SET_KEY)
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
        .withColumn("class_id", F.monotonically_increasing_id()),
        "shingle-classes",
    )
    # One document stands for each class from here on. A set of n shingles lists enough of its rarest for
    # n // 20 + 1 of those it shares with a similar set, and the other set for as many as its own size asks.
    lists = Window.partitionBy("shingle")
    rare = with_shingles(narrow, size, percent, counts).alias("rare")
    one = [F.col(f"rare.{c}").eqNullSafe(F.col(f"class.{c}")) for c in (*SET_KEY, "doc_id")]
    members = materialize(
        rare.join(classes.alias("class"), one)
        .select("class_id", F.explode("shingles").alias("shingle"))
        .select("class_id", F.min("class_id").over(lists).alias("leader"), F.max("class_id").over(lists).alias("last"))
        .where("leader < last").groupBy("leader", "class_id").agg(F.count("*").alias("lists"))
        .withColumn("lists", F.sum("lists").over(Window.partitionBy("class_id")))
        .join(classes.select("class_id", "n_shingles"), "class_id")
        .where(F.col("lists") > F.floor(F.ceil(F.col("n_shingles") * percent / 100) / 20))
        .select("leader", "class_id"),
        "list-members",
    )
    wanted = members.select("class_id").distinct().join(classes, "class_id")
    texts = narrow.join(wanted.select(F.col("doc_id").alias("wanted")).distinct(), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    full = with_shingles(texts, size).select(*SET_KEY, "shingles")
    sets = materialize(
        wanted.join(full, SET_KEY).groupBy("class_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("shingles").alias("shingles")),
        "compared-sets",
    )
    labels = component_labels(class_links(members.join(sets, "class_id"), percent, block_shingles))
    labels = labels.select(F.col("vertex").alias("class_id"), "component")
    grouped = classes.select(*SET_KEY, "doc_id", "class_id").join(labels, "class_id", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "class_id"))
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = grouped.join(smallest, "component").select(*SET_KEY, "component_id")
    return profile.select("doc_id", "n_shingles", *SET_KEY).join(found, SET_KEY, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
