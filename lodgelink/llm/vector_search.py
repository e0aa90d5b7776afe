"""Nearest neighbours by cosine with cross-polytope hashing.

A vector is turned by fast pseudo-random rotations (sign flips and Hadamard
transforms) and hashed to the signed axis it then lies closest to; neighbouring
vectors tend to fall to the same axis. Several tables hash every row, a query
also looks into the next-closest axes of each table (multiprobe), and all rows
found there are compared; the nearest are decided in double precision.

Rows are dealt into blocks, and every block gets the queries and builds its own
tables. So a row is sent once, not once a table, and a task holds a bounded number
of rows however crowded a bucket is. Equal vectors are searched once and stand for
all their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelink.session import materialize

TABLES = 10
PROBES = 10
ROTATIONS = 3
#: Rows and queries that meet in one task at most, on average.
BLOCK_ROWS = 200_000
BLOCK_QUERIES = 200_000
#: Rows of a block on small inputs, which are dealt over all cores.
SMALL_BLOCK_ROWS = 5_000
#: Queries searched together within a block, and scores computed in one array operation.
SEARCHED = 20_000
TILE = 4_000_000


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """One pseudo-random rotation of all rows; their length is a power of two."""
    n, size = vectors.shape
    signs = np.random.default_rng(1000 + table).choice([-1.0, 1.0], (ROTATIONS, size))
    for flips in signs:
        vectors = vectors * flips
        half = 1
        while half < size:
            pairs = vectors.reshape(n, -1, 2, half)
            vectors = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, size)
            half *= 2
    return vectors


def buckets(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes closest to each row, in any order."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    turn = rotate(np.eye(vectors.shape[1], size), table)
    found = [np.zeros((0, probes), np.int32)]
    for row in range(0, len(vectors), 2000):
        turned = vectors[row : row + 2000] @ turn
        turned = np.concatenate([turned, -turned], 1)
        best = turned.argmax(1)[:, None] if probes == 1 else np.argpartition(-turned, probes - 1, axis=1)[:, :probes]
        found.append(best.astype(np.int32))
    return np.concatenate(found)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) without null, empty, zero or non-finite vectors; single precision stays as it is."""
    kind = vectors.schema[vector_col].dataType
    single = isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.FloatType)
    vector = F.col(f"`{vector_col}`").cast("array<float>" if single else "array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
        .where(finite & F.exists("vector", lambda x: x != 0))
    )


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors


class Nearest:
    """The ``k`` best rows seen so far for each query, ties to the ``least`` id."""

    def __init__(self, queries: np.ndarray, rows: np.ndarray, least: np.ndarray, k: int):
        self.queries, self.rows, self.least, self.k = queries, rows, least, k
        self.single = queries.astype(np.float32), rows.astype(np.float32)
        # Two single-precision cosines may each be off by half of this.
        self.slack = (rows.shape[1] + 4) * 2.0**-22
        self.floor = np.full(len(queries), -np.inf, np.float32)
        self.query, self.row, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.met, self.waiting = [], 0

    def compare(self, asking: np.ndarray, among: np.ndarray) -> None:
        """Compares the queries ``asking`` with the rows ``among``; what can't be among the best is dropped."""
        step = max(1, TILE // len(among))
        own = self.single[1][among].T
        for at in range(0, len(asking), step):
            part = asking[at : at + step]
            scores = self.single[0][part] @ own
            fresh = np.flatnonzero(self.floor[part] == -np.inf)
            if len(fresh) and len(among) >= self.k:
                self.floor[part[fresh]] = np.partition(scores[fresh], -self.k, axis=1)[:, -self.k] - self.slack
            hits = np.flatnonzero(scores >= self.floor[part][:, None])
            self.met.append((part[hits // len(among)], among[hits % len(among)]))
            self.waiting += len(hits)
            if self.waiting > TILE:
                self.settle()

    def settle(self) -> None:
        """Ranks the rows met since the last call, in double precision."""
        if not self.met:
            return
        pairs = np.unique(np.concatenate([q * len(self.rows) + r for q, r in [*self.met, (self.query, self.row)]]))
        query, row = np.divmod(pairs, len(self.rows))
        score = np.concatenate([
            np.einsum("ij,ij->i", self.queries[query[a : a + 50_000]], self.rows[row[a : a + 50_000]])
            for a in range(0, max(1, len(pairs)), 50_000)
        ])
        order = np.lexsort((self.least[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        self.query, self.row, self.score = query[kept], row[kept], score[kept]
        last = place == self.k - 1
        self.floor[query[last]] = score[last] - self.slack
        self.met, self.waiting = [], 0


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal keys together, the distinct keys and where each one's run starts and ends."""
    order = np.argsort(keys, kind="stable")
    distinct, start = np.unique(keys[order], return_index=True)
    return order, distinct, np.append(start, len(keys))


def search_block(queries: np.ndarray, rows: np.ndarray, least: np.ndarray, k: int, tables: int, probes: int) -> Iterator[tuple]:
    """(query, row, score) of the ``k`` best rows for every query, by their places in the arrays."""
    rows = unit_vectors(rows)
    probes = min(probes, 2 * rows.shape[1])
    index = [runs(buckets(rows, table, 1)[:, 0]) for table in range(tables)]
    for first in range(0, len(queries), SEARCHED):
        part = unit_vectors(queries[first : first + SEARCHED])
        best = Nearest(part, rows, least, k)
        for table, (order, held, bounds) in enumerate(index):
            asking, probed, ends = runs(buckets(part, table, probes).ravel())
            for bucket, a, b in zip(*np.intersect1d(held, probed, return_indices=True), strict=True):
                best.compare(asking[ends[b] : ends[b + 1]] // probes, order[bounds[a] : bounds[a + 1]])
            best.settle()
        short = np.flatnonzero(np.bincount(best.query, minlength=len(part)) < min(k, len(rows)))
        if len(short):
            best.floor[short] = -np.inf
            for row in range(0, len(rows), SEARCHED):
                best.compare(short, np.arange(row, min(row + SEARCHED, len(rows))))
            best.settle()
        yield best.query + first, best.row, best.score


def nearest_in_cells(cells: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """The ``k`` best distinct vectors for every query within each (row_block, query_block), ties to the ``least`` id."""

    def search(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks, number, least = (group.column(c).to_numpy() for c in ("asks", "number", "least"))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        widths = pa.compute.list_value_length(group.column("vector")).to_numpy()
        for width in np.unique(widths):
            sides = [np.flatnonzero((widths == width) & side) for side in (asks, ~asks)]
            if all(map(len, sides)):
                queries, rows = (
                    pa.compute.list_flatten(group.column("vector").take(pa.array(side))).to_numpy().reshape(-1, width) for side in sides
                )
                for query, row, score in search_block(queries, rows, least[sides[1]], k, tables, probes):
                    row = sides[1][row]
                    found.append((number[sides[0][query]], number[row], least[row], score))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query", "found", "least", "score"])

    return cells.groupBy("row_block", "query_block").applyInArrow(search, "query long, found long, least long, score double")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    tables: int = TABLES, probes: int = PROBES,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows nearest to every row of ``queries`` by cosine.

    ``queries`` are rows of ``vectors``; a row never finds itself. Ranks start at
    1, nearest first, ties to the smaller id. Vectors that are null, empty, zero or
    hold null or non-finite values take no part, vectors of another length are no
    candidates, and rows without id are left out. A repeated id with one vector
    counts once. Queries whose buckets hold too few rows of a block are compared
    with the whole block.
    """
    # A copy can only be among a query's nearest with one of the smallest k + 1 ids of its vector.
    by_id = Window.partitionBy("vector").orderBy("id")
    rows = usable_vectors(vectors, id_col, vector_col).withColumn("place", F.dense_rank().over(by_id)).where(F.col("place") <= k + 1)
    distinct = rows.groupBy("vector").agg(F.collect_set("id").alias("ids"))
    distinct = materialize(distinct.withColumns({"number": F.monotonically_increasing_id(), "least": F.array_min("ids")}), "distinct-vectors")
    own = ["number", "least", "vector"]
    asked = usable_vectors(queries, id_col, vector_col).distinct().join(distinct.select(*own), "vector")
    asked = materialize(asked.select("id", *own), "query-vectors")
    asking = asked.dropDuplicates(["number"]).select(*own)

    n, cores = distinct.count(), vectors.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(-(-n // BLOCK_ROWS), min(3 * cores, -(-n // SMALL_BLOCK_ROWS)), 1)
    query_blocks = max(-(-asked.count() // BLOCK_QUERIES), 1)

    def dealt(rows: DataFrame, name: str, blocks: int, other: str, copies: int, asks: bool) -> DataFrame:
        rows = rows.withColumn(name, F.pmod(F.xxhash64("number"), F.lit(blocks)).cast("int"))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        return rows.select("row_block", "query_block", *own, F.lit(asks).alias("asks"))

    cells = dealt(distinct, "row_block", row_blocks, "query_block", query_blocks, False).union(
        dealt(asking, "query_block", query_blocks, "row_block", row_blocks, True)
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "least")
    found = nearest_in_cells(cells, k + 1, tables, probes).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    copies = distinct.select(F.col("number").alias("found"), "ids")
    pairs = found.join(copies, "found").select("query", F.explode("ids").alias("id"), "score")
    pairs = asked.select(F.col("id").alias("query_id"), F.col("number").alias("query")).join(pairs, "query").where("id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
