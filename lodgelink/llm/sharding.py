"""Sharding with a consistent-hash ring, virtual nodes and bounded loads.

Every shard owns many points (virtual nodes) of a hash ring. A row is hashed to
a ring cell by its key and belongs to the shard of the next point clockwise. A
shard takes rows only up to its capacity; the rows beyond it continue clockwise
to the next shard with room, so the load bound always holds while all other
rows stay where plain consistent hashing puts them.

The ring has a fixed number of cells, so that a key keeps its place when shards
are added. Rows are counted per cell on the cluster, the cells' counts (their
number does not depend on the data) are laid out over the shards, and each row
finds its shard by its rank within its cell. Ranks are counted in chunks, so a key
that repeats in a large share of all rows is no single task's work.
"""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgelink.session import materialize

CHUNKS = 16
CELLS = 1 << 14


def ring_points(shards: int, virtual_nodes: int, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise; a shard's points do not depend on the other shards."""
    golden = 0x9E3779B97F4A7C15
    points = []
    for shard in range(shards):
        for node in range(virtual_nodes):
            x = ((shard * 1_000_003 + node + 1) * golden) & (2**64 - 1)
            x = ((x ^ (x >> 31)) * 0xBF58476D1CE4E5B9) & (2**64 - 1)
            points.append(((x ^ (x >> 29)) % cells, shard))
    return sorted(points)


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """How many rows each shard may take: the even share, exact for no slack, else raised by ``slack``."""
    even = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    return [int(share * (1 + slack)) + (slack > 0) for share in even]


def lay_out(counts: dict[int, int], points: list[tuple[int, int]], free: list[int]) -> list[dict]:
    """Which ranks of each cell go to which shard, and from which position there.

    Each cell first offers its rows to its own shard; what does not fit walks on
    clockwise, one virtual node at a time.
    """
    free = list(free)
    taken = [0] * len(free)
    waiting = [(cell, 0, n, bisect_left(points, (cell, -1)) % len(points)) for cell, n in sorted(counts.items())]
    placed = []
    while waiting:
        overflow = []
        for cell, first, n, at in waiting:
            shard = points[at][1]
            fits = min(n, free[shard])
            if fits:
                placed.append({"cell": cell, "first": first, "last": first + fits - 1, "shard": shard, "base": taken[shard]})
                free[shard] -= fits
                taken[shard] += fits
            if n > fits:
                overflow.append((cell, first + fits, n - fits, (at + 1) % len(points)))
        waiting = overflow
    return placed


def assign_shards(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = 64, slack: float = 0.0
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    With ``slack`` 0 the shards' row counts differ by at most one; with a
    positive slack no shard exceeds its even share by more than that part, and
    fewer rows leave their own shard. All rows are kept: rows with equal or null
    keys share a ring cell and may overflow like any others; which of them do
    depends on their stored order. An empty table stays empty. The columns
    ``shard``, ``slot`` and those starting with ``_ring`` are replaced.

    ``rows`` is written once to the session's shared folder, so pass narrow rows.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot") and not c.lower().startswith("_ring")]
    keyed = materialize(
        rows.select(
            *(F.col(f"`{c}`") for c in kept),
            F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(CELLS)).cast("int").alias("_ring_cell"),
            F.monotonically_increasing_id().alias("_ring_row"),
        ),
        "shard-rows",
    ).withColumn("_ring_chunk", F.pmod("_ring_row", F.lit(CHUNKS)).cast("int"))
    # At most CELLS * CHUNKS rows, whatever the size of the input.
    sizes = keyed.groupBy("_ring_cell", "_ring_chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_ring_cell").orderBy("_ring_chunk")
    offsets = sizes.select("_ring_cell", "_ring_chunk", (F.sum("n").over(before) - F.col("n")).alias("_ring_before"))
    counts = {r["_ring_cell"]: r["n"] for r in sizes.groupBy("_ring_cell").agg(F.sum("n").alias("n")).collect()}
    free = capacities(sum(counts.values()), shards, slack)
    layout = json.dumps(lay_out(counts, ring_points(shards, virtual_nodes), free))
    layout_type = "array<struct<cell:int,first:bigint,last:bigint,shard:int,base:bigint>>"
    ranges = rows.sparkSession.range(1).select(F.inline(F.from_json(F.lit(layout), layout_type))).toDF(
        "_ring_at", "_ring_first", "_ring_last", "_ring_shard", "_ring_base"
    )

    in_chunk = Window.partitionBy("_ring_cell", "_ring_chunk").orderBy("_ring_row")
    ranked = (
        keyed.withColumn("_ring_place", F.row_number().over(in_chunk) - 1)
        .join(F.broadcast(offsets), ["_ring_cell", "_ring_chunk"])
        .withColumn("_ring_rank", F.col("_ring_before") + F.col("_ring_place"))
    )
    found = ranked.join(
        F.broadcast(ranges),
        (F.col("_ring_cell") == F.col("_ring_at")) & F.col("_ring_rank").between(F.col("_ring_first"), F.col("_ring_last")),
    )
    return found.select(
        *(F.col(f"`{c}`") for c in kept), F.col("_ring_shard").alias("shard"),
        (F.col("_ring_base") + F.col("_ring_rank") - F.col("_ring_first")).alias("slot"),
    )


def document_shards(documents: DataFrame, shards: int) -> DataFrame:
    """Each document's size, text checksum and shard; shards hold equally many documents, give or take one.

    A null text has no bytes and the checksum of the empty text. The size is the
    text's UTF-8 bytes plus 8 for the id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return assign_shards(narrow, "doc_id", shards)
