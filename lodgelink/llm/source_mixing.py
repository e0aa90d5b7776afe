"""Interleaving of sources so that every stretch of the output has the target mix.

Each source's documents are dealt into blocks, and the blocks are scheduled like
periodic jobs that share one processor in proportion to their weights (Pfair
scheduling). If all sources ran at once, each at its exact share of the slots,
every block would begin and end at some point: it is released in the slot in
which it would begin and due by the slot in which it would end, and each slot
takes the released block that is due first. At any slot every source is then less
than one block away from its share, however small or many the shares are.

When a source has no blocks left, the others go on in proportion to their
weights; no document is dropped.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.llm.text_columns import other_columns_aside

#: The schedule never has many more blocks than this; a larger input gets larger blocks.
MOST_BLOCKS = 100_000


def frame_schedule(blocks: dict, weights: dict | None = None) -> dict:
    """For each source the slots of its blocks, by earliest deadline; slots are gapless.

    Without ``weights`` a source weighs as much as it has blocks, so all end together.
    """
    sources = [source for source, n in blocks.items() if n]
    if not sources:
        return {}
    n = np.array([blocks[source] for source in sources])
    weight = np.array([(weights or blocks)[source] for source in sources], float)
    weight = np.maximum(weight / (weight.sum() or 1), 1e-12)  # a source without weight comes last
    # At time t a source has had min(n, t * weight) slots; between two ends the sum is a straight line.
    ends = np.argsort(n / weight, kind="stable")
    times = (n / weight)[ends]
    running = np.append(np.cumsum(weight[ends][::-1])[::-1][1:], 0)
    times, slots = np.append(0, times), np.append(0, np.cumsum(n[ends]) + times * running)
    owner = np.repeat(np.arange(len(n)), n)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    released = np.floor(np.interp(k / weight[owner], times, slots).round(6)).astype(np.int64)
    due = np.ceil(np.interp((k + 1) / weight[owner], times, slots).round(6)).astype(np.int64)
    order = np.argsort(released, kind="stable")
    waiting, at, taken = [], 0, np.empty(len(order), np.int64)
    jobs = list(zip(released[order].tolist(), due[order].tolist(), order.tolist(), strict=True))
    for slot in range(len(jobs)):
        while at < len(jobs) and (jobs[at][0] <= slot or not waiting):
            heappush(waiting, jobs[at][1:])
            at += 1
        taken[heappop(waiting)[1]] = slot
    return {source: own.tolist() for source, own in zip(sources, np.split(taken, np.cumsum(n)[:-1]), strict=True)}


@other_columns_aside("doc_id", "source", "text")
def mix_sources(
    documents: DataFrame, weights: dict[str | None, float] | None = None, block_bytes: int = 1_000_000
) -> DataFrame:
    """``documents`` with ``block`` (its source's block, from 0) and ``mix_slot`` (the block's place in the mix).

    ``weights`` gives the target share of each ``source``; sources without one
    are an error. By default a source's weight is the square root of its bytes,
    which raises small sources without levelling all. A source's documents are
    dealt by the hash of their id into blocks of about ``block_bytes``, so a block
    is a random part of its source. Rows without a source form a source of their
    own, rows with equal ids share a block, and every row is kept. The driver works
    out one number for each block, and blocks grow with the input beyond
    ``MOST_BLOCKS`` of them. Columns named ``block`` and ``mix_slot`` are replaced.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sizes = {row["source"]: row["size"] for row in documents.groupBy("source").agg(F.sum(size).alias("size")).collect()}
    if weights is None:
        weights = {source: n**0.5 for source, n in sizes.items()}
    block_bytes = max(block_bytes, sum(sizes.values()) // MOST_BLOCKS)
    blocks = {source: -(-n // block_bytes) for source, n in sorted(sizes.items(), key=str)}
    kind = documents.schema["source"].dataType.simpleString()
    plan = documents.sparkSession.createDataFrame(
        list(frame_schedule(blocks, weights).items()), f"_source {kind}, _slots array<long>"
    )
    kept = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("block", "mix_slot")]
    return (
        documents.select(*kept)
        .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_block", F.pmod(F.xxhash64("doc_id"), F.size("_slots").cast("long")))
        .select(*kept, F.col("_block").alias("block"), F.get("_slots", F.col("_block").cast("int")).alias("mix_slot"))
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows in the order of the mix: partition after partition, and sorted within each."""
    order = [F.col("mix_slot"), F.xxhash64("doc_id", "mix_slot")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)
