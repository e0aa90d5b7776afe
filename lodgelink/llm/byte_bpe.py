"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

A text is split into pre-tokens by the vocabulary's split pattern, and each
pre-token's bytes are merged pair by pair, lowest rank first and leftmost among
equals. A segment tree over the byte positions, with short runs of them as leaves,
holds the lowest pair rank, so a merge costs a few logarithmic updates and a
pre-token of a million letters is no trouble. Pre-tokens repeat a lot; each task keeps the ids of those it has seen.
"""

from __future__ import annotations

import base64
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lodgelink.llm.text_columns import with_text_columns

#: Contractions, letters, digits, other symbols (each with one space before) and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte positions in one leaf of the segment tree; most pre-tokens fit into a single one.
LEAF = 32
#: Pre-tokens in each of the two generations that a task remembers; longer ones are not kept.
REMEMBERED = 400_000
REMEMBERED_CHARS = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one pre-token."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    blocks = -(-n // LEAF)
    leaves = 1 << (blocks - 1).bit_length()
    none = len(ranks) * n
    following, previous = list(range(1, n + 1)), list(range(-1, n))
    # A pair is rank * n + position: the minimum is the lowest rank, leftmost first.
    pairs = [none if (rank := rank_of(piece[i : i + 2])) is None else rank * n + i for i in range(n - 1)]
    pairs.append(none)
    lowest = [none] * leaves + [min(pairs[i : i + LEAF]) for i in range(0, n, LEAF)]
    lowest += [none] * (2 * leaves - len(lowest))
    for node in range(leaves - 1, 0, -1):
        lowest[node] = min(lowest[2 * node], lowest[2 * node + 1])

    while (best := lowest[1]) < none:
        start = best % n
        middle = following[start]
        end = following[start] = following[middle]
        before = previous[start]
        previous[end] = start
        # The merged part gets new pairs with both neighbours; the right part is gone.
        rank = rank_of(piece[start : following[end]]) if end < n else None
        pairs[start] = none if rank is None else rank * n + start
        pairs[middle] = none
        if before >= 0:
            rank = rank_of(piece[before:end])
            pairs[before] = none if rank is None else rank * n + before
        if leaves == 1:
            lowest[1] = min(pairs)
            continue
        for block in {before // LEAF if before >= 0 else start // LEAF, start // LEAF, middle // LEAF}:
            node = leaves + block
            lowest[node] = min(pairs[block * LEAF : block * LEAF + LEAF])
            while node > 1:
                node >>= 1
                low = min(lowest[2 * node], lowest[2 * node + 1])
                if lowest[node] == low:
                    break
                lowest[node] = low
    ids, start = [], 0
    while start < n:
        ids.append(ranks[piece[start : following[start]]])
        start = following[start]
    return ids


class PieceIds(dict):
    """Pre-token to token ids, filled on demand.

    When it is full it becomes the older generation, from which pieces that
    come up again move back, so common ones stay however many rare ones pass by.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.older = ranks, {}

    def __missing__(self, piece: str) -> list[int]:
        ids = self.older.get(piece) or merge_bytes(piece.encode(), self.ranks)
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def id_lists(lists: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(lists) + 1, np.int32)
    np.cumsum([len(ids) for ids in lists], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int32), *lists]))


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], keep_text: bool = True) -> DataFrame:
    """``documents`` with ``token_ids``, the ids of each whole ``text``.

    No special tokens are added or recognised. A null or empty text has no ids.
    Every row is kept; a column already named ``token_ids`` is replaced.
    """

    def make():
        find, known = regex.compile(SPLIT_PATTERN).findall, PieceIds(ranks)

        def encode(texts: pa.Array) -> list:
            ids = (chain.from_iterable(map(known.__getitem__, find(text or ""))) for text in texts.to_pylist())
            return [id_lists([np.fromiter(own, np.int32) for own in ids])]

        return encode

    return with_text_columns(documents, [("token_ids", T.ArrayType(T.IntegerType()))], make, keep_column=keep_text)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the UTF-8 bytes that each row's ``token_ids`` stand for.

    Null ids decode to no bytes; an id outside the vocabulary is an error.
    """
    kept = [f for f in encoded.schema if f.name.lower() != "decoded"]
    schema = T.StructType([*kept, T.StructField("decoded", T.BinaryType())])
    tokens = {rank: token for token, rank in ranks.items()}

    def decode(batches):
        for batch in batches:
            for row in range(0, len(batch), 1000):
                part = batch.slice(row, 1000)
                lists = part.column("token_ids")
                ids = (own.values.to_numpy().tolist() if own.is_valid else () for own in lists)
                texts = pa.array([b"".join(map(tokens.__getitem__, own)) for own in ids], pa.binary())
                columns = [*(part.column(f.name) for f in kept), texts]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return encoded.mapInArrow(decode, schema)
