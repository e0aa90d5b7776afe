"""Words, lines and shingles of many texts as arrays of 64-bit hashes.

Texts arrive as Arrow batches of UTF-8 bytes and are hashed together with
numpy, without a Python step per text or word. A word is a longest run of bytes
other than ASCII white space (space, tab to carriage return).

A span's hash is a polynomial over its bytes, taken from prefix sums and mixed;
equal spans always have equal hashes, and different spans of ordinary text
share one with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
MASK = (1 << 64) - 1
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
#: The same values with A-Z read as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
#: Hashing takes some 40 times the bytes of a slice, in every task at once.
SLICE_BYTES = 1_000_000

_powers = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class TextSlice:
    """Consecutive texts of a batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Spans:
    """Byte spans with their hashes and the texts (by position in the slice) they lie in."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts of a binary Arrow column in slices of bounded size; null counts as empty."""
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        end = min(end, len(column))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash for each ``data[start:end]``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power_table(BASE, len(data)), out=sums[1:])
    inverse = _power_table(pow(BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def words(texts: TextSlice, fold_case: bool = True) -> Spans:
    """All words of the texts in order; ``fold_case`` reads A-Z as a-z."""
    inside = ~SPACE[texts.data]
    filled = np.flatnonzero(np.diff(texts.offsets))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = texts.offsets[filled]
    first[edges] = inside[edges]
    edges = texts.offsets[filled + 1] - 1
    last[edges] = inside[edges]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = hash_spans(texts.data, start, end, FOLDED_VALUES if fold_case else BYTE_VALUES)
    return Spans(hashes, np.searchsorted(texts.offsets, start, "right") - 1, start, end)


def lines(texts: TextSlice) -> Spans:
    """All lines of the texts, split at line feeds; an empty text has one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    start = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([texts.offsets[1:], breaks]), kind="stable")
    counts = np.diff(np.searchsorted(breaks, texts.offsets)) + 1
    text = np.repeat(np.arange(len(texts)), counts)
    return Spans(hash_spans(texts.data, start, end, BYTE_VALUES), text, start, end)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive values, their order included."""
    n = max(0, len(hashes) - size + 1)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k : k + n]
    return mix(total)


def shingle_sets(texts: TextSlice, size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct ``size``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    found = words(texts)
    bounds = np.searchsorted(found.text, np.arange(len(texts) + 1))
    every = windows(found.hashes, size)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if a == b:
            sets.append(every[:0])
        elif b - a < size:
            sets.append(windows(found.hashes[a:b], b - a))
        else:
            own = np.sort(every[a : b - size + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
    return sets
