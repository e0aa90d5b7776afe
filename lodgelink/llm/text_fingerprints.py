"""Fingerprints of texts from prefix polynomial hashes.

A text's prefix array holds, for every position, the polynomial hash of all code
points before it. The difference of two entries, scaled by a power of the base, is
the hash of the span between them, so any two spans of any texts are compared in
constant time, and the longest stretch that two positions have in common is found
by binary search.

A fingerprint is a thinned prefix array. It keeps the entries at a regular grid,
which bound the common start of two texts by binary search, and at positions that
the content itself selects, by the hash of the window that follows. The spans
between those stay the same where a passage is moved or text before it changes,
so their hashes show how much of one text another one holds.
"""

from __future__ import annotations

import base64
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelink.llm.text_columns import with_text_columns

#: Prime moduli and bases of the two hashes; products of two residues fit 64 bits.
MODULI = np.array([[2147483647], [2147483629]], np.uint64)
BASES = (1_000_003, 69_069_069)
POWER_BLOCK = 1 << 16
#: Code points that decide whether a position is selected; about five words, which seldom come again in a text.
WINDOW = 32
#: The regular grid has at most this many positions; about twice as many are selected.
GRID = 16
#: Selected positions are at least this far apart on average.
NEAREST = 16
#: A text with more selected positions, as one that repeats itself, takes every second level of them.
MOST_SELECTED = 4 * GRID


@cache
def _powers(inverse: bool) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``POWER_BLOCK - 1`` of the bases (or their inverses), and the step to the next block."""
    powers = np.ones((2, POWER_BLOCK), np.uint64)
    steps = []
    for row, (base, modulus) in enumerate(zip(BASES, MODULI[:, 0].tolist(), strict=True)):
        factor = pow(base, -1, modulus) if inverse else base
        value = 1
        for i in range(POWER_BLOCK):
            powers[row, i] = value
            value = value * factor % modulus
        steps.append(value)
    return powers, np.array(steps, object)


def powers(exponents: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The bases (or their inverses) to the given exponents, one row per modulus."""
    low, step = _powers(inverse)
    found = low[:, exponents % POWER_BLOCK]
    if len(exponents) and (last := int(exponents.max()) // POWER_BLOCK):
        blocks = np.ones((2, last + 1), np.uint64)
        for row in range(2):
            for i in range(last):
                blocks[row, i + 1] = int(blocks[row, i]) * int(step[row]) % int(MODULI[row, 0])
        found = found * blocks[:, exponents // POWER_BLOCK] % MODULI
    return found


def first_powers(count: int, inverse: bool = False) -> np.ndarray:
    """The powers from 0 to ``count - 1``."""
    return _powers(inverse)[0][:, :count] if count <= POWER_BLOCK else powers(np.arange(count), inverse)


def prefix_hashes(text: str) -> np.ndarray:
    """The prefix array: for 0 to ``len(text)`` the two hashes of the code points before."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    prefix = np.zeros((2, len(codes) + 1), np.uint64)
    # Residues are below 2^31, so sums over four billion code points fit 64 bits.
    np.cumsum(codes * first_powers(len(codes)) % MODULI, axis=1, out=prefix[:, 1:])
    return prefix % MODULI


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``start`` to ``end``, equal for equal spans of any text."""
    return between(prefix[:, start], prefix[:, end], start)


def between(before: np.ndarray, after: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Span hashes from the prefix hashes at both ends, as one 64-bit number each."""
    own = (after + MODULI - before) % MODULI * powers(start, inverse=True) % MODULI
    return own[0] << np.uint64(32) | own[1]


def common_extension(a: np.ndarray, i: int, b: np.ndarray, j: int) -> int:
    """Code points that two texts have in common from positions ``i`` and ``j`` on, given their prefix arrays."""
    low, high = 0, min(a.shape[1] - 1 - i, b.shape[1] - 1 - j)
    while low < high:
        middle = (low + high + 1) // 2
        if span_hashes(a, np.array([i]), np.array([i + middle])) == span_hashes(b, np.array([j]), np.array([j + middle])):
            low = middle
        else:
            high = middle - 1
    return low


def level(length: int, positions: int) -> int:
    """Smallest power of two that divides ``length`` into at most ``positions`` steps."""
    return 1 << max(0, -(-length // positions) - 1).bit_length()


def selected(prefix: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions whose following windows select them, one in ``step`` on average.

    Also returns how many times 2 divides each one's window value, and the step,
    which is raised until at most ``MOST_SELECTED`` positions are left. A position
    selected at one step is so at every smaller one.
    """
    count, modulus = max(0, prefix.shape[1] - WINDOW), MODULI[0, 0]
    window = (prefix[0, WINDOW:] + modulus - prefix[0, :count]) % modulus * first_powers(count, inverse=True)[0] % modulus
    scattered = (window * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)).astype(np.int64)
    found = np.flatnonzero(scattered % step == 0)
    while len(found) > MOST_SELECTED:
        step *= 2
        found = found[scattered[found] % step == 0]
    value = scattered[found] | 1 << 40
    return found, np.log2(value & -value).astype(np.int64), step


def fingerprint(text: str) -> str:
    """Length, thinned prefix array and hash of a whole text, as base64 text."""
    prefix, length = prefix_hashes(text), len(text)
    chosen, twos, step = selected(prefix, max(NEAREST, level(length, 2 * GRID)))
    grid = np.arange(0, length, level(length, GRID))[1:]
    hashes = prefix[:, np.concatenate([[length], grid, chosen]).astype(np.int64)]
    values = np.concatenate([[length, len(grid), step], chosen << 6 | twos, hashes[0] << np.uint64(32) | hashes[1]], dtype=np.int64, casting="unsafe")
    return base64.b64encode(values.astype("<i8").tobytes()).decode()


class Sketch:
    """A fingerprint read back."""

    def __init__(self, fingerprint: str):
        values = np.frombuffer(base64.b64decode(fingerprint), "<i8")
        self.length, grid, self.step = values[:3].tolist()
        chosen = (len(values) - 4 - grid) // 2
        self.twos, self.selected = values[3 : 3 + chosen] & 63, values[3 : 3 + chosen] >> 6
        hashes = values[3 + chosen :].astype(np.uint64)
        self.whole, self.grid = hashes[0], hashes[1 : 1 + grid]
        self.hashes = hashes[1 + grid :]

    def spans(self, step: int, after: int) -> list[tuple[int, int, int]]:
        """Hash, length and end of the spans between positions selected at ``step`` that end behind ``after``."""
        keep = self.twos >= step.bit_length() - 1
        at = np.concatenate([[0], self.selected[keep], [self.length]])
        hashes = np.concatenate([[np.uint64(0)], self.hashes[keep], [self.whole]])
        halves = np.stack([hashes >> np.uint64(32), hashes & np.uint64(0xFFFFFFFF)])
        own = between(halves[:, :-1], halves[:, 1:], at[:-1])
        return [span for span in zip(own.tolist(), np.diff(at).tolist(), at[1:].tolist(), strict=True) if span[2] > after]


def common_start(a: Sketch, b: Sketch) -> int:
    """A lower bound of the common start of two texts, by binary search on the grid that both have."""
    step = max(level(a.length, GRID), level(b.length, GRID))
    own, other = (s.grid[step // level(s.length, GRID) - 1 :: step // level(s.length, GRID)] for s in (a, b))
    low, high = 0, min(len(own), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if own[middle - 1] == other[middle - 1]:
            low = middle
        else:
            high = middle - 1
    return low * step


def likeness(first: str, second: str) -> float:
    """Share of the longer of two texts that the other one holds as well, from 0 to 1, given their fingerprints.

    The common start counts, and behind it every span between selected positions
    that occurs in both texts, wherever it stands. Equal texts give 1. Many small
    changes all over a long text leave few of its spans whole and so lower the result
    more than one large change does.
    """
    if first == second:
        return 1.0
    a, b = Sketch(first), Sketch(second)
    start, step = common_start(a, b), max(a.step, b.step)
    there = Counter((value, size) for value, size, _ in b.spans(step, start))
    shared = start
    for value, size, end in a.spans(step, start):
        if size and there[value, size] > 0:
            there[value, size] -= 1
            shared += min(size, end - start)
    return shared / max(a.length, b.length)


def with_fingerprints(rows: DataFrame, column: str = "text", name: str = "fingerprint", keep_text: bool = True) -> DataFrame:
    """``rows`` with the fingerprint of each whole text in ``column``; a missing text counts as empty.

    Equal texts have equal fingerprints. A column already called ``name`` is
    replaced, all others are kept. A very long text is hashed as a whole: it takes
    about 40 bytes of memory for each of its characters while it is its turn.
    """

    def make():
        return lambda texts: [pa.array([fingerprint(text.as_py() or "") for text in texts], pa.string())]

    return with_text_columns(rows, [(name, T.StringType())], make, column=column, keep_column=keep_text)


def likeness_of(first: str | Column, second: str | Column) -> Column:
    """``likeness`` of two fingerprint columns; null where either is."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        pairs = zip(a, b, strict=True)
        return pd.Series([None if x is None or y is None else likeness(x, y) for x, y in pairs], dtype="float64")

    return compare(first, second)
