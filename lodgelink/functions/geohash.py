"""Geohash cells as Spark column expressions.

A geohash of ``p`` characters interleaves ``5p`` bits, longitude first. Each
bit halves the current interval (starting at [-180, 180] and [-90, 90]) and is
1 when the value is at or above the midpoint. Every five bits select a
character of the base-32 alphabet below.

The bisection is computed in closed form: with 30 bits per axis, the cell
edges ``i * w - h`` (``w = 2h / 2^30``) are exact doubles, so the cell index is
the largest ``i`` with ``edge(i) <= v``. ``floor((v + h) / w)`` can be one off
through rounding, so the index is corrected against the exact edges on both
sides. A shorter hash uses the leading bits of the same index, which makes it
a prefix of every longer one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelink.functions.text import col_of

# The geohash base-32 alphabet (digits and letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_PRECISION = 12
AXIS_BITS = 30  # enough for 12 characters: 60 bits, 30 per axis
_CELLS = 1 << AXIS_BITS


def check_precision(precision: int) -> int:
    if isinstance(precision, bool) or not isinstance(precision, int):
        raise TypeError(f"geohash precision must be an int, got {precision!r}")
    if not 1 <= precision <= MAX_PRECISION:
        raise ValueError(f"geohash precision must be 1 to {MAX_PRECISION}, got {precision}")
    return precision


def axis_index(value: str | Column, half_range: float) -> Column:
    """30-bit bisection index of ``value`` on [-half_range, half_range]; null for null."""
    v = col_of(value)
    width = 2.0 * half_range / _CELLS
    guess = F.floor((v + F.lit(half_range)) / F.lit(width)).cast("long")
    low_edge = guess.cast("double") * F.lit(width) - F.lit(half_range)
    high_edge = (guess + 1).cast("double") * F.lit(width) - F.lit(half_range)
    fixed = (
        F.when(v < low_edge, guess - 1)
        .when(v >= high_edge, guess + 1)
        .otherwise(guess)
    )
    return F.when(v.isNotNull(), F.least(F.greatest(fixed, F.lit(0).cast("long")), F.lit(_CELLS - 1).cast("long")))


def geohash_from_indexes(lng_index: str | Column, lat_index: str | Column, precision: int) -> Column:
    """Geohash text from the two 30-bit axis indexes (see ``axis_index``); null if either is null.

    A character takes three bits of one axis and two of the other, in turns.
    """
    check_precision(precision)
    lng_i, lat_i = col_of(lng_index), col_of(lat_index)
    chars = []
    for c in range(precision):
        bits = []
        for axis, first in ((lng_i, 0), (lat_i, 1)):
            places = [t for t in range(5) if (5 * c + t) % 2 == first]
            end = (5 * c + places[-1]) // 2  # the last of the axis' bits in this character
            bits.append((F.shiftright(axis, AXIS_BITS - 1 - end).bitwiseAND(F.lit((1 << len(places)) - 1)), places))
        (lng_bits, lng_places), (lat_bits, lat_places) = bits
        letters = "".join(
            GEOHASH_ALPHABET[_spread(x, lng_places) + _spread(y, lat_places)]
            for x in range(1 << len(lng_places)) for y in range(1 << len(lat_places))
        )
        place = F.shiftleft(lng_bits, len(lat_places)) + lat_bits + 1
        chars.append(F.substring(F.lit(letters), place.cast("int"), 1))
    return F.concat(*chars)


def _spread(bits: int, places: list[int]) -> int:
    """The value of a character whose bits at ``places`` (0 is the highest of five) are ``bits``."""
    return sum((bits >> (len(places) - 1 - n) & 1) << (4 - place) for n, place in enumerate(places))


def geohash(lat: str | Column, lng: str | Column, precision: int = 9) -> Column:
    """Geohash of (lat, lng) with ``precision`` characters; null if either is null.

    Coordinates must already be validated (see ``functions.numbers``).
    """
    check_precision(precision)
    lat, lng = col_of(lat), col_of(lng)
    # Not inside a condition, where Spark would compute the indexes again for every character.
    return geohash_from_indexes(axis_index(lng, 180.0), axis_index(lat, 90.0), precision)
