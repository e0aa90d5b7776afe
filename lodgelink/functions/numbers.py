"""Strict number reading for text columns.

Spark's casts accept more than a plain decimal literal (``NaN``,
``Infinity``, a trailing ``d`` or ``f``), and with ANSI mode a cast of
``12.7`` to int fails. The readers below accept exactly: an optional sign,
digits with an optional fraction (or a fraction alone) and, for doubles, an
optional exponent, after trimming code points up to U+0020. Anything else is
null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelink.functions.text import col_of

# Decimal literal without exponent, as read for integers. Padding belongs to the
# patterns, since the casts skip it too and one match is cheaper than trimming first.
INTEGER_PATTERN = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[\x00-\x20]*\z"
# The same with an optional exponent, as read for doubles.
DOUBLE_PATTERN = r"^[\x00-\x20]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"
# A literal without integer part.
FRACTION_PATTERN = r"^[\x00-\x20]*[+-]?\."

LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)


def strict_double(c: str | Column) -> Column:
    """The value as a double when it is a plain decimal literal, else null."""
    c = col_of(c)
    return F.when(c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def strict_int(c: str | Column) -> Column:
    """The value truncated toward zero to an int, null beyond 32 bits.

    Truncation works on the text (the integer part of the literal), so it is
    exact for any number of fraction digits: ``12.7`` is 12, ``-12.7`` is
    -12, ``.5`` is 0.
    """
    c = col_of(c)
    whole = F.substring_index(c, ".", 1).try_cast("int")
    return F.when(c.rlike(INTEGER_PATTERN), F.coalesce(whole, F.when(c.rlike(FRACTION_PATTERN), F.lit(0))))


def in_range(c: str | Column, low: float, high: float) -> Column:
    """Strict double of ``c`` when it lies in [low, high], bounds included.

    ``NaN`` and infinities never pass: they are not plain literals, and an
    overflowing exponent gives an infinity outside the range.
    """
    d = strict_double(c)
    return F.when(d.between(F.lit(low), F.lit(high)), d)


def latitude(c: str | Column) -> Column:
    return in_range(c, *LATITUDE_RANGE)


def longitude(c: str | Column) -> Column:
    return in_range(c, *LONGITUDE_RANGE)
