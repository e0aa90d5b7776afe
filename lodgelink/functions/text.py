"""String expressions used by the cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by the trimming rule: every code point from U+0000 to
# U+0020 (controls, tab, CR, LF and the plain space). No-break space (U+00A0)
# and ideographic space (U+3000) are not in the set and survive.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x00, 0x21))


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_token(c: str | Column, token: str) -> Column:
    """Null when the value is exactly ``token`` (case-sensitive, no padding)."""
    c = col_of(c)
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def trim_control(c: str | Column) -> Column:
    """Remove leading and trailing code points U+0000..U+0020; nulls stay null.

    A value made only of such characters becomes the empty string, not null.
    """
    c = col_of(c)
    # Texts compare by their bytes, so one below "!" is empty or starts with such a character.
    padded = (c < F.lit("!")) | (F.substring(c, -1, 1) < F.lit("!"))
    return F.when(padded, F.btrim(c, F.lit(CONTROL_AND_SPACE))).otherwise(c)


def upper_trim(c: str | Column) -> Column:
    """Upper-case with the Unicode default mapping, then trim as above."""
    return trim_control(F.upper(col_of(c)))
