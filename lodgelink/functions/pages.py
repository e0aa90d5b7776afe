"""Expressions that read listing attributes out of stored web pages.

BOOKING pages assign the map centre in a script, for example
``b_map_center_latitude = 28.4894;``. HOMEAWAY pages embed the listing state
as one JSON line, ``window.__INITIAL_STATE__ = {...};``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgelink.functions.text import col_of

# Script variables holding the BOOKING map centre.
BOOKING_LATITUDE_MARKER = "b_map_center_latitude"
BOOKING_LONGITUDE_MARKER = "b_map_center_longitude"

# Start of the line holding the HOMEAWAY page state (the trailing space belongs to it).
HOMEAWAY_STATE_MARKER = "window.__INITIAL_STATE__ = "

# Paths of the HOMEAWAY side-table columns in the page state.
HOMEAWAY_STATE_PATHS = {
    "bathrooms": "listingReducer.spaces.spacesSummary.bathroomCount",
    "bedrooms": "listingReducer.spaces.spacesSummary.bedroomCount",
    "lat": "listingReducer.geoCode.latitude",
    "lng": "listingReducer.geoCode.longitude",
    "capacity": "listingReducer.sleeps",
}
# The part of the state that holds them.
_STATE_SCHEMA = """array<struct<listingReducer: struct<
    sleeps: string,
    geoCode: struct<latitude: string, longitude: string>,
    spaces: struct<spacesSummary: struct<bathroomCount: string, bedroomCount: string>>
>>>"""

# A number outside strings, after any other JSON text.
_JSON_NUMBER = r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*)"""

_WHITESPACE_OR_QUOTES = r"""^[\s'"]+|[\s'"]+$"""


def _java_quote(text: str) -> str:
    return r"\Q" + text + r"\E"


def assigned_after_last(html: str | Column, marker: str) -> Column:
    """The value assigned after the last occurrence of ``marker``.

    The value runs from just after the next ``=`` up to, not including, the
    following ``=`` or ``;`` or the end of the text. Inner runs of white space
    become one space; leading and trailing white space and quote characters
    are stripped. Null when the text is null or empty, the marker or the
    ``=`` is missing, or nothing is left.
    """
    html = col_of(html)
    tail = F.substring_index(html, marker, -1)
    raw = F.regexp_extract(tail, r"^[^=]*=([^=;]*)", 1)
    squeezed = F.regexp_replace(raw, r"\s+", " ")
    value = F.regexp_replace(squeezed, _WHITESPACE_OR_QUOTES, "")
    found = (F.instr(html, marker) > 0) & (F.instr(tail, "=") > 0)
    return F.when(found & (value != ""), value)


def state_text(html: str | Column, marker: str = HOMEAWAY_STATE_MARKER) -> Column:
    """The embedded state of a page, unparsed.

    Lines end at a newline. In the first line holding ``marker``, the text
    after the marker up to the line's last ``;``, which may be followed only
    by white space; the ``;`` is dropped. Null when there is no such line or
    the line does not end that way.
    """
    html = col_of(html)
    # (?d): only \n ends a line; (?m): ^ and $ match at line ends.
    rest_of_line = F.regexp_extract(html, r"(?md)^.*?" + _java_quote(marker) + r"(.*)$", 1)
    ends_with_semicolon = r"(?s)^(.*);[ \t\x0B\f\r]*$"
    has_marker = F.instr(html, marker) > 0
    return F.when(
        has_marker & rest_of_line.rlike(ends_with_semicolon),
        F.regexp_extract(rest_of_line, ends_with_semicolon, 1),
    )


def parse_state(state: str | Column) -> Column:
    """The listing values of a page state, as text; null when the state is not one valid JSON object.

    Numbers are put in quotes before parsing, so they keep their spelling. Of
    a repeated key the last value counts.
    """
    state = col_of(state)
    # An appended element shows whether the state ends where it should.
    valid = F.json_array_length(F.concat(F.lit("["), state, F.lit(",0]"))) == 2
    quoted = F.regexp_replace(state, _JSON_NUMBER, '$1"$2"')
    parsed = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), _STATE_SCHEMA)
    return F.when(valid & (F.size(parsed) == 1), F.struct(parsed[0]["listingReducer"].alias("listingReducer")))


def json_leaf_text(parsed: str | Column, path: str) -> Column:
    """Text of the value at ``path``: a number as written, a string unquoted, null when missing or JSON null."""
    value = col_of(parsed)
    for name in path.split("."):
        value = value[name]
    return value


def url_before_query(url: str | Column) -> Column:
    """The URL up to, not including, its first ``?``."""
    return F.substring_index(col_of(url), "?", 1)
