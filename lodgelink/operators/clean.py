"""Cleaning of the listings export and the scrape side tables.

All rules are single projections of built-in expressions, so they fuse into
the scan's whole-stage code and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.functions.numbers import latitude, longitude, strict_int
from lodgelink.functions.text import trim_control, upper_trim

# Listing attributes compared by the matcher, trimmed by the cleaning rules.
TRIMMED_ATTRIBUTES = ("bedrooms", "bathrooms", "beds", "capacity", "adr", "avg_occ", "pm_domain_name")
# Keys upper-cased then trimmed: the blocking key and the platform name.
KEY_COLUMNS = ("zipcode", "platform")
COORDINATES = ("lat", "lng")


def is_calendar_column(name: str) -> bool:
    """Calendar columns: monthly ``nights_YYYY_MM`` columns or date-named ones like ``01/02/2022``."""
    return name.startswith("nights_") or "/" in name


def calendar_columns(columns: Iterable[str], rule: Callable[[str], bool] = is_calendar_column) -> list[str]:
    """The calendar columns among ``columns``, in their order."""
    return [c for c in columns if rule(c)]


def select_calendar(df: DataFrame, rule: Callable[[str], bool] = is_calendar_column) -> DataFrame:
    """Only the calendar columns, in header order; no columns at all if there are none."""
    return df.select(*calendar_columns(df.columns, rule))


def trim_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim code points U+0000..U+0020 from the matching attributes and calendar columns.

    Other columns, coordinates included, are left alone. Idempotent.
    """
    if columns is None:
        columns = [c for c in TRIMMED_ATTRIBUTES if c in df.columns] + calendar_columns(df.columns)
    return df.withColumns({c: trim_control(c) for c in columns})


def normalize_keys(df: DataFrame, columns: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    """Upper-case, then trim, the blocking key and the platform name.

    A blank key becomes the empty string, which is an ordinary key.
    """
    return df.withColumns({c: upper_trim(c) for c in columns if c in df.columns})


def validate_coordinates(df: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Coordinates as doubles; unreadable or out-of-range values become null.

    Each coordinate is judged on its own and the row is always kept.
    """
    return df.withColumns({lat: latitude(lat), lng: longitude(lng)})


def clean_listings(df: DataFrame) -> DataFrame:
    """All listing cleaning rules in one projection, columns kept in input order.

    Trims the matching attributes and calendar columns, upper-cases and trims
    zipcode and platform, and validates the coordinates. listing_id, url,
    title and any other column pass through.
    """
    rules = {c: trim_control(c) for c in TRIMMED_ATTRIBUTES if c in df.columns}
    rules.update({c: trim_control(c) for c in calendar_columns(df.columns)})
    rules.update({c: upper_trim(c) for c in KEY_COLUMNS if c in df.columns})
    rules["lat"] = latitude("lat")
    rules["lng"] = longitude("lng")
    return df.withColumns(rules)


def clean_scrape(df: DataFrame) -> DataFrame:
    """Scrape side tables: validate the coordinates, leave every other column as scraped."""
    return validate_coordinates(df)


def calendar_as_array(df: DataFrame, columns: Iterable[str] | None = None, name: str = "calendar") -> DataFrame:
    """Add one int array holding every calendar column read as an integer.

    Elements follow column order; an unreadable or null value is a null
    element, and the array itself is never null.
    """
    cols = list(columns) if columns is not None else calendar_columns(df.columns)
    return df.withColumn(name, F.array(*[strict_int(c) for c in cols]) if cols else F.array().cast("array<int>"))
