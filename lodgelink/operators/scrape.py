"""Scraping side tables out of stored listing pages.

The page store holds one row per fetch: page_id, listing_id, url, fetched_at,
http_status and the page text. These operators turn it into the two scrape
side tables the fill step reads: BOOKING map points and HOMEAWAY attributes
from the page state. Every page gives one row, with nulls where extraction
fails, so a failed fetch stays visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.functions.numbers import latitude, longitude
from lodgelink.functions.pages import (
    BOOKING_LATITUDE_MARKER,
    BOOKING_LONGITUDE_MARKER,
    HOMEAWAY_STATE_PATHS,
    assigned_after_last,
    json_leaf_text,
    parse_state,
    state_text,
    url_before_query,
)

# Listing id prefixes of the two scraped platforms.
BOOKING_PREFIX = "BOO"
HOMEAWAY_PREFIX = "HOM"

HOMEAWAY_COLUMNS = ("bathrooms", "bedrooms", "lat", "lng", "capacity")


def is_booking(listing_id: str | Column = "listing_id") -> Column:
    c = F.col(listing_id) if isinstance(listing_id, str) else listing_id
    return c.startswith(BOOKING_PREFIX)


def is_homeaway(listing_id: str | Column = "listing_id") -> Column:
    c = F.col(listing_id) if isinstance(listing_id, str) else listing_id
    return c.startswith(HOMEAWAY_PREFIX)


def strip_url_query(pages: DataFrame) -> DataFrame:
    """The URL each scraper fetches: BOOKING URLs cut at the first ``?``, others whole."""
    fetch_url = F.when(is_booking(), url_before_query("url")).otherwise(F.col("url"))
    return pages.select("page_id", "listing_id", fetch_url.alias("fetch_url"))


def booking_coordinates(html: str | Column = "html") -> dict[str, Column]:
    """Map-centre latitude and longitude text assigned in the page script."""
    return {
        "lat": assigned_after_last(html, BOOKING_LATITUDE_MARKER),
        "lng": assigned_after_last(html, BOOKING_LONGITUDE_MARKER),
    }


def homeaway_attributes(html: str | Column = "html") -> dict[str, Column]:
    """The five HOMEAWAY attributes read from the page state, as JSON text."""
    parsed = parse_state(state_text(html))
    return {name: json_leaf_text(parsed, path) for name, path in HOMEAWAY_STATE_PATHS.items()}


def extract_page_coordinates(pages: DataFrame) -> DataFrame:
    """page_id, listing_id and the extracted map-centre text of every page."""
    return pages.select("page_id", "listing_id", *[v.alias(k) for k, v in booking_coordinates().items()])


def extract_page_state(pages: DataFrame) -> DataFrame:
    """page_id, listing_id and the unparsed page-state text of every page."""
    return pages.select("page_id", "listing_id", state_text("html").alias("state"))


def extract_state_fields(states: DataFrame) -> DataFrame:
    """The five HOMEAWAY side-table columns from a table of page states."""
    parsed = parse_state("state")
    fields = [json_leaf_text(parsed, HOMEAWAY_STATE_PATHS[c]).alias(c) for c in HOMEAWAY_COLUMNS]
    return states.select("page_id", "listing_id", *fields)


def scrape_booking_coordinates(pages: DataFrame, keep_page_id: bool = False) -> DataFrame:
    """The BOOKING side table: one row per BOOKING page, listing_id, lat, lng as text."""
    coords = booking_coordinates()
    lead = ["page_id"] if keep_page_id else []
    return pages.where(is_booking()).select(*lead, "listing_id", coords["lat"].alias("lat"), coords["lng"].alias("lng"))


def scrape_homeaway_attributes(pages: DataFrame, keep_page_id: bool = False) -> DataFrame:
    """The HOMEAWAY side table: one row per HOMEAWAY page with the five attributes as text."""
    attrs = homeaway_attributes()
    lead = ["page_id"] if keep_page_id else []
    return pages.where(is_homeaway()).select(*lead, "listing_id", *[attrs[c].alias(c) for c in HOMEAWAY_COLUMNS])


def scraped_values(pages: DataFrame) -> DataFrame:
    """Per BOOKING or HOMEAWAY page, the values its scraper extracts.

    Columns: page_id, listing_id, fetched_at, bathrooms, bedrooms, lat, lng,
    capacity; the three counts are null for BOOKING pages. The page state is
    parsed once per page.
    """
    booking = booking_coordinates()
    staged = pages.where(is_booking() | is_homeaway()).select(
        "page_id", "listing_id", "fetched_at", "html",
        parse_state(state_text("html")).alias("_state"),
    )
    home = {c: json_leaf_text("_state", HOMEAWAY_STATE_PATHS[c]) for c in HOMEAWAY_COLUMNS}
    values = {
        c: F.when(is_homeaway(), home[c]) for c in ("bathrooms", "bedrooms", "capacity")
    }
    values["lat"] = F.when(is_booking(), booking["lat"]).otherwise(home["lat"])
    values["lng"] = F.when(is_booking(), booking["lng"]).otherwise(home["lng"])
    return staged.select(
        "page_id", "listing_id", "fetched_at", *[values[c].alias(c) for c in HOMEAWAY_COLUMNS]
    )


def latest_per_listing(values: DataFrame) -> DataFrame:
    """Of ``scraped_values`` rows, the one of each listing's latest page.

    Latest means greatest fetched_at, ties broken by the greater page_id. The
    aggregation keeps one running row per listing on each map task, so neither
    page texts nor a listing's many fetches are shuffled.
    """
    columns = ("page_id", "fetched_at", *HOMEAWAY_COLUMNS)
    latest = F.max_by(F.struct(*columns), F.struct("fetched_at", "page_id"))
    return values.groupBy("listing_id").agg(latest.alias("_latest")).select("listing_id", "_latest.*")


def latest_fetch_attributes(pages: DataFrame) -> DataFrame:
    """One side-table row per listing, from its latest page."""
    return latest_per_listing(scraped_values(pages))


def refetch_changes(pages: DataFrame) -> DataFrame:
    """Listings fetched more than once whose extracted values changed between fetches.

    Distinct value tuples are counted with nulls equal to each other.
    """
    values = scraped_values(pages)
    per_version = values.groupBy("listing_id", *HOMEAWAY_COLUMNS).agg(
        F.count(F.lit(1)).alias("_pages"), F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last")
    )
    per_listing = per_version.groupBy("listing_id").agg(
        F.sum("_pages").alias("fetches"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_fetch"),
        F.max("_last").alias("last_fetch"),
    )
    return per_listing.where((F.col("fetches") >= 2) & (F.col("versions") >= 2)).select(
        "listing_id", F.col("fetches").cast("long"), "versions", "first_fetch", "last_fetch"
    )


def page_extraction_failures(pages: DataFrame) -> DataFrame:
    """BOOKING and HOMEAWAY pages whose scraper gets no usable values, with the first failing reason.

    Reasons in order: ``no_body`` (no text); for BOOKING ``no_marker`` (no
    latitude or longitude assignment) then ``bad_value`` (not a valid
    coordinate); for HOMEAWAY ``no_state``, ``bad_json`` then
    ``missing_fields`` (any of the five attributes null).
    """
    booking = booking_coordinates()
    # Extracted values leave through one-row generators, so each is computed
    # once: otherwise the filter on the reason is pushed below the projection
    # and repeats every extraction, which overflows the generated code.
    extracted = pages.where(is_booking() | is_homeaway()).select(
        "page_id", "listing_id", "http_status", "html",
        F.inline(F.array(F.struct(
            state_text("html").alias("_state_text"),
            booking["lat"].alias("_lat"),
            booking["lng"].alias("_lng"),
        ))),
    )
    parsed = extracted.select("*", F.inline(F.array(F.struct(parse_state("_state_text").alias("_state")))))
    home = [json_leaf_text("_state", HOMEAWAY_STATE_PATHS[c]) for c in HOMEAWAY_COLUMNS]
    any_missing = F.lit(False)
    for value in home:
        any_missing = any_missing | value.isNull()
    staged = parsed.select("*", F.inline(F.array(F.struct(any_missing.alias("_missing")))))
    no_body = F.col("html").isNull() | (F.col("html") == "")
    lat, lng = F.col("_lat"), F.col("_lng")
    any_missing = F.col("_missing")
    reason = (
        F.when(no_body, "no_body")
        .when(is_booking() & (lat.isNull() | lng.isNull()), "no_marker")
        .when(is_booking() & (latitude(lat).isNull() | longitude(lng).isNull()), "bad_value")
        .when(is_homeaway() & F.col("_state_text").isNull(), "no_state")
        .when(is_homeaway() & F.col("_state").isNull(), "bad_json")
        .when(is_homeaway() & any_missing, "missing_fields")
    )
    return staged.select("page_id", "listing_id", "http_status", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
