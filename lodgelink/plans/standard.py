"""The standard jobs over one folder of source tables.

Each function takes a session and a folder holding ``listings.parquet``,
``homeaway_scrape.parquet``, ``booking_scrape.parquet`` and
``rental_pages.parquet``, runs one job of the resolution workflow and returns
its result as a DataFrame. Jobs whose workflow writes a table write it under
the session's output root (see ``lodgelink.session``) and return the table
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.functions.text import upper_trim
from lodgelink.operators import clean as cleaning
from lodgelink.operators import groups as grouping
from lodgelink.operators import scrape
from lodgelink.operators.enrich import fill_by_priority, fill_from
from lodgelink.operators.geo import tag_geohash
from lodgelink.operators.ids import add_row_id as number_rows
from lodgelink.operators.pair_tiles import every_pair, uneven_pairs
from lodgelink.operators.pairs import oriented_pairs
from lodgelink.operators.rules import DEFAULT_RULES, MatchRules
from lodgelink.plans import audits, reports
from lodgelink.plans.resolve import Resolution, prepare, prepare_folder
from lodgelink.session import fresh_path, materialize
from lodgelink.sources.sinks import show_groups, write_side_table, write_url_lists
from lodgelink.sources.tables import SCRAPE_NULL_TOKEN, RentalTables, apply_null_token, read_csv_text


def _tables(spark: SparkSession, folder: str) -> RentalTables:
    return RentalTables(spark, folder)


def _prepared(spark: SparkSession, folder: str, precision: int = 9) -> DataFrame:
    return prepare_folder(spark, folder, precision)


def _resolution(spark: SparkSession, folder: str) -> Resolution:
    return Resolution(_prepared(spark, folder))


# Reading and cleaning


def scan_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listings export as text with ``NA`` as null."""
    return _tables(spark, folder).listings()


def scan_homeaway_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """The HOMEAWAY scrape table as text with ``null`` as null."""
    return _tables(spark, folder).homeaway_scrape()


def scan_booking_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """The BOOKING scrape table as text with ``null`` as null."""
    return _tables(spark, folder).booking_scrape()


def select_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Only the calendar columns of the listings export."""
    return cleaning.select_calendar(scan_listings(spark, folder))


def trim_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with the matching attributes and calendar columns trimmed."""
    return cleaning.trim_columns(scan_listings(spark, folder))


def normalize_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with zipcode and platform upper-cased and trimmed."""
    return cleaning.normalize_keys(scan_listings(spark, folder))


def validate_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """listing_id with validated lat and lng doubles."""
    return cleaning.validate_coordinates(scan_listings(spark, folder)).select("listing_id", "lat", "lng")


def tag_geohash_cells(spark: SparkSession, folder: str, precision: int = 9) -> DataFrame:
    """listing_id, validated coordinates and their geohash cell (no filling)."""
    return tag_geohash(validate_coordinates(spark, folder), precision=precision)


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """All listing cleaning rules."""
    return cleaning.clean_listings(scan_listings(spark, folder))


def clean_homeaway_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """The HOMEAWAY scrape table ready for filling."""
    return cleaning.clean_scrape(scan_homeaway_scrape(spark, folder))


def clean_booking_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """The BOOKING scrape table ready for filling."""
    return cleaning.clean_scrape(scan_booking_scrape(spark, folder))


def add_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """The listings export with a fixed unique ``id`` per row."""
    return number_rows(scan_listings(spark, folder), "id")


def calendar_as_array(spark: SparkSession, folder: str) -> DataFrame:
    """listing_id and the calendar as one int array per cleaned row."""
    return cleaning.calendar_as_array(clean_listings(spark, folder)).select("listing_id", "calendar")


# Filling


def fill_from_homeaway(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings filled from the HOMEAWAY scrape only."""
    return fill_from(clean_listings(spark, folder), clean_homeaway_scrape(spark, folder))


def fill_by_priority_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings filled from HOMEAWAY, then BOOKING."""
    return fill_by_priority(
        clean_listings(spark, folder), [clean_homeaway_scrape(spark, folder), clean_booking_scrape(spark, folder)]
    )


def prepare_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, filled and geohashed listings, written as the prepared table."""
    return materialize(_prepared(spark, folder), "prepared")


# Pairs and scores


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ordered cross-platform pair of rows within a zipcode block."""
    r = _resolution(spark, folder)
    return every_pair(r.pair_inputs, r.rules, outcomes=False)


def score_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The weighted score of every ordered candidate pair."""
    r = _resolution(spark, folder)
    return every_pair(r.pair_inputs, r.rules).select("listing_id", "other_listing_id", "score")


def explain_pair_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rule outcomes and calendar agreement of every ordered candidate pair."""
    return reports.explain_pairs(_resolution(spark, folder))


def match_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs scoring at least the threshold."""
    r = _resolution(spark, folder)
    t = r.rules.threshold
    return r.ordered(min_score=t).where(F.col("score") >= t).select("listing_id", "other_listing_id", "score")


def linked_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs linked by either order, with both scores."""
    r = _resolution(spark, folder)
    linked = F.greatest("score_ab", "score_ba") >= r.rules.threshold
    return r.oriented(min_score=r.rules.threshold).where(linked).select(
        "listing_id_a", "listing_id_b", "score_ab", "score_ba"
    )


def near_threshold_pairs(spark: SparkSession, folder: str, margin: int = 10) -> DataFrame:
    """Pairs whose better order scores just below the threshold."""
    r = _resolution(spark, folder)
    best = F.greatest("score_ab", "score_ba")
    low = r.rules.threshold - margin
    near = (best >= low) & (best < r.rules.threshold)
    return r.oriented(min_score=low).where(near).select("listing_id_a", "listing_id_b", "score_ab", "score_ba")


def asymmetric_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs whose two orders score differently, flagging one-way links."""
    r = _resolution(spark, folder)
    t = r.rules.threshold
    one_way = (F.col("score_ab") >= t) != (F.col("score_ba") >= t)
    uneven = oriented_pairs(uneven_pairs(r.pair_inputs, r.rules))
    return uneven.select("listing_id_a", "listing_id_b", "score_ab", "score_ba", one_way.alias("one_way"))


# Components and groups


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each prepared row with a listing id, labelled by its component's least listing id."""
    return reports.connected_components(_resolution(spark, folder))


def collect_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every component's distinct listing ids, singletons included."""
    return _resolution(spark, folder).all_groups.select("group_id", "members", "size")


def resolve_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job: write the prepared table and the groups, print the first 1000 groups."""
    out = fresh_path(spark, "resolution")
    stored = materialize(_prepared(spark, folder), "prepared", f"{out}/prepared")
    groups = materialize(Resolution(stored).groups, "groups", f"{out}/groups")
    show_groups(groups, 1000)
    return groups


def resolve_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups from the prepared table, read back from where preparation wrote it."""
    prepared_path = fresh_path(spark, "prepared")
    _prepared(spark, folder).write.parquet(prepared_path)
    groups = Resolution(spark.read.parquet(prepared_path)).groups
    return materialize(groups, "groups")


def preview_groups(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """At most ``n`` resolved groups, printed untruncated."""
    preview = _resolution(spark, folder).groups.orderBy("group_id").limit(n)
    show_groups(preview, n)
    return preview


def listing_group_map(spark: SparkSession, folder: str) -> DataFrame:
    """listing_id to group key and size, written as a table for downstream joins."""
    return materialize(reports.listing_group_map(_resolution(spark, folder)), "listing-group-map")


def resolve_custom_rules(
    spark: SparkSession,
    folder: str,
    weights: dict[str, int] | None = None,
    tolerances: dict[str, float] | None = None,
    threshold: int = DEFAULT_RULES.threshold,
    precision: int = DEFAULT_RULES.geohash_precision,
    block_on: str = DEFAULT_RULES.block_on,
    differ_on: str = DEFAULT_RULES.differ_on,
) -> DataFrame:
    """The whole resolution with caller-chosen weights, tolerances, threshold, precision and blocking."""
    rules = MatchRules(threshold=threshold, geohash_precision=precision, block_on=block_on, differ_on=differ_on)
    rules = rules.with_weights(**(weights or {})).with_tolerances(**(tolerances or {}))
    return materialize(Resolution(_prepared(spark, folder, precision), rules).groups, "groups")


# Reports on the resolution


def group_bridge_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Single links whose removal would split a group of listing ids."""
    return reports.group_bridge_edges(_resolution(spark, folder))


def group_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_summary(_resolution(spark, folder))


def group_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.group_size_histogram(_resolution(spark, folder))


def platform_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_overlap(_resolution(spark, folder))


def groups_by_zipcode(spark: SparkSession, folder: str) -> DataFrame:
    return reports.groups_by_zipcode(_resolution(spark, folder))


def same_platform_groups(spark: SparkSession, folder: str) -> DataFrame:
    return reports.same_platform_groups(_resolution(spark, folder))


def unmatched_listings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmatched_listings(_resolution(spark, folder))


def listing_match_degree(spark: SparkSession, folder: str) -> DataFrame:
    return reports.listing_match_degree(_resolution(spark, folder))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_histogram(_resolution(spark, folder))


def rule_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rule_hit_rates(_resolution(spark, folder))


# Audits and profiles


def block_size_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.block_size_profile(_prepared(spark, folder))


def hot_blocks_top20(spark: SparkSession, folder: str) -> DataFrame:
    return audits.hot_blocks(audits.block_size_profile(_prepared(spark, folder)), 20)


def approx_distinct_listings_per_zipcode(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_distinct_per_block(clean_listings(spark, folder))


def listing_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Null and repeated listing ids of the export, reported before resolution runs."""
    return audits.key_audit(scan_listings(spark, folder))


def listing_value_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable listing values, written to a quarantine table."""
    return materialize(audits.listing_value_quarantine(scan_listings(spark, folder)), "value-quarantine")


def fill_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    tracked = prepare(t.listings(), t.homeaway_scrape(), t.booking_scrape(), track=True)
    return audits.fill_coverage(tracked)


def scrape_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.scrape_duplicates({"homeaway_scrape": t.homeaway_scrape(), "booking_scrape": t.booking_scrape()})


def blocking_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Geohash cells split across zipcodes, with the cross-platform pairs zipcode blocking skips."""
    return audits.blocking_gaps(_prepared(spark, folder))


def geohash_cell_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return audits.geohash_cell_occupancy(_prepared(spark, folder))


def shared_point_listings(spark: SparkSession, folder: str) -> DataFrame:
    return audits.shared_points(_prepared(spark, folder), 10)


def key_variants(spark: SparkSession, folder: str) -> DataFrame:
    return audits.key_variants(scan_listings(spark, folder))


# Stored pages


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).rental_pages()


def strip_url_query(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.strip_url_query(_pages(spark, folder))


def extract_page_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.extract_page_coordinates(_pages(spark, folder))


def extract_page_state(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.extract_page_state(_pages(spark, folder))


def extract_state_fields(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.extract_state_fields(scrape.extract_page_state(_pages(spark, folder)))


def scrape_booking_coordinates(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The BOOKING side table from stored pages, appended as CSV to the table at ``path`` (by default a new one)."""
    return _append_side_table(scrape.scrape_booking_coordinates(_pages(spark, folder)), "booking-side-table", path)


def scrape_homeaway_attributes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The HOMEAWAY side table from stored pages, appended as CSV to the table at ``path`` (by default a new one)."""
    return _append_side_table(scrape.scrape_homeaway_attributes(_pages(spark, folder)), "homeaway-side-table", path)


def _append_side_table(rows: DataFrame, name: str, path: str | None) -> DataFrame:
    path = path or fresh_path(rows.sparkSession, name)
    write_side_table(rows, path)
    return read_csv_text(rows.sparkSession, path, ", ".join(f"{c} string" for c in rows.columns))


def page_extraction_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Pages the scrapers cannot use, written to a quarantine table."""
    return materialize(scrape.page_extraction_failures(_pages(spark, folder)), "page-quarantine")


def refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.refetch_changes(_pages(spark, folder))


def latest_fetch_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return scrape.latest_fetch_attributes(_pages(spark, folder))


def fill_from_latest_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared listings filled from each listing's latest stored fetch."""
    latest = scrape.latest_fetch_attributes(_pages(spark, folder))
    homeaway = latest.where(scrape.is_homeaway()).select("listing_id", *scrape.HOMEAWAY_COLUMNS)
    booking = latest.where(scrape.is_booking()).select("listing_id", "lat", "lng")
    homeaway = apply_null_token(homeaway, SCRAPE_NULL_TOKEN)
    booking = apply_null_token(booking, SCRAPE_NULL_TOKEN)
    return prepare(scan_listings(spark, folder), homeaway, booking)


def prepare_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The listings prepared with both fill sources scraped from stored pages."""
    pages = _pages(spark, folder)
    homeaway = materialize(scrape.scrape_homeaway_attributes(pages), "homeaway-from-pages")
    booking = materialize(scrape.scrape_booking_coordinates(pages), "booking-from-pages")
    homeaway = apply_null_token(homeaway, SCRAPE_NULL_TOKEN)
    booking = apply_null_token(booking, SCRAPE_NULL_TOKEN)
    return prepare(scan_listings(spark, folder), homeaway, booking)


def _page_groups(spark: SparkSession, folder: str) -> DataFrame:
    return Resolution(prepare_from_pages(spark, folder)).groups


def resolve_from_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Resolution with both fill sources scraped from stored pages; writes both side tables and the groups."""
    return materialize(_page_groups(spark, folder), "groups")


def group_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How groups change when the fill sources are scraped from stored pages instead of the scrape tables."""
    before = materialize(_resolution(spark, folder).groups, "groups")
    after = materialize(_page_groups(spark, folder), "groups")
    return grouping.group_changes(before, after)


def urls_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct listing URLs per cleaned platform, written as one headerless list per platform."""
    listings = scan_listings(spark, folder)
    urls = (
        listings.where(F.col("listing_id").isNotNull() & F.col("url").isNotNull())
        .select(upper_trim("platform").alias("platform"), "listing_id", "url")
        .where(F.col("platform").isNotNull())
        .distinct()
    )
    urls = materialize(urls, "url-list-rows")
    write_url_lists(urls, fresh_path(spark, "url-lists"))
    return urls
