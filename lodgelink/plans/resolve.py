"""The resolution job: which listings on different platforms are the same property.

Two entry points, as a data team runs them:

- ``prepare``: clean the listings export, fill missing attributes from the
  HOMEAWAY then the BOOKING scrape table, and tag each row with its geohash.
- ``Resolution``: from a prepared table, fix one id per row, score the
  cross-platform pairs of each zipcode block, link pairs whose better order
  reaches the threshold, find connected components and collect each
  component's distinct listing ids into a group.

``resolve_from_files`` chains both over stored tables and writes the prepared
table and the groups.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.operators.clean import calendar_columns, clean_listings, clean_scrape
from lodgelink.operators.components import label_vertices
from lodgelink.operators.enrich import fill_by_priority, track_sources
from lodgelink.operators.geo import tag_geohash
from lodgelink.operators.groups import collect_groups, component_keys, drop_singletons
from lodgelink.operators.ids import add_row_id
from lodgelink.operators.pair_tiles import joining_links, pairs_reaching
from lodgelink.operators.pairs import link_edges, oriented_pairs, ordered_pairs, pair_inputs, score_candidates
from lodgelink.operators.rules import DEFAULT_RULES, MatchRules
from lodgelink.session import fresh_path, materialize
from lodgelink.sources.sinks import show_groups
from lodgelink.sources.tables import RentalTables, read_listings, read_scrape

# Columns whose provenance the fill tracks when asked to.
FILLED_COLUMNS = ("bathrooms", "bedrooms", "capacity", "lat", "lng")


def prepare(
    listings: DataFrame,
    homeaway: DataFrame,
    booking: DataFrame,
    precision: int = 9,
    track: bool = False,
) -> DataFrame:
    """Clean, fill (listing, then HOMEAWAY, then BOOKING) and geohash.

    Inputs are raw text tables with their null tokens applied. A listing id
    with k scrape rows yields k prepared rows, the counts multiplying across
    both scrape tables. With ``track``, ``_source_<column>`` columns say where
    each filled value came from.
    """
    cleaned = clean_listings(listings)
    if track:
        cleaned = track_sources(cleaned, FILLED_COLUMNS)
        sources = [("homeaway", clean_scrape(homeaway)), ("booking", clean_scrape(booking))]
    else:
        sources = [clean_scrape(homeaway), clean_scrape(booking)]
    filled = fill_by_priority(cleaned, sources)
    if track:
        columns = [c for c in filled.columns if not c.startswith("_source_")]
        filled = filled.select(*columns, *[f"_source_{c}" for c in FILLED_COLUMNS])
    return tag_geohash(filled, precision=precision)


def prepare_folder(spark: SparkSession, folder: str, precision: int = 9) -> DataFrame:
    """``prepare`` over the listings and scrape tables stored in ``folder``."""
    tables = RentalTables(spark, folder)
    return prepare(tables.listings(), tables.homeaway_scrape(), tables.booking_scrape(), precision=precision)


class Resolution:
    """Pairs, links, components and groups of one prepared table.

    The prepared rows get their ids once (written and read back), so every
    step below sees the same row-to-id mapping. Steps are computed on first
    use; ``labelled`` runs the connected-components loop. Only the listing id
    and what the rules read are written with the ids.
    """

    def __init__(self, prepared: DataFrame, rules: MatchRules = DEFAULT_RULES, id_col: str | None = None):
        self.rules = rules
        if id_col is None:
            read = [r.column for r in rules.attributes] + calendar_columns(prepared.columns)
            needed = dict.fromkeys(["listing_id", rules.block_on, rules.differ_on, *read])
            self.rows = add_row_id(prepared.select(*needed), "id")
        else:
            self.rows = prepared.withColumnRenamed(id_col, "id") if id_col != "id" else prepared

    @cached_property
    def pair_inputs(self) -> DataFrame:
        """The compact rule inputs of every pairable row, written once and read by both join sides."""
        return materialize(pair_inputs(self.rows, self.rules), "pair-inputs")

    @cached_property
    def pairs(self) -> DataFrame:
        """Unordered candidate pairs scored in both orders (see ``unordered_pairs``)."""
        return score_candidates(self.pair_inputs, self.rules)

    def scoring_at_least(self, min_score: int) -> DataFrame:
        """The pairs whose better order scores at least ``min_score`` (see ``pairs_reaching``)."""
        return pairs_reaching(self.pair_inputs, self.rules, min_score)

    def ordered(self, detail: bool = False, min_score: int | None = None) -> DataFrame:
        calendar = calendar_columns(self.rows.columns)
        pairs = self.pairs if min_score is None else self.scoring_at_least(min_score)
        return ordered_pairs(pairs, self.rules, detail=detail, calendar=calendar)

    def oriented(self, min_score: int | None = None) -> DataFrame:
        return oriented_pairs(self.pairs if min_score is None else self.scoring_at_least(min_score))

    @cached_property
    def edges(self) -> DataFrame:
        """Every link."""
        return link_edges(self.scoring_at_least(self.rules.threshold), self.rules.threshold)

    @cached_property
    def joining_edges(self) -> DataFrame:
        """Enough links for the components of all (see ``joining_links``)."""
        return joining_links(self.pair_inputs, self.rules, [self.rules.threshold]).select("src", "dst")

    @cached_property
    def labelled(self) -> DataFrame:
        """Every prepared row (id, listing_id, zipcode, platform) with its ``component``."""
        vertices = self.rows.select(
            "id", "listing_id",
            F.col(self.rules.block_on).alias("zipcode"), F.col(self.rules.differ_on).alias("platform"),
        )
        return materialize(label_vertices(vertices, self.joining_edges), "components")

    @cached_property
    def all_groups(self) -> DataFrame:
        """Every component with a non-null listing id: group_id, members, size."""
        return collect_groups(self.labelled)

    @cached_property
    def groups(self) -> DataFrame:
        """Groups of two or more distinct listing ids: group_id, members."""
        return drop_singletons(self.all_groups).select("group_id", "members")

    def keyed_groups(self) -> DataFrame:
        """Groups of two or more listing ids: ``component``, ``group_key`` (the least member) and ``size``."""
        keys = self.component_keys().withColumnRenamed("group_size", "size")
        return drop_singletons(keys).select("component", "group_key", "size")

    def group_members(self) -> DataFrame:
        """One row per group and distinct member: ``component``, ``group_key``, ``listing_id``."""
        members = self.labelled.where(F.col("listing_id").isNotNull()).select("component", "listing_id").distinct()
        return members.join(self.keyed_groups().select("component", "group_key"), "component")

    def component_keys(self) -> DataFrame:
        return component_keys(self.labelled)


def read_sources(
    spark: SparkSession, listings_path: str, homeaway_path: str, booking_path: str, fmt: str = "parquet"
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_listings(spark, listings_path, fmt),
        read_scrape(spark, homeaway_path, fmt),
        read_scrape(spark, booking_path, fmt),
    )


def prepare_listings(
    spark: SparkSession,
    listings_path: str,
    homeaway_path: str,
    booking_path: str,
    output_path: str | None = None,
    fmt: str = "parquet",
    precision: int = 9,
) -> DataFrame:
    """Prepare the listings and write the prepared table; returns the table read back."""
    prepared = prepare(*read_sources(spark, listings_path, homeaway_path, booking_path, fmt), precision=precision)
    return materialize(prepared, "prepared", output_path)


def resolve_groups(
    spark: SparkSession, prepared_path: str, output_path: str | None = None, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Groups from a prepared table stored at ``prepared_path``; writes and returns the groups table."""
    resolution = Resolution(spark.read.parquet(prepared_path), rules)
    return materialize(resolution.groups, "groups", output_path)


def resolve_from_files(
    spark: SparkSession,
    listings_path: str,
    homeaway_path: str,
    booking_path: str,
    output_folder: str | None = None,
    fmt: str = "parquet",
    rules: MatchRules = DEFAULT_RULES,
    show: int = 0,
) -> DataFrame:
    """The whole job: three tables in, the prepared table and the groups table out.

    Writes ``prepared`` and ``groups`` under ``output_folder`` (a fresh folder
    under the session's output root by default) and prints the first
    ``show`` groups untruncated when ``show`` is positive.
    """
    folder = output_folder or fresh_path(spark, "resolution")
    prepared = prepare(
        *read_sources(spark, listings_path, homeaway_path, booking_path, fmt), precision=rules.geohash_precision
    )
    stored = materialize(prepared, "prepared", f"{folder}/prepared")
    groups = materialize(Resolution(stored, rules).groups, "groups", f"{folder}/groups")
    if show > 0:
        show_groups(groups, show)
    return groups
