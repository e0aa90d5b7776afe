"""Crawl jobs: from stored URL lists to scrape tables, with pages taken from the page store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.functions.pages import url_before_query
from lodgelink.operators.clean import clean_scrape
from lodgelink.operators.scrape import HOMEAWAY_COLUMNS, booking_coordinates, homeaway_attributes
from lodgelink.plans.resolve import prepare_folder
from lodgelink.plans.standard import urls_by_platform
from lodgelink.session import fresh_path, materialize
from lodgelink.sources.sinks import write_side_table, write_url_lists
from lodgelink.sources.tables import (
    BOOKING_SCRAPE, HOMEAWAY_SCRAPE, SCRAPE_NULL_TOKEN, RentalTables, apply_null_token, read_csv_text, read_url_list,
)

#: The scraped platforms: their table, what their pages supply, and whether URLs are fetched without their query.
SCRAPERS = {
    "HOMEAWAY": (HOMEAWAY_SCRAPE, homeaway_attributes, False),
    "BOOKING": (BOOKING_SCRAPE, booking_coordinates, True),
}


def latest_pages(pages: DataFrame, values: dict, cut_query: bool) -> DataFrame:
    """``listing_id, fetch_url`` and the extracted ``values`` of the latest page fetched for both.

    Values are extracted before the latest page is chosen, so page texts are not shuffled.
    """
    url = url_before_query("url") if cut_query else F.col("url")
    read = pages.select("listing_id", url.alias("fetch_url"), "fetched_at", "page_id", F.struct(*(v.alias(c) for c, v in values.items())).alias("found"))
    latest = F.max_by("found", F.struct("fetched_at", "page_id"))
    return read.groupBy("listing_id", "fetch_url").agg(latest.alias("found")).select("listing_id", "fetch_url", "found.*")


def crawl(urls: DataFrame, pages: DataFrame, platform: str) -> DataFrame:
    """One scrape row per line of a platform's URL list; a line without a page or usable values keeps its row, with nulls."""
    _, extract, cut_query = SCRAPERS[platform]
    values = extract()
    url = url_before_query("url") if cut_query else F.col("url")
    lines = urls.select("listing_id", url.alias("fetch_url"))
    return lines.join(latest_pages(pages, values, cut_query), ["listing_id", "fetch_url"], "left").select("listing_id", *values)


def crawl_url_lists(spark: SparkSession, folder: str, lists: str | None = None) -> DataFrame:
    """Both scrapers run over stored URL lists, their rows appended to copies of the existing scrape tables.

    ``lists`` names a folder of headerless ``listing_id,url`` lists by platform; without
    it they are written from the listings first. The result holds both grown tables.
    """
    tables = RentalTables(spark, folder)
    if lists is None:
        lists = fresh_path(spark, "crawl-lists")
        write_url_lists(urls_by_platform(spark, folder), lists)
    grown = []
    for platform, (name, extract, _) in SCRAPERS.items():
        existing = spark.read.parquet(tables.path(name))
        path = fresh_path(spark, name)
        write_side_table(existing, path)
        urls = read_url_list(spark, f"{lists}/platform={platform}")
        found = crawl(urls, tables.rental_pages(), platform)
        write_side_table(found.select(*existing.columns), path)
        table = apply_null_token(read_csv_text(spark, path, ", ".join(f"{c} string" for c in existing.columns)), SCRAPE_NULL_TOKEN)
        missing = {c: F.lit(None).cast("string") for c in HOMEAWAY_COLUMNS if c not in table.columns}
        grown.append(table.withColumns(missing).select(
            F.lit(name).alias("table_name"), "listing_id", "bathrooms", "bedrooms", "lat", "lng", "capacity"
        ))
    return grown[0].union(grown[1])


def known_columns(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Per ``listing_id``, which of ``columns`` hold a value in any row, as the array ``name``."""
    held = F.array_compact(F.array(*(F.when(F.max(F.col(c).isNotNull()), F.lit(c)) for c in columns)))
    return rows.groupBy("listing_id").agg(held.alias(name))


def lines_to_crawl(urls: DataFrame, prepared: DataFrame, pages: DataFrame) -> DataFrame:
    """The lines (``platform, listing_id, url``) whose page could supply a value that their listing lacks.

    A value is lacking when neither the prepared rows of the listing nor any stored page
    of it, read as its platform's scraper does, hold one. ``missing`` names these columns in
    order; ``fetches`` and ``last_status`` say how often the listing was fetched and with what result.
    """
    history = pages.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("fetches"), F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status")
    )
    known = known_columns(prepared, list(HOMEAWAY_COLUMNS), "known")
    chosen = []
    for platform, (_, extract, _) in SCRAPERS.items():
        values = extract()
        read = pages.select("listing_id", *(v.alias(c) for c, v in values.items()))
        seen = known_columns(clean_scrape(apply_null_token(read, SCRAPE_NULL_TOKEN, list(values))), list(values), "seen")
        lines = urls.where(F.col("platform") == platform).join(known, "listing_id", "left").join(seen, "listing_id", "left")
        none = F.array().cast("array<string>")
        held = F.concat(F.coalesce("known", none), F.coalesce("seen", none))
        missing = F.array_except(F.array(*map(F.lit, sorted(values))), held)
        chosen.append(lines.select("platform", "listing_id", "url", missing.alias("missing")).where(F.size("missing") > 0))
    return chosen[0].union(chosen[1]).join(history, "listing_id", "left").select(
        "platform", "listing_id", "url", "missing", F.coalesce("fetches", F.lit(0)).alias("fetches"),
        F.col("last_status").cast("int").alias("last_status"),
    )


def next_crawl_lists(spark: SparkSession, folder: str, lists: str | None = None) -> DataFrame:
    """The lines worth crawling next, also written as one headerless list per platform (to ``lists``, by default a new folder)."""
    prepared, pages = prepare_folder(spark, folder), RentalTables(spark, folder).rental_pages()
    lines = materialize(lines_to_crawl(urls_by_platform(spark, folder), prepared, pages), "next-crawl")
    write_url_lists(lines, lists or fresh_path(spark, "next-crawl-lists"))
    return lines
