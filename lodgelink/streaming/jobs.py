"""Streaming jobs over one folder of source tables.

Each function reads a table of the folder as a stream, whether it is one file or
a folder of part files, processes everything that is there, and returns the
sink table read back. ``state`` names the folder of the sink table and of the
job's progress: a later call with the same folder takes up only what has arrived
since. Without it the job starts afresh in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelink.session import fresh_path
from lodgelink.sources.tables import LISTINGS, RENTAL_PAGES, RentalTables
from lodgelink.streaming.listings import IncrementalResolution, read_listing_stream, stream_prepare
from lodgelink.streaming.pages import (
    read_page_stream,
    run_to_sink,
    scrape_booking_stream,
    scrape_homeaway_stream,
    upsert_latest_fetch,
)


def _arriving(folder: str, table: str) -> str:
    """A pattern for the table, since Spark streams a single file only from a pattern."""
    return f"{folder}/{table}.parque[t]"


def _run(stream: DataFrame, name: str, state: str | None) -> DataFrame:
    spark = stream.sparkSession
    state = state or fresh_path(spark, name)
    run_to_sink(stream, f"{state}/table", f"{state}/checkpoint")
    return spark.read.parquet(f"{state}/table")


def stream_scrape_booking_coordinates(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """BOOKING coordinates of arriving pages appended to the side table, each page once."""
    pages = read_page_stream(spark, _arriving(folder, RENTAL_PAGES))
    return _run(scrape_booking_stream(pages), "booking-side-stream", state)


def stream_scrape_homeaway_attributes(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """HOMEAWAY attributes of arriving pages appended to the side table, each page once."""
    pages = read_page_stream(spark, _arriving(folder, RENTAL_PAGES))
    return _run(scrape_homeaway_stream(pages), "homeaway-side-stream", state)


def upsert_latest_fetch_attributes(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The latest-fetch side table kept current by upserting each batch of pages."""
    state = state or fresh_path(spark, "latest-fetch")
    return upsert_latest_fetch(spark, _arriving(folder, RENTAL_PAGES), f"{state}/table", f"{state}/checkpoint")


def stream_prepare_listings(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Arriving listings cleaned, filled from static scrape tables, geohashed and appended."""
    tables = RentalTables(spark, folder)
    listings = read_listing_stream(spark, _arriving(folder, LISTINGS))
    prepared = stream_prepare(listings, tables.homeaway_scrape(), tables.booking_scrape())
    return _run(prepared, "prepared-stream", state)


def incremental_resolve_groups(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Groups kept current as listings arrive in batches; returns the groups after the stream."""
    tables = RentalTables(spark, folder)
    state = state or fresh_path(spark, "incremental-resolution")
    handler = IncrementalResolution(f"{state}/state", tables.homeaway_scrape(), tables.booking_scrape())
    listings = read_listing_stream(spark, _arriving(folder, LISTINGS))
    query = (
        listings.writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler.groups(spark)
