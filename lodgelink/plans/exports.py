"""CSV exports of the source tables: written, loaded back unchanged and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgelink.session import fresh_path, materialize
from lodgelink.sources.sinks import write_csv_text
from lodgelink.sources.tables import BOOKING_SCRAPE, HOMEAWAY_SCRAPE, LISTINGS, read_listings, read_scrape, table_path


def load_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The listings loaded from a CSV export; both scrape exports are loaded and stored as well."""
    exports = fresh_path(spark, "csv-exports")
    loaded = {}
    for name, read in ((LISTINGS, read_listings), (HOMEAWAY_SCRAPE, read_scrape), (BOOKING_SCRAPE, read_scrape)):
        write_csv_text(spark.read.parquet(table_path(folder, name)), f"{exports}/{name}")
        loaded[name] = materialize(read(spark, f"{exports}/{name}", "csv"), f"loaded-{name}")
    return loaded[LISTINGS]
