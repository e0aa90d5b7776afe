"""Readers for the listings export, the scrape tables and the page store.

Every listing and scrape column is text: the readers never infer types, and
the cleaning operators decide how each column is read. Each source has its own
null token: ``NA`` in the listings export, ``null`` in the scrape tables (what
the scrapers print for a missing JSON value).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.functions.text import null_token

LISTINGS_NULL_TOKEN = "NA"
SCRAPE_NULL_TOKEN = "null"

LISTINGS = "listings"
HOMEAWAY_SCRAPE = "homeaway_scrape"
BOOKING_SCRAPE = "booking_scrape"
RENTAL_PAGES = "rental_pages"
PROPERTY_LABELS = "property_labels"


def table_path(folder: str, name: str) -> str:
    """Path of the parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def apply_null_token(df: DataFrame, token: str, columns: list[str] | None = None) -> DataFrame:
    """Null every value exactly equal to ``token`` in the given (default: all string) columns."""
    targets = columns if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    ]
    return df.withColumns({c: null_token(c, token) for c in targets})


def _all_text(df: DataFrame) -> DataFrame:
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


# CSV files hold text unchanged: quotes inside quoted cells are doubled, a
# missing value is an unquoted empty cell and the empty string a quoted one.
CSV_FORMAT = {
    "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
# For Spark's reader, which would otherwise take quoted empty cells for missing ones.
_NO_NULL_TOKEN = "\x00"


def read_csv_text(spark: SparkSession, path: str, schema: str | None = None, header: bool = True) -> DataFrame:
    """CSV files with every cell as text, just as written.

    Cells may span lines, so one task reads a whole file: export large tables as
    many files, or as parquet. A record with more or fewer cells than the header
    is malformed and left out, whichever columns are read.
    """
    reader = spark.read.options(**CSV_FORMAT).option("columnPruning", False)
    return reader.csv(
        path, schema=schema, header=header, multiLine=True, mode="DROPMALFORMED",
        nullValue=_NO_NULL_TOKEN, emptyValue="",
    )


def read_listings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The listings export, all text, with ``NA`` as null."""
    if fmt == "csv":
        return apply_null_token(read_csv_text(spark, path), LISTINGS_NULL_TOKEN)
    return apply_null_token(_all_text(spark.read.format(fmt).load(path)), LISTINGS_NULL_TOKEN)


def read_scrape(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A scrape side table, all text, with ``null`` as null."""
    if fmt == "csv":
        return apply_null_token(read_csv_text(spark, path), SCRAPE_NULL_TOKEN)
    return apply_null_token(_all_text(spark.read.format(fmt).load(path)), SCRAPE_NULL_TOKEN)


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The page store: page_id, listing_id, url, fetched_at, http_status, html."""
    return spark.read.format(fmt).load(path)


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """A headerless ``listing_id,url`` list, as the page scrapers take it, values as written."""
    return read_csv_text(spark, path, "listing_id string, url string", header=False)


class RentalTables:
    """The four source tables stored as parquet in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def listings(self) -> DataFrame:
        return read_listings(self.spark, self.path(LISTINGS))

    def homeaway_scrape(self) -> DataFrame:
        return read_scrape(self.spark, self.path(HOMEAWAY_SCRAPE))

    def booking_scrape(self) -> DataFrame:
        return read_scrape(self.spark, self.path(BOOKING_SCRAPE))

    def rental_pages(self) -> DataFrame:
        return read_pages(self.spark, self.path(RENTAL_PAGES))
