"""Streaming scrapers over a growing page store.

New page files are read as they land; each micro-batch is extracted with the
same expressions as the batch scrapers. Progress lives in the query's
checkpoint folder and the file sink commits each batch once, so a stop and
restart neither loses nor repeats a page. Late pages (old ``fetched_at``) are
ordinary rows here: nothing is dropped by event time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.operators.scrape import (
    HOMEAWAY_COLUMNS,
    is_booking,
    is_homeaway,
    latest_per_listing,
    scrape_booking_coordinates,
    scrape_homeaway_attributes,
    scraped_values,
)

LATEST_COLUMNS = ("listing_id", "page_id", "fetched_at", *HOMEAWAY_COLUMNS)


def read_parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New parquet files at ``path``, a folder or a pattern, as a stream.

    The schema is taken from the files already there. Each trigger takes at
    most ``max_files_per_trigger`` new files when given.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_page_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The page store (page_id, listing_id, url, fetched_at, http_status, html) as a stream."""
    return read_parquet_stream(spark, path, max_files_per_trigger)


def run_to_sink(stream: DataFrame, output: str, checkpoint: str, once: bool = True) -> None:
    """Append the stream to a parquet folder, exactly once per batch; process what is there and stop."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    query = writer.start(output)
    if once:
        query.awaitTermination()


def scrape_booking_stream(pages: DataFrame) -> DataFrame:
    """BOOKING side-table rows, with page_id, for each arriving BOOKING page."""
    return scrape_booking_coordinates(pages, keep_page_id=True)


def scrape_homeaway_stream(pages: DataFrame) -> DataFrame:
    """HOMEAWAY side-table rows, with page_id, for each arriving HOMEAWAY page."""
    return scrape_homeaway_attributes(pages, keep_page_id=True)


class VersionedTable:
    """A keyed table rewritten as one immutable version per micro-batch.

    Version ``b`` is written by batch ``b`` and read by batch ``b + 1``
    (streaming batch ids are consecutive). A finished version is then added to a
    list, whose last entry is the current version; readers always find the
    list complete. Re-running a batch after a failure rewrites the same
    version from the same inputs.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def version_path(self, batch_id: int) -> str:
        return f"{self.path}/version={batch_id:012d}"

    def finished_path(self) -> str:
        return f"{self.path}/finished"

    def previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        return spark.read.parquet(self.version_path(batch_id - 1)) if batch_id > 0 else None

    def commit(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df.write.mode("overwrite").parquet(self.version_path(batch_id))
        finished = spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("version")
        finished.write.mode("append").parquet(self.finished_path())

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The newest finished version, or None before the first."""
        try:
            finished = spark.read.parquet(self.finished_path())
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return spark.read.parquet(self.version_path(finished.agg(F.max("version")).first()[0]))


class LatestFetchUpsert:
    """``foreachBatch`` handler that keeps one row per listing: its latest fetch.

    Each batch is reduced to its latest page per listing, merged with the
    version written by the previous batch and written as this batch's
    version. A page replaces the stored row only when its (fetched_at,
    page_id) is greater, so a late, older fetch never overwrites a newer one,
    and applying a batch twice gives the same table.
    """

    def __init__(self, table: VersionedTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pages = batch.where(is_booking() | is_homeaway())
        incoming = latest_per_listing(scraped_values(pages))
        previous = self.table.previous(spark, batch_id)
        merged = incoming if previous is None else previous.unionByName(incoming)
        self.table.commit(latest_per_listing(merged), batch_id)


def upsert_latest_fetch(
    spark: SparkSession,
    pages_path: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the latest-fetch upsert over all new pages and return the current table."""
    table = VersionedTable(table_path)
    stream = read_page_stream(spark, pages_path, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(LatestFetchUpsert(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = table.current(spark)
    if current is None:
        return spark.createDataFrame([], _latest_schema())
    return current.select(*LATEST_COLUMNS)


def _latest_schema() -> str:
    return (
        "listing_id string, page_id bigint, fetched_at timestamp, bathrooms string, bedrooms string, "
        "lat string, lng string, capacity string"
    )
