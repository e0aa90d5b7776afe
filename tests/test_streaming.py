"""Streaming jobs over several files, stopped and resumed, against their batch versions."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from conftest import data_folder
from pyspark.sql import functions as F

from lodgelink.operators import scrape
from lodgelink.plans import standard
from lodgelink.plans.resolve import Resolution, prepare
from lodgelink.sources.tables import RentalTables
from lodgelink.streaming import jobs
from lodgelink.streaming.listings import IncrementalResolution, read_listing_stream, stream_prepare
from lodgelink.streaming.pages import read_page_stream, run_to_sink, scrape_booking_stream, upsert_latest_fetch


def split_into_files(source: str, folder: str, parts: int, name: str, reverse: bool = False) -> list[str]:
    table = pq.read_table(source)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    pieces = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        pieces = pieces[::-1]
    paths = []
    for i, piece in enumerate(pieces):
        path = f"{folder}/{name}-{i:03d}.parquet"
        pq.write_table(piece, path)
        paths.append(path)
    return paths


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="lodgelink-stream-test-")


def test_booking_stream_resumes_without_loss_or_repeat(spark, scratch):
    source = f"{data_folder('sf0.01')}/rental_pages.parquet"
    table = pq.read_table(source)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{inbox}/p-000.parquet")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run_to_sink(scrape_booking_stream(read_page_stream(spark, inbox, max_files_per_trigger=1)), out, ck)
    first = spark.read.parquet(out).count()
    pq.write_table(table.slice(half, table.num_rows - half), f"{inbox}/p-001.parquet")
    run_to_sink(scrape_booking_stream(read_page_stream(spark, inbox, max_files_per_trigger=1)), out, ck)
    got = spark.read.parquet(out)
    batch = scrape.scrape_booking_coordinates(spark.read.parquet(source), keep_page_id=True)
    assert first < got.count()
    assert sorted(got.collect()) == sorted(batch.select(*got.columns).collect())
    assert got.select("page_id").distinct().count() == got.count()


def test_latest_fetch_upsert_ignores_older_late_pages(spark, scratch):
    source = f"{data_folder('sf0.01')}/rental_pages.parquet"
    inbox = f"{scratch}/pages"
    os.makedirs(inbox)
    # Newest pages arrive first, so later batches carry older fetches.
    split_into_files(source, inbox, 4, "pages", reverse=True)
    got = upsert_latest_fetch(spark, inbox, f"{scratch}/table", f"{scratch}/ck", max_files_per_trigger=1)
    expected = scrape.latest_fetch_attributes(spark.read.parquet(source))
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def test_stream_prepare_equals_batch(spark, scratch):
    folder = data_folder("sf0.001")
    t = RentalTables(spark, folder)
    inbox = f"{scratch}/listings"
    os.makedirs(inbox)
    split_into_files(f"{folder}/listings.parquet", inbox, 3, "listings")
    stream = stream_prepare(read_listing_stream(spark, inbox, max_files_per_trigger=1),
                            t.homeaway_scrape(), t.booking_scrape())
    run_to_sink(stream, f"{scratch}/out", f"{scratch}/ck")
    got = spark.read.parquet(f"{scratch}/out")
    batch = prepare(t.listings(), t.homeaway_scrape(), t.booking_scrape())
    assert got.columns == batch.columns
    assert sorted(got.collect(), key=repr) == sorted(batch.collect(), key=repr)


def test_row_ids_of_batches_with_many_partitions(spark, scratch):
    handler = IncrementalResolution(f"{scratch}/state", None, None)
    for batch in range(2):
        handler._store(spark.range(1000).toDF("value").repartition(150), batch)
    rows = handler._rows(spark, F.lit(True))
    assert sorted(r["id"] for r in rows.collect()) == list(range(2000))
    assert {r["id"] for r in handler._rows(spark, F.col("batch") == 1).collect()} == set(range(1000, 2000))


def members(df):
    return sorted(tuple(r["members"]) for r in df.collect())


def all_rows(df):
    return sorted(df.collect(), key=repr)


@pytest.mark.parametrize(
    "table, job, batch, result",
    [
        ("rental_pages", jobs.stream_scrape_booking_coordinates, standard.scrape_booking_coordinates, all_rows),
        ("rental_pages", jobs.stream_scrape_homeaway_attributes, standard.scrape_homeaway_attributes, all_rows),
        ("rental_pages", jobs.upsert_latest_fetch_attributes, standard.latest_fetch_attributes, all_rows),
        ("listings", jobs.stream_prepare_listings, standard.prepare_listings, all_rows),
        ("listings", jobs.incremental_resolve_groups, standard.resolve_groups, members),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_jobs_read_part_files_and_resume(spark, scratch, table, job, batch, result):
    for name in ("listings", "homeaway_scrape", "booking_scrape", "rental_pages"):
        os.makedirs(f"{scratch}/{name}.parquet")
        if name != table:
            split_into_files(f"{data_folder('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet", 2, "part")
    rows = pq.read_table(f"{data_folder('sf0.001')}/{table}.parquet")
    third = rows.num_rows // 3
    for part in range(2):
        pq.write_table(rows.slice(part * third, third), f"{scratch}/{table}.parquet/part-{part}.parquet")
    first = job(spark, scratch, state=f"{scratch}/state").count()
    pq.write_table(rows.slice(2 * third), f"{scratch}/{table}.parquet/part-2.parquet")
    got = job(spark, scratch, state=f"{scratch}/state")
    assert 0 < first < got.count()
    expected = batch(spark, scratch)
    assert result(got.select(*expected.columns)) == result(expected)


def test_incremental_groups_equal_batch_groups(spark, scratch):
    folder = data_folder("sf0.001")
    t = RentalTables(spark, folder)
    inbox = f"{scratch}/listings"
    os.makedirs(inbox)
    split_into_files(f"{folder}/listings.parquet", inbox, 4, "listings")
    handler = IncrementalResolution(f"{scratch}/state", t.homeaway_scrape(), t.booking_scrape())
    query = (
        read_listing_stream(spark, inbox, max_files_per_trigger=1)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{scratch}/ck")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    got = sorted(tuple(r["members"]) for r in handler.groups(spark).collect())
    batch = Resolution(prepare(t.listings(), t.homeaway_scrape(), t.booking_scrape())).groups
    assert got == sorted(tuple(r["members"]) for r in batch.collect())
    group_map = handler.group_map.current(spark)
    assert group_map.where(F.col("listing_id").isNull()).count() == 0
    assert handler.labels.current(spark).count() == batch.sparkSession.read.parquet(
        f"{scratch}/state/rows").count()
