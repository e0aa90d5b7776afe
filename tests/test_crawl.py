"""Crawling stored URL lists, against a plain-Python reading of the lists and pages."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_folder

import model
from lodgelink.plans import crawl, standard


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_list_line_adds_a_row(spark, name):
    folder = data_folder(name)
    null = {"null": None}
    expected = Counter()
    for table in ("homeaway_scrape", "booking_scrape"):
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            values = [null.get(row.get(c), row.get(c)) for c in ("listing_id", "bathrooms", "bedrooms", "lat", "lng", "capacity")]
            expected[table, *values] += 1

    extracted = {}
    for table, jobs in {"homeaway_scrape": standard.extract_state_fields, "booking_scrape": standard.extract_page_coordinates}.items():
        extracted[table] = {r.page_id: r.asDict() for r in jobs(spark, folder).collect()}
    pages = {}
    for page in sorted(pq.read_table(f"{folder}/rental_pages.parquet").to_pylist(), key=lambda p: (p["fetched_at"], p["page_id"])):
        pages["homeaway_scrape", page["listing_id"], page["url"]] = page["page_id"]
        pages["booking_scrape", page["listing_id"], page["url"].split("?")[0]] = page["page_id"]
    lines = standard.urls_by_platform(spark, folder).where("platform in ('HOMEAWAY', 'BOOKING')").collect()
    for line in lines:
        table = f"{line.platform.lower()}_scrape"
        url = line.url if line.platform == "HOMEAWAY" else line.url.split("?")[0]
        found = extracted[table].get(pages.get((table, line.listing_id, url)), {})
        values = [found.get(c) for c in ("bathrooms", "bedrooms", "lat", "lng", "capacity")]
        expected[table, line.listing_id, *(null.get(v, v) for v in values)] += 1
    assert lines and Counter(map(tuple, crawl.crawl_url_lists(spark, folder).collect())) == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_next_lists_hold_lines_that_lack_values(spark, name, tmp_path):
    folder = data_folder(name)
    needs = {"HOMEAWAY": ["bathrooms", "bedrooms", "capacity", "lat", "lng"], "BOOKING": ["lat", "lng"]}
    held, pages = defaultdict(set), defaultdict(list)
    for row in standard.prepare_listings(spark, folder).collect():
        for platform, columns in needs.items():
            held[platform, row.listing_id] |= {c for c in columns if row[c] is not None}
    for platform, job in {"HOMEAWAY": standard.extract_state_fields, "BOOKING": standard.extract_page_coordinates}.items():
        for row in job(spark, folder).collect():
            read = model.clean_side(row.asDict())
            held[platform, row.listing_id] |= {c for c in needs[platform] if read[c] is not None}
    for page in pq.read_table(f"{folder}/rental_pages.parquet").to_pylist():
        pages[page["listing_id"]].append((page["fetched_at"], page["page_id"], page["http_status"]))
    expected = set()
    for line in standard.urls_by_platform(spark, folder).where("platform in ('HOMEAWAY', 'BOOKING')").collect():
        missing = tuple(c for c in needs[line.platform] if c not in held[line.platform, line.listing_id])
        fetched = pages[line.listing_id]
        if missing:
            expected.add((line.platform, line.listing_id, line.url, missing, len(fetched), max(fetched)[2] if fetched else None))
    found = crawl.next_crawl_lists(spark, folder, f"{tmp_path}/lists").collect()
    assert len(found) == len(expected)
    assert {(r.platform, r.listing_id, r.url, tuple(r.missing), r.fetches, r.last_status) for r in found} == expected
    stored = spark.read.csv(f"{tmp_path}/lists").count()
    assert stored == len(expected) > 0
