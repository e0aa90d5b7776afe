"""The resolution jobs against the brute-force model on the test tables."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from conftest import data_folder
from pyspark.sql import functions as F

import model
from lodgelink.operators.pairs import link_edges, ordered_pairs, oriented_pairs, unordered_pairs
from lodgelink.operators.rules import DEFAULT_RULES
from lodgelink.plans import standard
from lodgelink.plans.resolve import Resolution, prepare
from lodgelink.sources.tables import RentalTables


def records(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    folder = data_folder(request.param)
    rows = model.prepare(records(folder, "listings"), records(folder, "homeaway_scrape"),
                         records(folder, "booking_scrape"))
    pairs = model.scored_pairs(rows)
    return folder, rows, pairs


def test_prepared_rows_match_model(spark, case):
    folder, rows, _ = case
    got = standard.prepare_listings(spark, folder)
    cols = got.columns
    assert cols[-1] == "geoHash" and cols[5:7] == ["lat", "lng"]
    spark_rows = Counter(tuple(r) for r in got.collect())
    model_rows = Counter(tuple(r[c] for c in cols) for r in rows)
    assert spark_rows == model_rows


def test_groups_match_model(spark, case):
    folder, rows, pairs = case
    got = standard.resolve_from_files(spark, folder)
    members = sorted(tuple(r["members"]) for r in got.collect())
    assert members == model.groups(rows, pairs)
    assert got.select("group_id").distinct().count() == got.count()


def test_scores_match_model(spark, case):
    folder, rows, pairs = case
    got = Counter((r[0], r[1], r[2]) for r in standard.score_pairs(spark, folder).collect())
    expected = Counter()
    for i, j, sab, sba in pairs:
        expected[(rows[i]["listing_id"], rows[j]["listing_id"], sab)] += 1
        expected[(rows[j]["listing_id"], rows[i]["listing_id"], sba)] += 1
    assert got == expected


def test_split_blocks_give_same_pairs(spark):
    """A tiny cell size splits every block into a grid; the pairs must not change."""
    t = RentalTables(spark, data_folder("sf0.001"))
    res = Resolution(prepare(t.listings(), t.homeaway_scrape(), t.booking_scrape()))
    plain = unordered_pairs(res.rows, DEFAULT_RULES).select("id_a", "id_b", "score_ab", "score_ba")
    split = unordered_pairs(res.rows, DEFAULT_RULES, cell_rows=3).select("id_a", "id_b", "score_ab", "score_ba")
    assert sorted(plain.collect()) == sorted(split.collect())
    assert plain.count() > 0


def test_candidate_pair_law(spark):
    folder = data_folder("sf0.001")
    pairs = standard.candidate_pairs(spark, folder)
    profile = standard.block_size_profile(spark, folder)
    per_zip = {r[0]: r[1] for r in pairs.groupBy("zipcode").count().collect()}
    for r in profile.collect():
        assert per_zip.get(r["zipcode"], 0) == r["ordered_pairs"]


def test_linked_pairs_orientation(spark):
    folder = data_folder("sf0.001")
    rows = standard.linked_pairs(spark, folder).collect()
    assert rows
    for r in rows:
        assert r["listing_id_a"] is None or r["listing_id_b"] is None or r["listing_id_a"] <= r["listing_id_b"]
        assert max(r["score_ab"], r["score_ba"]) >= 70
    edges = standard.match_edges(spark, folder)
    hist = {r["score"]: r for r in standard.score_histogram(spark, folder).collect()}
    at_70 = min((s for s in hist if s >= 70), default=None)
    assert at_70 is None or hist[at_70]["at_or_above"] == edges.count()


def test_one_way_edge_and_threshold(spark):
    """Made-up rows for the test: the rate test holds one way only; both orders are scored."""
    cal = {f"nights_2026_{m:02d}": "10" for m in range(1, 13)}
    base = dict(listing_id=None, url=None, title=None, platform=None, zipcode="Z1", lat=None, lng=None,
                bedrooms="3", bathrooms="2", beds="1", capacity="8", adr="100", avg_occ="0.5",
                pm_domain_name=None, **cal)
    a = dict(base, listing_id="A", platform="HOMEAWAY", avg_occ="0.6")
    b = dict(base, listing_id="B", platform="BOOKING", avg_occ="0.1", pm_domain_name="x.example")
    schema = ", ".join(f"`{k}` string" for k in a)
    listings = spark.createDataFrame([tuple(a.values()), tuple(b.values())], schema)
    empty_ha = spark.createDataFrame([], "listing_id string, bathrooms string, bedrooms string, lat string, "
                                         "lng string, capacity string")
    empty_bk = spark.createDataFrame([], "listing_id string, lat string, lng string")
    res = Resolution(prepare(listings, empty_ha, empty_bk))
    ordered = {(r["listing_id"], r["other_listing_id"]): r["score"] for r in ordered_pairs(res.pairs).collect()}
    # bedrooms, bathrooms, capacity, adr: 40; occupancy one way only; 12 calendar points.
    assert ordered[("A", "B")] == 52 + 10 * (0.6 > 0.1 - 0.5 and 0.6 < 0.1 + 0.5)
    assert ordered[("B", "A")] == 52 + 10 * (0.1 > 0.6 - 0.5 and 0.1 < 0.6 + 0.5)
    assert oriented_pairs(res.pairs).count() == 1
    assert link_edges(res.pairs, 62).count() == 1
    assert link_edges(res.pairs, 70).count() == 0


def test_row_ids_are_stable(spark):
    folder = data_folder("sf0.001")
    with_ids = standard.add_row_id(spark, folder)
    full = {r["id"]: r["listing_id"] for r in with_ids.collect()}
    pruned = {r["id"]: r["listing_id"] for r in with_ids.select("id", "listing_id").collect()}
    assert full == pruned
    assert with_ids.select("id").distinct().count() == with_ids.count()


def test_groups_survive_repartitioning(spark):
    folder = data_folder("sf0.001")
    t = RentalTables(spark, folder)
    prepared = prepare(t.listings(), t.homeaway_scrape(), t.booking_scrape())
    one = sorted(tuple(r[0]) for r in Resolution(prepared).groups.select("members").collect())
    shuffled = prepared.repartition(7, F.rand(3))
    two = sorted(tuple(r[0]) for r in Resolution(shuffled).groups.select("members").collect())
    assert one == two


def test_match_degree_matches_model(spark, case):
    folder, rows, pairs = case
    candidates = Counter()
    links = Counter()
    for i, j, sab, sba in pairs:
        candidates[i] += 1
        candidates[j] += 1
        if max(sab, sba) >= DEFAULT_RULES.threshold:
            links[i] += 1
            links[j] += 1
    expected = Counter(
        (row["listing_id"], row["zipcode"], candidates[k], links[k]) for k, row in enumerate(rows)
    )
    got = Counter(tuple(r) for r in standard.listing_match_degree(spark, folder).collect())
    assert got == expected


def test_blocking_gaps_match_brute_force(spark, case):
    folder, rows, _ = case
    usable = [r for r in rows if r["geoHash"] is not None and r["zipcode"] is not None and r["platform"] is not None]
    cells = {}
    for a in usable:
        for b in usable:
            if a["geoHash"] == b["geoHash"] and a["platform"] != b["platform"]:
                entry = cells.setdefault(a["geoHash"], [0, 0])
                entry[0] += 1
                entry[1] += a["zipcode"] != b["zipcode"]
    expected = {}
    for cell, (pairs, unblocked) in cells.items():
        members = [r for r in usable if r["geoHash"] == cell]
        zips = {r["zipcode"] for r in members}
        if len(zips) >= 2:
            expected[cell] = (len(members), len(zips), pairs, unblocked)
    for cell in {r["geoHash"] for r in usable} - set(cells):
        members = [r for r in usable if r["geoHash"] == cell]
        zips = {r["zipcode"] for r in members}
        if len(zips) >= 2:
            expected[cell] = (len(members), len(zips), 0, 0)
    got = {r["geohash"]: tuple(r)[1:] for r in standard.blocking_gaps(spark, folder).collect()}
    assert got == expected
