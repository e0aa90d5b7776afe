"""Pair reports, components and audits of whole tables against the brute-force model."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_folder

import model
from lodgelink.plans import standard

RULES = {"bedrooms": "bedrooms", "bathrooms": "bathrooms", "capacity": "capacity", "geohash": "geoHash", "domain": "pm_domain_name"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    folder = data_folder(request.param)
    listings, homeaway, booking = (
        pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("listings", "homeaway_scrape", "booking_scrape")
    )
    rows = model.prepare(listings, homeaway, booking)
    return folder, listings, rows, model.scored_pairs(rows)


def oriented(rows, pair):
    """The pair with its lesser listing id first (null before all); of equal ids the larger score first."""
    i, j, sab, sba = pair
    ends = [(rows[i]["listing_id"], sab), (rows[j]["listing_id"], sba)]
    a, b = sorted(ends, key=lambda e: (e[0] is not None, e[0] or "", -e[1]))
    return a[0], b[0], a[1], b[1]


def test_pairs_near_the_threshold(spark, case):
    folder, _, rows, pairs = case
    expected = Counter(oriented(rows, p) for p in pairs if 60 <= max(p[2:]) < 70)
    assert Counter(map(tuple, standard.near_threshold_pairs(spark, folder).collect())) == expected


def test_pairs_whose_orders_differ(spark, case):
    folder, _, rows, pairs = case
    expected = Counter((*oriented(rows, p), (p[2] >= 70) != (p[3] >= 70)) for p in pairs if p[2] != p[3])
    assert Counter(map(tuple, standard.asymmetric_pairs(spark, folder).collect())) == expected


def test_rule_hits_and_explanations(spark, case):
    folder, _, rows, pairs = case
    met, linked, explained = Counter(), Counter(), Counter()
    for i, j, sab, sba in pairs:
        equal = {rule: rows[i][c] is not None and rows[i][c] == rows[j][c] for rule, c in RULES.items()}
        for a, b, own in ((i, j, sab), (j, i, sba)):
            explained[rows[a]["listing_id"], rows[b]["listing_id"], own, *equal.values()] += 1
            met.update(rule for rule, holds in equal.items() if holds)
            linked.update(rule for rule, holds in equal.items() if holds and own >= 70)
    hits = {r.rule: r for r in standard.rule_hit_rates(spark, folder).collect()}
    for rule in RULES:
        assert (hits[rule].pairs, hits[rule].linked_pairs) == (met[rule], linked[rule])
        assert hits[rule].share == pytest.approx(met[rule] / (2 * len(pairs)))
    found = standard.explain_pair_scores(spark, folder).select(
        "listing_id", "other_listing_id", "score", *(f"{rule}_match" for rule in RULES)
    )
    assert Counter(map(tuple, found.collect())) == explained


def test_components_and_their_groups(spark, case):
    folder, _, rows, pairs = case
    links = defaultdict(set)
    for i, j, sab, sba in pairs:
        if max(sab, sba) >= 70:
            links[i].add(j)
            links[j].add(i)
    labels, groups, seen = Counter(), [], set()
    for start in range(len(rows)):
        component, open_ = [], [start] * (start not in seen)
        seen.update(open_)
        while open_:
            component.append(row := open_.pop())
            open_.extend(links[row] - seen)
            seen.update(links[row])
        ids = [rows[i]["listing_id"] for i in component if rows[i]["listing_id"] is not None]
        labels.update((x, min(ids)) for x in ids)
        if ids:
            groups.append(tuple(sorted(set(ids))))
    assert Counter(map(tuple, standard.connected_components(spark, folder).collect())) == labels
    found = standard.collect_groups(spark, folder).collect()
    assert sorted(tuple(r.members) for r in found) == sorted(groups)
    assert all(r.size == len(r.members) for r in found)
    shown = [tuple(r.members) for r in standard.preview_groups(spark, folder, 3).collect()]
    several = [g for g in groups if len(g) > 1]
    assert len(shown) == min(3, len(several)) and set(shown) <= set(several)


def test_sources_of_filled_values(spark, case):
    folder, listings, rows, _ = case
    found = {(r["column"], r["source"]): r["rows"] for r in standard.fill_coverage(spark, folder).collect()}
    for column in ("bathrooms", "bedrooms", "capacity", "lat", "lng"):
        own = {source: n for (c, source), n in found.items() if c == column}
        assert sum(own.values()) == len(rows)
        assert own.get("none", 0) == sum(r[column] is None for r in rows)


def test_map_points_and_cells(spark, case):
    folder, _, rows, _ = case
    points, cells = defaultdict(set), defaultdict(list)
    for r in rows:
        if r["lat"] is not None and r["lng"] is not None:
            points[r["lat"], r["lng"]].add(r["listing_id"])
            cells[r["geoHash"]].append(r)
    expected = {p: sorted(ids - {None}) for p, ids in points.items() if len(ids - {None}) >= 10}
    assert {(r.lat, r.lng): r.listing_ids for r in standard.shared_point_listings(spark, folder).collect()} == expected
    counted = {
        cell: (len(own), *(len({r[c] for r in own} - {None}) for c in ("listing_id", "platform", "zipcode")))
        for cell, own in cells.items()
    }
    assert {r[0]: tuple(r)[1:] for r in standard.geohash_cell_occupancy(spark, folder).collect()} == counted


def test_unreadable_values(spark, case):
    folder, listings, _, _ = case
    readers = {"lat": lambda v: model.coordinate(v, 90.0), "lng": lambda v: model.coordinate(v, 180.0)}
    readers |= dict.fromkeys(("adr", "avg_occ"), model.read_double)
    readers |= dict.fromkeys((c for c in listings[0] if c.startswith("nights_")), model.read_int)
    expected = Counter()
    for row in listings:
        values = {c: model.na(v, "NA") for c, v in row.items()}
        for c, read in readers.items():
            if model.trim(values[c]) and read(values[c]) is None:
                expected[values["listing_id"], c, values[c]] += 1
    assert Counter(map(tuple, standard.listing_value_quarantine(spark, folder).collect())) == expected


def test_estimated_listings_per_zipcode(spark, case):
    folder, _, rows, _ = case
    listings = defaultdict(set)
    for r in rows:
        if r["zipcode"] is not None:
            listings[r["zipcode"]].add(r["listing_id"])
    found = {r.zipcode: r.approx_listings for r in standard.approx_distinct_listings_per_zipcode(spark, folder).collect()}
    assert found == {z: pytest.approx(len(ids - {None}), rel=0.05) for z, ids in listings.items()}
