"""The property catalog and its reports against plain Python over the whole tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from conftest import data_folder

import model
from lodgelink.plans import catalog


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    """Spark's rows with their property, and the same rows from the model by property."""
    folder = data_folder(request.param)
    tables = ("listings", "homeaway_scrape", "booking_scrape")
    rows = model.prepare(*[pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in tables])
    property_of = {r["listing_id"]: {r["listing_id"]} for r in rows if r["listing_id"] is not None}
    for group in model.groups(rows, model.scored_pairs(rows)):
        joined = set().union(*(property_of[m] for m in group))
        property_of.update(dict.fromkeys(joined, joined))
    properties = defaultdict(list)
    for r in rows:
        if r["listing_id"] is not None:
            properties[min(property_of[r["listing_id"]])].append(r)
    return catalog.property_rows(spark, folder), properties


def voted(rows, read):
    """The value that most listings hold, the least of those that tie."""
    votes = Counter(v for _, v in {(r["listing_id"], read(r)) for r in rows} if v not in (None, ""))
    return min(votes, key=lambda v: (-votes[v], v), default=None)


def test_catalog(case):
    rows, properties = case
    expected = {}
    for key, own in properties.items():
        arrays = [sorted({r[c] for r in own} - {None}) for c in ("listing_id", "platform", "url")]
        point = voted(own, lambda r: None if None in (r["lat"], r["lng"]) else (r["lat"], r["lng"])) or (None, None)
        value = {c: voted(own, lambda r, c=c: r[c]) for c in catalog.VOTED}
        last = [value[c] for c in ("bedrooms", "bathrooms", "beds", "capacity", "pm_domain_name")]
        expected[key] = (*arrays, value["title"], value["zipcode"], *point, *last)
    found = catalog.build_catalog(rows).collect()
    assert len(found) == len(expected) and {r.property_key: tuple(r)[1:] for r in found} == expected


def test_rates(case):
    rows, properties = case
    expected = {}
    for key, own in properties.items():
        rates = {}
        for r in own:
            rate = model.read_double(r["adr"])
            if r["platform"] is not None and rate is not None and 0 < rate < math.inf:
                rates[r["platform"]] = min(rate, rates.get(r["platform"], rate))
        if len(rates) > 1:
            low, high = (min(rates, key=lambda p, s=sign: (s * rates[p], p)) for sign in (1, -1))
            saving = (rates[high] - rates[low]) / rates[high]
            expected[key] = (voted(own, lambda r: r["zipcode"]), len(rates), low, rates[low], high, rates[high], saving)
    assert {r.property_key: tuple(r)[1:] for r in catalog.compare_rates(rows).collect()} == expected


def test_demand(case):
    rows, properties = case
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for own in properties.values():
        zipcode = voted(own, lambda r: r["zipcode"])
        for month in range(1, 13):
            nights = {}
            for r in own:
                n = model.read_int(r[f"nights_2026_{month:02}"])
                if n is not None and 0 <= n <= 31:
                    nights[r["listing_id"]] = max(n, nights.get(r["listing_id"], 0))
            if nights:
                total = totals[zipcode, date(2026, month, 1)]
                for i, n in enumerate((1, len(nights), max(nights.values()), sum(nights.values()))):
                    total[i] += n
    found = catalog.count_demand(rows).collect()
    assert len(found) == len(totals) and {(r.zipcode, r.month): list(r)[2:] for r in found} == totals
