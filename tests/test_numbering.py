"""Carrying property numbers over to a new resolution, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from conftest import data_folder

from lodgelink.plans import numbering, standard


def expected_keys(earlier, later):
    """The earlier property whose number each later one keeps."""
    offers = defaultdict(list)
    for key, listings in earlier.items():
        shared = [(-len(listings & other), name) for name, other in later.items() if listings & other]
        if shared:
            n, name = min(shared)
            offers[name].append((n, key))
    return {name: min(offers[name])[1] if name in offers else None for name in later}


def by_key(listings, properties):
    found = defaultdict(set)
    for listing in listings:
        found[random.randrange(properties)].add(listing)
    return {min(own): own for own in found.values()}


@pytest.mark.parametrize("properties", [3, 12, 40])
def test_numbers_follow_most_listings(spark, properties):
    random.seed(properties)
    listings = [f"L{i}" for i in range(60)]
    earlier, later = by_key(listings[:50], properties), by_key(listings[10:], properties)

    def table(groups):
        return spark.createDataFrame([(k, x) for k, own in groups.items() for x in own], "property_key string, listing_id string")

    numbers = numbering.first_numbers(table(earlier))
    before = {r.property_key: r.property_id for r in numbers.collect()}
    numbered, retired = (t.collect() for t in numbering.carry_numbers(table(earlier), table(later), numbers))
    assert {r.property_key: r.previous_key for r in numbered} == expected_keys(earlier, later)
    assert {r.property_key: r.listing_ids for r in numbered} == {k: sorted(own) for k, own in later.items()}
    assert len({r.property_id for r in numbered}) == len(numbered)
    for r in numbered:
        assert r.property_id == before[r.previous_key] if r.previous_key else r.property_id not in before.values()
    kept = {r.previous_key for r in numbered}
    assert {r.property_key: r.property_id for r in retired} == {k: n for k, n in before.items() if k not in kept}


def test_every_listing_has_one_numbered_property(spark):
    folder = data_folder("odd")
    rows = numbering.carry_property_ids(spark, folder).collect()
    listed = [x for r in rows for x in r.listing_ids]
    known = {r.listing_id for r in standard.scan_listings(spark, folder).select("listing_id").collect()} - {None}
    assert len(listed) == len(known) and set(listed) == known
    assert all(r.property_key == r.listing_ids[0] for r in rows)
    assert len({r.property_id for r in rows}) == len(rows)
