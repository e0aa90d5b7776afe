"""Reports on the groups, and resolution with custom rules and from CSV, against the brute-force model."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_folder

import model
from lodgelink.operators.rules import DEFAULT_RULES
from lodgelink.plans import standard
from lodgelink.plans.resolve import Resolution, resolve_from_files
from lodgelink.sources.sinks import write_csv_text

TABLES = ("listings", "homeaway_scrape", "booking_scrape")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    """One resolution, and the model's rows by component."""
    folder = data_folder(request.param)
    rows = model.prepare(*[pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES])
    neighbours = defaultdict(set)
    for i, j, sab, sba in model.scored_pairs(rows):
        if max(sab, sba) >= 70:
            neighbours[i].add(j)
            neighbours[j].add(i)
    components, seen = [], set()
    for start in range(len(rows)):
        if start not in seen:
            component, todo = [], [start]
            seen.add(start)
            while todo:
                i = todo.pop()
                component.append(rows[i])
                todo += neighbours[i] - seen
                seen |= neighbours[i]
            components.append(component)
    return Resolution(standard._prepared(spark, folder)), components


def ids(component):
    return {r["listing_id"] for r in component if r["listing_id"] is not None}


def collected(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_resolution_from_csv_exports(spark, tmp_path):
    folder = data_folder("sf0.001")
    for name in TABLES:
        write_csv_text(spark.read.parquet(f"{folder}/{name}.parquet"), f"{tmp_path}/{name}")
    got = resolve_from_files(spark, *[f"{tmp_path}/{name}" for name in TABLES], fmt="csv")
    expected = standard.resolve_groups(spark, folder)
    assert collected(got.select("members")) == collected(expected.select("members"))


def test_rules_are_named_by_rule_or_column(spark):
    by_rule = DEFAULT_RULES.with_weights(geohash=30, domain=0).with_tolerances(occupancy=0.1)
    assert DEFAULT_RULES.with_weights(geoHash=30, pm_domain_name=0).with_tolerances(avg_occ=0.1) == by_rule
    assert by_rule != DEFAULT_RULES
    with pytest.raises(ValueError, match="bedroms"):
        DEFAULT_RULES.with_weights(bedroms=3)
    with pytest.raises(ValueError):
        DEFAULT_RULES.with_tolerances(bedrooms=3)
