"""Resolution by zipcode and by distance, against all pairs compared in plain Python."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from conftest import data_folder

import model
from lodgelink.plans import nearby

TABLES = ("listings", "homeaway_scrape", "booking_scrape")


def close_pairs(rows, degrees):
    calendar = [c for c in rows[0] if c.startswith("nights_")]
    placed = sorted((r["lat"], i) for i, r in enumerate(rows) if None not in (r["lat"], r["lng"], r["platform"]))
    for at, (lat, i) in enumerate(placed):
        for other, j in placed[at + 1 :]:
            if not abs(other - lat) < degrees:
                break
            a, b = rows[i], rows[j]
            if abs(a["lng"] - b["lng"]) < degrees and a["platform"] != b["platform"]:
                yield i, j, model.score(a, b, calendar), model.score(b, a, calendar)


@pytest.mark.parametrize("name, degrees", [("sf0.001", 0.01), ("odd", 0.01), ("sf0.001", 0.3)])
def test_close_listings_are_compared(spark, name, degrees):
    folder = data_folder(name)
    rows = model.prepare(*[pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in TABLES])
    pairs = [*model.scored_pairs(rows), *close_pairs(rows, degrees)]
    found = nearby.resolve_nearby(spark, folder, degrees)
    assert sorted(tuple(r.members) for r in found.collect()) == model.groups(rows, pairs)


def test_close_points_share_a_tile(spark):
    # Points made up for the test: both sides of tile borders, the poles and the date line.
    points = [(x * 0.01, y) for x in (-3, -1, 0, 1, 2) for y in (0.0, 179.995, -180.0, 180.0)]
    points += [(lat + 0.00999999, lng - 0.00999999) for lat, lng in points]
    df = spark.createDataFrame(points, "lat double, lng double").select("lat", "lng", nearby.map_tiles(0.01).alias("tiles"))
    rows = df.collect()
    for a in rows:
        for b in rows:
            if abs(a.lat - b.lat) < 0.01 and abs(a.lng - b.lng) < 0.01:
                assert set(a.tiles) & set(b.tiles)
