"""Jobs whose result SQL states, compared with that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from lodgelink.plans import standard

PLANS = os.path.dirname(standard.__file__)


def duck_rows(folder, sql_file):
    con = duckdb.connect()
    for table in ("listings", "homeaway_scrape", "booking_scrape", "rental_pages"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    with open(os.path.join(PLANS, sql_file), encoding="utf-8") as f:
        result = con.execute(f.read())
    names = [d[0] for d in result.description]
    return names, Counter(hashable(r) for r in result.fetchall())


def hashable(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def test_url_lists_round_trip(spark, tmp_path):
    from lodgelink.sources.sinks import write_url_lists
    from lodgelink.sources.tables import read_url_list

    # Made-up ids and URLs with padding, separators, quotes and line breaks.
    rows = [
        ("BOOKING", " BOO1/100 ", " https://b.example/1 "),
        ("BOOKING", "BOO2/200", "https://b.example/2?src=a,b"),
        ("HOMEAWAY", "HOM1.2.3", 'https://h.example/"q"?unit=3\n'),
        ("HOMEAWAY", "HOM4.5.6", "\thttps://h.example/4"),
    ]
    df = spark.createDataFrame(rows, "platform string, listing_id string, url string")
    path = str(tmp_path / "lists")
    write_url_lists(df, path)
    for platform in ("BOOKING", "HOMEAWAY"):
        got = {tuple(r) for r in read_url_list(spark, f"{path}/platform={platform}").collect()}
        assert got == {(lid, url) for p, lid, url in rows if p == platform}
