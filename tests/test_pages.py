"""Page extraction on hand-made pages and against a plain-Python reading of the stored pages."""

from __future__ import annotations

import json
from collections import Counter
import re

import pyarrow.parquet as pq
import pytest
from conftest import data_folder

from lodgelink.operators import scrape
from lodgelink.plans import standard

WS = " \t\n\x0b\f\r"
MARKER = "window.__INITIAL_STATE__ = "
PATHS = {
    "bathrooms": ("spaces", "spacesSummary", "bathroomCount"),
    "bedrooms": ("spaces", "spacesSummary", "bedroomCount"),
    "lat": ("geoCode", "latitude"),
    "lng": ("geoCode", "longitude"),
    "capacity": ("sleeps",),
}


def py_assigned(html, marker):
    if not html or marker not in html:
        return None
    tail = html.rsplit(marker, 1)[1]
    if "=" not in tail:
        return None
    value = re.split(r"[=;]", tail.split("=", 1)[1], maxsplit=1)[0]
    value = re.sub(r"[ \t\n\x0b\f\r]+", " ", value).strip(WS + "'\"")
    return value or None


def py_state(html):
    if html is None:
        return None
    for line in html.split("\n"):
        if MARKER in line:
            m = re.fullmatch(r"(.*);[ \t\x0b\f\r]*", line.split(MARKER, 1)[1], re.S)
            return m.group(1) if m else None
    return None


def py_fields(state):
    out = dict.fromkeys(PATHS)
    if state is None:
        return out
    try:
        doc = json.loads(state, parse_float=lambda s: ("num", s), parse_int=lambda s: ("num", s),
                         parse_constant=lambda s: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return out
    for name, path in PATHS.items():
        node = doc.get("listingReducer") if isinstance(doc, dict) else None
        for key in path:
            node = node.get(key) if isinstance(node, dict) else None
        if isinstance(node, tuple):
            out[name] = node[1]
        elif isinstance(node, bool):
            out[name] = "true" if node else "false"
        elif isinstance(node, str):
            out[name] = node
        elif node is not None:
            out[name] = json.dumps(node, separators=(",", ":"))
    return out


def pages_df(spark, htmls, listing_prefix="BOO"):
    rows = [(i, f"{listing_prefix}{i}", f"https://x.example/{i}?src=a", None, 200, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id long, listing_id string, url string, fetched_at timestamp, "
                                       "http_status int, html string")


def test_booking_markers_on_made_up_pages(spark):
    # Made-up page fragments for the test.
    htmls = [
        "b_map_center_latitude = 0.0;\nvar b_map_center_latitude = 28.4894;\nb_map_center_longitude = \"-81.5\";",
        "b_map_center_latitude = '12.5' ;",
        "b_map_center_latitude 12.5",
        "no marker here",
        "",
        None,
        "b_map_center_latitude =   ;",
        "b_map_center_latitude = 1 \t\n 2;",
        "B_MAP_CENTER_LATITUDE = 3;",
        "b_map_center_latitude = 7",
    ]
    got = [(r["lat"], r["lng"]) for r in scrape.extract_page_coordinates(pages_df(spark, htmls)).orderBy("page_id").collect()]
    assert got == [
        ("28.4894", "-81.5"), ("12.5", None), (None, None), (None, None), (None, None), (None, None),
        (None, None), ("1 2", None), (None, None), ("7", None),
    ]


def test_state_on_made_up_pages(spark):
    # Made-up page states for the test.
    htmls = [
        'x\nwindow.__INITIAL_STATE__ = {"listingReducer":{"sleeps":4,"geoCode":{"latitude":28.43,'
        '"longitude":-81.5},"spaces":{"spacesSummary":{"bathroomCount":2.5,"bedroomCount":null}},'
        '"d":"a;b"}}; \nmore',
        'window.__INITIAL_STATE__ = {"listingReducer":{"sleeps":4}',
        'window.__INITIAL_STATE__ = {"listingReducer":{"sleeps":"4"}};',
        'window.__INITIAL_STATE__ = {"listingReducer":{"sleeps":4,;',
        "nothing",
        'window.__INITIAL_STATE__ = {"a":1};\nwindow.__INITIAL_STATE__ = {"b":2};',
    ]
    df = pages_df(spark, htmls, "HOM")
    states = [r["state"] for r in scrape.extract_page_state(df).orderBy("page_id").collect()]
    assert states == [py_state(h) for h in htmls]
    assert states[1] is None and states[5] == '{"a":1}'
    fields = scrape.extract_state_fields(scrape.extract_page_state(df)).orderBy("page_id").collect()
    first = fields[0].asDict()
    assert (first["bathrooms"], first["bedrooms"], first["lat"], first["lng"], first["capacity"]) == (
        "2.5", None, "28.43", "-81.5", "4")
    assert fields[2]["capacity"] == "4"
    assert all(fields[3][c] is None for c in PATHS)


def test_side_table_keeps_values_as_written(spark, tmp_path):
    """Made-up page states for the test; a second run appends to the same table."""
    states = {
        '{"listingReducer":{"sleeps":2.0,"geoCode":{"latitude":28.4300,"longitude":1e2}}}': ("28.4300", "1e2", "2.0"),
        '{"listingReducer":{"sleeps":2,"sleeps":3}}': (None, None, "3"),
        '{"listingReducer":{"sleeps":4}} trailing': (None, None, None),
        '{"listingReducer":{"sleeps":4}};var x=1': (None, None, None),
        '{"listingReducer":{"sleeps":1.2.3}}': (None, None, None),
        '{"listingReducer":{"sleeps":"a\\nb","geoCode":{"latitude":"","longitude":"null"}}}': ("", "null", "a\nb"),
    }
    pages = pages_df(spark, [f"window.__INITIAL_STATE__ = {s};" for s in states], "HOM")
    pages.write.parquet(f"{tmp_path}/rental_pages.parquet")
    expected = Counter(states.values())
    for _ in range(2):
        table = standard.scrape_homeaway_attributes(spark, str(tmp_path), path=f"{tmp_path}/side")
        got = Counter((r["lat"], r["lng"], r["capacity"]) for r in table.collect())
        assert got == expected
        expected = expected + expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_stored_pages_match_plain_python(spark, name):
    folder = data_folder(name)
    pages = pq.read_table(f"{folder}/rental_pages.parquet").to_pylist()
    coords = {r["page_id"]: (r["lat"], r["lng"]) for r in standard.extract_page_coordinates(spark, folder).collect()}
    states = {r["page_id"]: r["state"] for r in standard.extract_page_state(spark, folder).collect()}
    fields = {r["page_id"]: r.asDict() for r in standard.extract_state_fields(spark, folder).collect()}
    for p in pages:
        html = p["html"]
        assert coords[p["page_id"]] == (py_assigned(html, "b_map_center_latitude"),
                                        py_assigned(html, "b_map_center_longitude")), p["page_id"]
        assert states[p["page_id"]] == py_state(html)
        expected = py_fields(py_state(html))
        assert {c: fields[p["page_id"]][c] for c in PATHS} == expected, p["page_id"]


def test_strip_url_query(spark):
    rows = [(1, "BOO1/2", "https://b.example/h?src=a;s=b"), (2, "HOM1.2.3", "https://h.example/1?unit=3"),
            (3, "BOO9", "https://b.example/plain"), (4, "boo1", "https://b.example/x?y")]
    df = spark.createDataFrame([(a, b, c, None, 200, None) for a, b, c in rows],
                               "page_id long, listing_id string, url string, fetched_at timestamp, "
                               "http_status int, html string")
    got = [r["fetch_url"] for r in scrape.strip_url_query(df).orderBy("page_id").collect()]
    assert got == ["https://b.example/h", "https://h.example/1?unit=3", "https://b.example/plain",
                   "https://b.example/x?y"]


def test_latest_fetch_is_one_row_per_listing(spark):
    folder = data_folder("sf0.01")
    latest = standard.latest_fetch_attributes(spark, folder)
    pages = pq.read_table(f"{folder}/rental_pages.parquet").to_pylist()
    best = {}
    for p in pages:
        if p["listing_id"].startswith(("BOO", "HOM")):
            key = (p["fetched_at"], p["page_id"])
            if p["listing_id"] not in best or key > best[p["listing_id"]]:
                best[p["listing_id"]] = key
    got = {r["listing_id"]: r["page_id"] for r in latest.collect()}
    assert got == {k: v[1] for k, v in best.items()}


def py_valid_json(state):
    try:
        json.loads(state, parse_constant=lambda s: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return False
    return True


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_failure_reasons_match_plain_python(spark, name):
    import model

    folder = data_folder(name)
    expected = {}
    for p in pq.read_table(f"{folder}/rental_pages.parquet").to_pylist():
        html, lid = p["html"], p["listing_id"]
        if not lid.startswith(("BOO", "HOM")):
            continue
        reason = None
        if not html:
            reason = "no_body"
        elif lid.startswith("BOO"):
            lat, lng = py_assigned(html, "b_map_center_latitude"), py_assigned(html, "b_map_center_longitude")
            if lat is None or lng is None:
                reason = "no_marker"
            elif model.coordinate(lat, 90) is None or model.coordinate(lng, 180) is None:
                reason = "bad_value"
        else:
            state = py_state(html)
            if state is None:
                reason = "no_state"
            elif not py_valid_json(state):
                reason = "bad_json"
            elif any(v is None for v in py_fields(state).values()):
                reason = "missing_fields"
        if reason is not None:
            expected[p["page_id"]] = (lid, p["http_status"], reason)
    got = {
        r["page_id"]: (r["listing_id"], r["http_status"], r["reason"])
        for r in standard.page_extraction_failures(spark, folder).collect()
    }
    assert got == expected
