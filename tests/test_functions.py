"""Column expressions checked through DataFrames against fixed vectors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lodgelink.functions.geohash import check_precision, geohash
from lodgelink.functions.numbers import latitude, longitude, strict_double, strict_int
from lodgelink.functions.text import null_token, trim_control, upper_trim
from lodgelink.operators.clean import calendar_columns, select_calendar


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_latitude_bounds(spark):
    values = ["89.9999", "-89.9999", "90.00001", "-90.00001", "90", "-90", " 12.5\t", "NaN", "Infinity",
              "abc", "", "1d", "12 ", "999", "+.5", "5.", "1e1", "1e400", None]
    got = one_column(spark, values, latitude)
    assert got == [89.9999, -89.9999, None, None, 90.0, -90.0, 12.5, None, None,
                   None, None, None, None, None, 0.5, 5.0, 10.0, None, None]


def test_longitude_bounds(spark):
    got = one_column(spark, ["179.9999", "-179.9999", "180.00001", "-180.00001", "180", "-180", "28.48940100"], longitude)
    assert got == [179.9999, -179.9999, None, None, 180.0, -180.0, 28.489401]


def test_strict_int_truncates_toward_zero(spark):
    values = ["12.7", "-12.7", "+3", " 12 ", "12.0", "1e1", "abc", "2147483648", "-2147483648", ".5", "-.5",
              ".", "", "x", "12 ", None]
    got = one_column(spark, values, strict_int)
    assert got == [12, -12, 3, 12, 12, None, None, None, -2147483648, 0, 0, None, None, None, None, None]


def test_strict_double(spark):
    got = one_column(spark, ["123.45", "$123", "63%", "n/a", "1e3", "0.6312", "-0.5"], strict_double)
    assert got == [123.45, None, None, None, 1000.0, 0.6312, -0.5]


def test_trim_and_upper(spark):
    assert one_column(spark, ["  \t my friend \n", None, " x　", " \n "], trim_control) == [
        "my friend", None, " x　", ""]
    assert one_column(spark, ["Hi HOW, are YoU doINg_myFriend?", None, " booking", "BOOKING\n", "Booking.com"],
                      upper_trim) == ["HI HOW, ARE YOU DOING_MYFRIEND?", None, "BOOKING", "BOOKING", "BOOKING.COM"]


def test_null_token_is_exact(spark):
    got = one_column(spark, ["NA", " NA ", "na", "", "null"], lambda c: null_token(c, "NA"))
    assert got == [None, " NA ", "na", "", "null"]


@pytest.mark.parametrize(
    "lat,lng,precision,expected",
    [
        (29.001, 170.1039, 1, "x"),
        (29.001, 170.1039, 2, "xv"),
        (29.001, 170.1039, 3, "xv0"),
        (29.001, 170.1039, 4, "xv0u"),
        (29.001, 170.1039, 5, "xv0uy"),
        (29.001, 170.1039, 12, "xv0uyz3zh4jp"),
        (39.801, 10.973911, 12, "sppf3twcwsjh"),
        (-1.001, 139.000001, 12, "rpff71b8yb0f"),
        (79.002801, -173.009, 12, "bnhcrn48wje2"),
        (-36.49, -11.1111, 12, "7c807jjnkdgr"),
        (90.0, 180.0, 12, "zzzzzzzzzzzz"),
        (-90.0, -180.0, 12, "000000000000"),
        (0.0, 0.0, 9, "s00000000"),
        (-1e-20, -1e-20, 9, "7zzzzzzzz"),
    ],
)
def test_geohash_vectors(spark, lat, lng, precision, expected):
    df = spark.createDataFrame([(lat, lng)], "lat double, lng double")
    assert df.select(geohash("lat", "lng", precision)).first()[0] == expected


def test_geohash_null_and_precision(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, None)], "lat double, lng double")
    assert [r[0] for r in df.select(geohash("lat", "lng", 9)).collect()] == [None, None]
    for bad in (0, 13, -1):
        with pytest.raises(ValueError):
            check_precision(bad)


def test_geohash_matches_bisection_on_cell_edges(spark):
    from model import geohash as bisection

    points = []
    for i in range(-40, 41):
        edge_lat = i * 180.0 / 2**22
        edge_lng = i * 360.0 / 2**23
        for dl in (0.0, 1e-12, -1e-12):
            points.append((28.4 + edge_lat + dl, -81.5 + edge_lng - dl))
            points.append((edge_lat + dl, edge_lng + dl))
    df = spark.createDataFrame(points, "lat double, lng double")
    got = [r[0] for r in df.select(geohash("lat", "lng", 12)).collect()]
    assert got == [bisection(a, b, 12) for a, b in points]
    shorter = [r[0] for r in df.select(geohash("lat", "lng", 5)).collect()]
    assert all(g.startswith(s) for g, s in zip(got, shorter))


def test_calendar_selection(spark):
    names = ["name", "last_name", "01/02/2022", "nights_2026_01"]
    assert calendar_columns(names) == ["01/02/2022", "nights_2026_01"]
    df = spark.createDataFrame([("a", "b", "1", "2")], ", ".join(f"`{n}` string" for n in names))
    assert select_calendar(df).columns == ["01/02/2022", "nights_2026_01"]
    assert select_calendar(df.select("name")).columns == []
