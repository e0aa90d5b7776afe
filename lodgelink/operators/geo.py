"""Geohash tagging of listing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.functions.geohash import axis_index, check_precision, geohash_from_indexes


def tag_geohash(
    df: DataFrame, lat: str = "lat", lng: str = "lng", precision: int = 9, name: str = "geoHash"
) -> DataFrame:
    """Add the geohash cell of (lat, lng) with ``precision`` characters (1 to 12).

    Null when either coordinate is null. The two axis indexes are computed in
    their own projection so the per-character expressions reuse them.
    """
    check_precision(precision)
    with_index = df.withColumns({"_lng_index": axis_index(lng, 180.0), "_lat_index": axis_index(lat, 90.0)})
    code = geohash_from_indexes("_lng_index", "_lat_index", precision)
    tagged = with_index.withColumn(name, F.when(F.col(lat).isNotNull() & F.col(lng).isNotNull(), code))
    return tagged.drop("_lng_index", "_lat_index")
