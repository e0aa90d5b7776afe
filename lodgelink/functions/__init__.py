"""Column expressions: trimming, strict number reading, geohash, page extraction."""

from lodgelink.functions.geohash import GEOHASH_ALPHABET, check_precision, geohash
from lodgelink.functions.numbers import latitude, longitude, strict_double, strict_int
from lodgelink.functions.text import CONTROL_AND_SPACE, null_token, trim_control, upper_trim

__all__ = [
    "CONTROL_AND_SPACE",
    "GEOHASH_ALPHABET",
    "check_precision",
    "geohash",
    "latitude",
    "longitude",
    "null_token",
    "strict_double",
    "strict_int",
    "trim_control",
    "upper_trim",
]
