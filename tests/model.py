"""A brute-force, single-process model of the resolution rules, for tests.

Written in plain Python from the rules as documented (not from the Spark
code): textbook geohash bisection, nested-loop pairing, union-find grouping.
It is slow and only meant for the small test tables.
"""

from __future__ import annotations

import re
from collections import defaultdict

TRIM = "".join(chr(i) for i in range(0x21))
DOUBLE_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INT_RE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
ATTRS = ("bedrooms", "bathrooms", "beds", "capacity", "adr", "avg_occ", "pm_domain_name")


def na(v, token):
    return None if v == token else v


def trim(v):
    return None if v is None else v.strip(TRIM)


def upper_trim(v):
    return None if v is None else v.upper().strip(TRIM)


def read_double(v):
    if v is None:
        return None
    t = v.strip(TRIM)
    return float(t) if DOUBLE_RE.fullmatch(t) else None


def read_int(v):
    if v is None:
        return None
    t = v.strip(TRIM)
    if not INT_RE.fullmatch(t):
        return None
    sign = -1 if t.startswith("-") else 1
    digits = t.lstrip("+-").split(".")[0] or "0"
    value = sign * int(digits)
    return value if -(2**31) <= value <= 2**31 - 1 else None


def coordinate(v, bound):
    d = read_double(v)
    return d if d is not None and -bound <= d <= bound else None


def geohash(lat, lng, precision=9):
    if lat is None or lng is None:
        return None
    lat_lo, lat_hi, lng_lo, lng_hi = -90.0, 90.0, -180.0, 180.0
    bits, out, even = [], [], True
    while len(out) < precision:
        if even:
            mid = (lng_lo + lng_hi) / 2
            if lng >= mid:
                bits.append(1)
                lng_lo = mid
            else:
                bits.append(0)
                lng_hi = mid
        else:
            mid = (lat_lo + lat_hi) / 2
            if lat >= mid:
                bits.append(1)
                lat_lo = mid
            else:
                bits.append(0)
                lat_hi = mid
        even = not even
        if len(bits) == 5:
            out.append(ALPHABET[int("".join(map(str, bits)), 2)])
            bits = []
    return "".join(out)


def clean_listing(row):
    r = {k: na(v, "NA") for k, v in row.items()}
    for c in list(r):
        if c in ATTRS or c.startswith("nights_"):
            r[c] = trim(r[c])
    r["zipcode"] = upper_trim(r["zipcode"])
    r["platform"] = upper_trim(r["platform"])
    r["lat"] = coordinate(r["lat"], 90.0)
    r["lng"] = coordinate(r["lng"], 180.0)
    return r


def clean_side(row):
    r = {k: na(v, "null") for k, v in row.items()}
    r["lat"] = coordinate(r["lat"], 90.0)
    r["lng"] = coordinate(r["lng"], 180.0)
    return r


def fill(rows, side, columns):
    by_id = defaultdict(list)
    for s in side:
        by_id[s["listing_id"]].append(s)
    out = []
    for r in rows:
        matches = by_id.get(r["listing_id"], []) if r["listing_id"] is not None else []
        if not matches:
            out.append(dict(r))
        for s in matches:
            f = dict(r)
            for c in columns:
                if f[c] is None:
                    f[c] = s.get(c)
            out.append(f)
    return out


def prepare(listings, homeaway, booking):
    rows = [clean_listing(r) for r in listings]
    rows = fill(rows, [clean_side(s) for s in homeaway], ("bathrooms", "bedrooms", "lat", "lng", "capacity"))
    rows = fill(rows, [clean_side(s) for s in booking], ("lat", "lng"))
    for r in rows:
        r["geoHash"] = geohash(r["lat"], r["lng"])
    return rows


def score(a, b, calendar):
    s = 0
    for c in ("bedrooms", "bathrooms", "capacity", "geoHash", "pm_domain_name"):
        if a[c] is not None and b[c] is not None and a[c] == b[c]:
            s += 10
    for c, t in (("adr", 50.0), ("avg_occ", 0.5)):
        x, y = read_double(a[c]), read_double(b[c])
        if x is not None and y is not None and x > y - t and x < y + t:
            s += 10
    for c in calendar:
        x, y = read_int(a[c]), read_int(b[c])
        if x is not None and y is not None and x > y - 5 and x < y + 5:
            s += 1
    return s


def scored_pairs(rows):
    """(i, j, score of (i, j), score of (j, i)) for every candidate pair i < j of row indexes."""
    calendar = [c for c in rows[0] if c.startswith("nights_")] if rows else []
    blocks = defaultdict(list)
    for i, r in enumerate(rows):
        if r["zipcode"] is not None and r["platform"] is not None:
            blocks[r["zipcode"]].append(i)
    out = []
    for members in blocks.values():
        for x in range(len(members)):
            for y in range(x + 1, len(members)):
                i, j = members[x], members[y]
                if rows[i]["platform"] != rows[j]["platform"]:
                    out.append((i, j, score(rows[i], rows[j], calendar), score(rows[j], rows[i], calendar)))
    return out


def groups(rows, pairs, threshold=70):
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, j, sab, sba in pairs:
        if max(sab, sba) >= threshold:
            parent[find(i)] = find(j)
    members = defaultdict(set)
    for i, r in enumerate(rows):
        if r["listing_id"] is not None:
            members[find(i)].add(r["listing_id"])
    return sorted(tuple(sorted(m)) for m in members.values() if len(m) >= 2)
