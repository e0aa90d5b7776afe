"""Pairs compared in tiles against the same pairs joined as rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelink.operators import forests, pair_tiles
from lodgelink.operators.pairs import pair_inputs, score_candidates
from lodgelink.operators.rules import DEFAULT_RULES
from lodgelink.session import materialize

PAIR = ["id_a", "id_b", "listing_id_a", "listing_id_b", "platform_a", "platform_b", "block", "score_ab", "score_ba"]


@pytest.fixture(scope="module")
def inputs(spark):
    # Listings made up for the test: two zipcodes, few values, so that many pairs agree, and some nulls.
    pick = random.Random(7)
    columns = ["bedrooms", "bathrooms", "capacity", "geoHash", "pm_domain_name", "adr", "avg_occ", *(f"nights_{m}" for m in range(12))]
    values = [["1", "2"]] * 5 + [["0.1", "50.1", "50.10000000000001", "90"], ["0.1", "0.6", "0.3"]] + [["3", "7", "8", "12"]] * 12
    rows = []
    for n in range(260):
        zipcode, platform = pick.choice(["A"] * 5 + ["B", None]), pick.choice(["X", "Y", "Z", None])
        rows.append((n, f"L{n % 250}", zipcode, platform, *(pick.choice([*v * 4, None]) for v in values)))
    names = ["id", "listing_id", "zipcode", "platform", *columns]
    table = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'id' else 'string'}" for c in names))
    return materialize(pair_inputs(table), "pair-inputs")


@pytest.fixture(scope="module")
def joined(inputs):
    return score_candidates(inputs, DEFAULT_RULES).collect()


def rows_of(pairs):
    return Counter(tuple(r[c] for c in PAIR) for r in pairs)


# With 30 rows a cell, the larger zipcode is cut into several cells.
@pytest.mark.parametrize("cell_rows", [30, 10_000])
def test_pairs_found_in_tiles(inputs, joined, cell_rows):
    uneven = pair_tiles.uneven_pairs(inputs, cell_rows=cell_rows).collect()
    assert rows_of(uneven) == rows_of(r for r in joined if r.score_ab != r.score_ba) and uneven
    for least in (60, 70):
        found = pair_tiles.pairs_reaching(inputs, DEFAULT_RULES, least, cell_rows).collect()
        assert rows_of(found) == rows_of(r for r in joined if max(r.score_ab, r.score_ba) >= least) and found


@pytest.mark.parametrize("cell_rows", [30, 10_000])
def test_counts_and_best_scores(inputs, joined, cell_rows):
    scores = Counter(s for r in joined for s in (r.score_ab, r.score_ba))
    assert {r.score: r.pairs for r in pair_tiles.count_scores(inputs, cell_rows=cell_rows).collect()} == scores

    best = {}
    for r in joined:
        for row in (r.id_a, r.id_b):
            best[row] = max(best.get(row, 0), r.score_ab, r.score_ba)
    assert {r.id: r.best_score for r in pair_tiles.best_scores(inputs, cell_rows=cell_rows).collect()} == best

    counted = {r.number: (r.pairs, r.linked_pairs) for r in pair_tiles.count_rules(inputs, cell_rows=cell_rows).collect()}
    adr = [(r.ab_adr, r.score_ab) for r in joined] + [(r.ba_adr, r.score_ba) for r in joined]
    assert counted[5] == (sum(held for held, _ in adr), sum(held and score >= 70 for held, score in adr))
    assert counted[-1] == (2 * len(joined), sum(n for score, n in scores.items() if score >= 70))


def test_every_pair_in_both_orders(inputs, joined):
    found = pair_tiles.every_pair(inputs, cell_rows=30).collect()
    expected = Counter((r.listing_id_a, r.listing_id_b, r.ab_adr, r.cal_ab, r.score_ab) for r in joined)
    expected += Counter((r.listing_id_b, r.listing_id_a, r.ba_adr, r.cal_ba, r.score_ba) for r in joined)
    assert Counter((r.listing_id, r.other_listing_id, r.adr_match, r.calendar_matches, r.score) for r in found) == expected


def test_two_parts_cover_the_threshold():
    assert pair_tiles.key_sets(DEFAULT_RULES, 12, 70) == [(0, 1, 2), (3, 4)]
    assert len(pair_tiles.key_sets(DEFAULT_RULES, 12, 60)) == 3
    assert pair_tiles.key_sets(DEFAULT_RULES, 12, 30) is None


def test_a_telling_rule_makes_links_selective():
    # Bedrooms, bathrooms and capacity alone agree for a large part of a zipcode, so no set may stop there.
    assert pair_tiles.key_sets(DEFAULT_RULES, 12, 70, alone=3) == [(3,), (0, 1, 2, 4)]


@pytest.fixture(scope="module")
def pinned(inputs):
    """The listings on map cells that few of them share."""
    return materialize(inputs.withColumn("r3", (F.col("id") % 130).cast("string")), "pinned-inputs")


@pytest.mark.parametrize("cell_rows", [30, 10_000])
def test_links_found_by_a_telling_rule(pinned, cell_rows):
    assert pair_tiles.telling_rule(pinned, DEFAULT_RULES) == 3
    joined = score_candidates(pinned, DEFAULT_RULES).collect()
    found = pair_tiles.pairs_reaching(pinned, DEFAULT_RULES, 70, cell_rows).collect()
    assert rows_of(found) == rows_of(r for r in joined if max(r.score_ab, r.score_ba) >= 70) and found


def test_rules_are_counted_without_comparing_all_pairs(inputs, joined, monkeypatch):
    compared = []
    monkeypatch.setattr(pair_tiles, "compare_rows", lambda *args: compared.append(args))
    counted = {r.number: r.pairs for r in pair_tiles.count_meeting(inputs, DEFAULT_RULES).collect()}
    assert not compared
    for number, rule in enumerate(DEFAULT_RULES.attributes):
        either = f"eq_{rule.rule}" in joined[0]
        sides = [f"eq_{rule.rule}"] * 2 if either else [f"ab_{rule.rule}", f"ba_{rule.rule}"]
        assert counted.get(number, 0) == sum(r[side] for r in joined for side in sides)
    for month in range(12):
        assert counted.get(7 + month, 0) == sum(r[f"{way}_cal{month}"] for r in joined for way in ("ab", "ba"))
    assert counted[-1] == 2 * len(joined)


def test_copies_of_a_row_stay_bounded(spark):
    rows = spark.range(2000).selectExpr("id", "1L as key")
    dealt = pair_tiles.dealt_rows(rows, cell_rows=20)
    assert dealt.count() <= 2000 * (pair_tiles.CELLS + 1)


@pytest.mark.parametrize("cell_rows", [30, 10_000])
def test_few_links_join_the_same_components(inputs, joined, cell_rows):
    thresholds = [60, 65, 70]
    links = pair_tiles.joining_links(inputs, DEFAULT_RULES, thresholds, cell_rows).collect()
    for least in thresholds:
        every = [(r.id_a, r.id_b) for r in joined if max(r.score_ab, r.score_ba) >= least]
        assert components(every) == components((r.src, r.dst) for r in links if r.score >= least)
    assert links


def test_forest_of_a_clique_has_a_link_for_each_further_row(monkeypatch):
    monkeypatch.setattr(forests, "WAITING", 500)
    n, forest = 100, forests.Forest(100, [60, 70])
    for row in range(n):
        others = np.arange(n)[np.arange(n) != row]
        forest.add(np.full(n - 1, row), others, np.where((others < 50) == (row < 50), 75, 61).astype(np.int8))
    i, j, score = forest.thin()
    assert len(i) == n - 1 and (score >= 70).sum() == n - 2
    assert len(components(zip(i.tolist(), j.tolist(), strict=True))) == 1


def components(links):
    """The sets of rows that hang together."""
    found = {}
    for a, b in links:
        one, other = found.get(a, {a}), found.get(b, {b})
        if one is not other:
            merged = one | other
            found.update(dict.fromkeys(merged, merged))
    return {frozenset(rows) for rows in found.values()}
