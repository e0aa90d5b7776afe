"""Pairs formed by rule-set keys against every candidate pair, filtered by score."""

from __future__ import annotations

import itertools
from dataclasses import replace

import pytest
from conftest import data_folder
from pyspark.sql import functions as F

from lodgelink.operators.pairs import link_subsets, score_candidates
from lodgelink.operators.rules import DEFAULT_RULES, Equal, MatchRules
from lodgelink.plans.resolve import Resolution
from lodgelink.plans.standard import _prepared
from lodgelink.session import materialize


@pytest.fixture(scope="module")
def inputs(spark):
    prepared = materialize(_prepared(spark, data_folder("sf0.01")), "prepared")
    return Resolution(prepared).pair_inputs


def reaching(pairs, min_score):
    best = F.greatest("score_ab", "score_ba")
    return {tuple(r) for r in pairs.where(best >= min_score).select("id_a", "id_b", "score_ab", "score_ba").collect()}


def test_default_preset_needs_four_of_five_equalities():
    sets = link_subsets(DEFAULT_RULES, 12, DEFAULT_RULES.threshold)
    assert len(sets) == 5 and all(len(s) == 4 for s in sets)
    assert link_subsets(DEFAULT_RULES, 12, 30) is None
    assert link_subsets(DEFAULT_RULES, 12, 1000) == []


@pytest.mark.parametrize("need", [10, 60, 75, 110, 130])
def test_sets_of_many_rules_cover_every_way_to_reach_the_score(need):
    weights = [10] * 9 + [5, 5, 20, 20]
    rules = MatchRules(attributes=tuple(Equal(f"c{i}", w) for i, w in enumerate(weights)), calendar=None)
    sets = [set(s) for s in link_subsets(rules, 0, need)]
    assert 0 < len(sets) <= 32
    for held in itertools.product([False, True], repeat=len(weights)):
        rules_held = {i for i, h in enumerate(held) if h}
        if sum(weights[i] for i in rules_held) >= need:
            assert any(s <= rules_held for s in sets)


@pytest.mark.parametrize(
    "rules, min_score",
    [
        (DEFAULT_RULES, 70),
        (DEFAULT_RULES, 60),
        (DEFAULT_RULES, 78),
        (DEFAULT_RULES.with_weights(bedrooms=30, geohash=5, calendar=0), 50),
        (replace(DEFAULT_RULES, calendar=None), 55),
        (DEFAULT_RULES, 1000),
    ],
    ids=["threshold", "near-miss-floor", "high", "unequal-weights", "no-calendar", "unreachable"],
)
def test_keyed_pairs_hold_every_pair_reaching_the_score(spark, inputs, rules, min_score):
    if rules.calendar is None:
        inputs = inputs.drop(*[c for c in inputs.columns if c.startswith("k")])
    full = reaching(score_candidates(inputs, rules), min_score)
    keyed_pairs = score_candidates(inputs, rules, min_score=min_score)
    keyed = reaching(keyed_pairs, min_score)
    assert keyed == full
    ids = keyed_pairs.select("id_a", "id_b")
    assert ids.count() == ids.distinct().count()
    if min_score == 70:
        assert len(full) > 0


def test_hot_keys_are_split_into_cells(spark, inputs):
    full = reaching(score_candidates(inputs, DEFAULT_RULES), 70)
    keyed = reaching(score_candidates(inputs, DEFAULT_RULES, cell_rows=3, min_score=70), 70)
    assert keyed == full
