"""Group changes between two groupings against a plain-Python comparison."""

from __future__ import annotations

import random
from collections import Counter

from lodgelink.operators.groups import group_changes


def py_changes(before, after):
    def memberships(groups):
        return {(m, (i, min(g)), len(g)) for i, g in enumerate(groups) for m in g}

    b, a = memberships(before), memberships(after)
    listings = {m for m, _, _ in b} | {m for m, _, _ in a}
    cells = {}
    for m in listings:
        bs = [(k, n) for x, k, n in b if x == m] or [(None, None)]
        as_ = [(k, n) for x, k, n in a if x == m] or [(None, None)]
        for bk, bn in bs:
            for ak, an in as_:
                cell = cells.setdefault((bk, ak), [0, bn, an])
                cell[0] += 1
    fan_out, fan_in = {}, {}
    for bk, ak in cells:
        if bk is not None:
            fan_out[bk] = fan_out.get(bk, 0) + 1
        if ak is not None:
            fan_in[ak] = fan_in.get(ak, 0) + 1
    outs = []
    for (bk, ak), (n, bn, an) in cells.items():
        if bk is None:
            change = "newly_grouped"
        elif ak is None:
            change = "ungrouped"
        else:
            spreads, draws = fan_out[bk] > 1, fan_in[ak] > 1
            change = {(False, False): "unchanged", (True, False): "split",
                      (False, True): "merged", (True, True): "regrouped"}[(spreads, draws)]
        outs.append((bk and bk[1], ak and ak[1], n, bn, an, change))
    return Counter(outs)


def frame(spark, groups):
    return spark.createDataFrame([(i, sorted(g)) for i, g in enumerate(groups)], "group_id long, members array<string>")


def run(spark, before, after):
    return Counter(tuple(r) for r in group_changes(frame(spark, before), frame(spark, after)).collect())


def test_each_kind_of_change(spark):
    before = [["a", "b"], ["c", "d", "e"], ["f", "g"], ["h", "i"], ["p", "q"]]
    after = [["a", "b"], ["c", "d"], ["e", "x"], ["f", "g", "h", "i"], ["q", "r"]]
    got = run(spark, before, after)
    assert got == py_changes(before, after)
    kinds = {row[-1] for row in got}
    assert {"unchanged", "split", "merged", "newly_grouped", "ungrouped", "regrouped"} <= kinds


def test_groups_that_share_their_least_member(spark):
    before = [["a", "b"], ["a", "c"], ["d", "e"]]
    after = [["a", "b"], ["a", "c", "d", "e"]]
    got = run(spark, before, after)
    assert got == py_changes(before, after)
    assert ("d", "a", 2, 2, 4, "merged") in got


def test_random_groupings(spark):
    rng = random.Random(5)
    names = [f"L{i:03d}" for i in range(80)]

    def grouping():
        pool = names[:]
        rng.shuffle(pool)
        groups, i = [], 0
        while i < len(pool) - 1:
            size = rng.randint(2, 5)
            groups.append(pool[i:i + size])
            i += size + rng.randint(0, 2)
        return [g for g in groups if len(g) >= 2]

    before, after = grouping(), grouping()
    assert run(spark, before, after) == py_changes(before, after)


def test_changes_on_tables(spark):
    from conftest import data_folder
    from lodgelink.plans import standard

    folder = data_folder("sf0.001")
    before = [list(r["members"]) for r in standard.resolve_groups(spark, folder).collect()]
    after = [list(r["members"]) for r in standard.resolve_from_pages(spark, folder).collect()]
    got = Counter(tuple(r) for r in standard.group_changes(spark, folder).collect())
    assert got == py_changes(before, after)
