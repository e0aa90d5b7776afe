"""Pairs compared in tiles: for jobs that look at very many pairs and return few rows.

A block with a hundred thousand rows has billions of pairs, far too many to form as
table rows. Here Spark deals out the rows, as ``split_blocks`` does, and a task compares
all rows of a cell at once: every rule input becomes a small integer, a rule is tested
for a whole tile of pairs by one array operation, and only what a job asks for (pairs
reaching a score, counts, the best score of each row) leaves the task. The results are
those of ``score_candidates``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgelink.operators.forests import Forest
from lodgelink.operators.pairs import keyed_inputs, link_subsets
from lodgelink.operators.rules import DEFAULT_RULES, Equal, MatchRules

#: Rows of a cell: a larger key is split, and small ones share a task's group up to about this size.
CELL_ROWS = 10_000
#: A large key is cut into about this many cells, larger ones if need be, since each row is copied once a cell.
CELLS = 16
#: How many times ``CELL_ROWS`` a cell can grow to; the rest of a still larger key takes more cells.
CELL_GROWTH = 8
#: Pairs in one array operation; few enough for the processor's cache.
TILE = 1 << 16
#: Keys with at most this many rows are compared together as a list of pairs.
SHORT = 48
#: An equality rule brings rows together by itself if at most this many rows share a value on average.
SHARING = 50
#: Names of a pair's columns, by the column of ``pair_inputs`` that they come from.
SIDES = {"id": "id", "listing_id": "listing_id", "differ": "platform"}


class Same:
    """An equality rule over coded values; missing ones have different codes on both sides."""

    def __init__(self, column: pa.Array):
        codes = column.dictionary_encode()
        n = len(codes.dictionary)
        self.first, self.second = (
            pc.fill_null(codes.indices, n + side).to_numpy(zero_copy_only=False).astype(np.min_scalar_type(n + 1))
            for side in (0, 1)
        )

    def holds(self, i, j) -> np.ndarray:
        return self.first[i] == self.second[j]


class Near:
    """A tolerance rule: the values near a given one are neighbours in the order of all values."""

    def __init__(self, column: pa.Array, tolerance: float):
        missing = column.is_null().to_numpy(zero_copy_only=False)
        values = pc.fill_null(column, 0).to_numpy(zero_copy_only=False)
        known = np.unique(values[~missing])
        low = np.searchsorted(known + tolerance, values, "right")
        width = np.searchsorted(known - tolerance, values, "left") - low
        kind = np.min_scalar_type(len(known) + 1)
        self.low = low.astype(kind)
        self.width = np.where(missing, 0, np.maximum(width, 0)).astype(kind)
        self.rank = np.where(missing, len(known), np.searchsorted(known, values)).astype(kind)

    def holds(self, i, j) -> np.ndarray:
        # A rank below ``low`` wraps around to a large number.
        return self.rank[j] - self.low[i] < self.width[i]


class Rows:
    """The rows of one group, sorted so that those to be compared lie together."""

    def __init__(self, table: pa.Table, rules: MatchRules):
        keys = table.column("key").to_numpy()
        _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
        table = table.filter(pa.array(count[number] > 1)).combine_chunks()  # the others have nobody to meet
        block, differ = (column_of(table, c).dictionary_encode().indices.to_numpy() for c in ("block", "differ"))
        key, own, first, second = (table.column(c).to_numpy() for c in ("key", "_cell", "_first", "_second"))
        order = np.lexsort((differ, own != first, second, first, block, key))
        self.table = table.take(pa.array(order))
        self.differ, self.right = differ[order], (own != first)[order]
        runs = np.stack([key[order], block[order], first[order], second[order]])
        changes = np.flatnonzero((runs[:, 1:] != runs[:, :-1]).any(0)) + 1
        self.starts = np.concatenate([[0], changes, [len(order)]]) if len(order) else np.zeros(1, int)
        self.split = (first != second)[order]
        self.numbers = np.arange(len(order))
        self.rules = rules
        # (name, weight, test, whether the order of the pair matters)
        self.tests = []
        for i, r in enumerate(rules.attributes):
            column = column_of(table, f"r{i}").take(pa.array(order))
            same = isinstance(r, Equal)
            self.tests.append((r.rule, r.weight, Same(column) if same else Near(column, r.tolerance), not same))
        for c in calendar_inputs(table.column_names) if rules.calendar is not None else []:
            near = Near(column_of(table, c).take(pa.array(order)), rules.calendar.tolerance)
            self.tests.append((c, rules.calendar.weight, near, False))
        most = sum(abs(weight) for _, weight, *_ in self.tests)
        self.kind = next(k for k in (np.int8, np.int16, np.int32, np.int64) if most <= np.iinfo(k).max)

    def pairs(self) -> Iterator[tuple]:
        """Every pair to be compared once, as indices ``i, j`` into the rows: of equal shape, or a column and a row of a tile."""
        sizes = np.diff(self.starts)
        short = np.flatnonzero((sizes <= SHORT) & (sizes > 1) & ~self.split[self.starts[:-1]]) if len(sizes) else []
        if len(short):
            end = np.repeat(self.starts[short + 1], sizes[short])
            after = np.concatenate([[0], np.cumsum(sizes[short])[:-1]])
            after = np.repeat(sizes[short] + after, sizes[short]) - np.arange(len(end)) - 1
            at = end - after - 1
            for part in np.array_split(np.arange(len(at)), after.sum() // TILE + 1):
                i = np.repeat(at[part], after[part])
                j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(after[part]) - after[part], after[part])
                other = self.differ[i] != self.differ[j]
                if other.any():
                    yield i[other], j[other]
        for s in np.flatnonzero((sizes > SHORT) | ((sizes > 1) & self.split[self.starts[:-1]])) if len(sizes) else []:
            yield from self.tiles(int(self.starts[s]), int(self.starts[s + 1]))

    def tiles(self, start: int, end: int) -> Iterator[tuple]:
        split = bool(self.split[start])
        middle = start + int((~self.right[start:end]).sum()) if split else end
        edges = np.flatnonzero(np.diff(self.differ[start:middle])) + start + 1
        for low, high in zip([start, *edges], [*edges, middle], strict=True):
            others = [(high, end)]
            if split:
                own = np.searchsorted(self.differ[middle:end], [self.differ[low], self.differ[low] + 1]) if low < high else [0, 0]
                others = [(middle, middle + own[0]), (middle + own[1], end)]
            for left, right in others:
                for b in range(left, right, TILE // 8):
                    width = min(TILE // 8, right - b)
                    step = max(1, TILE // width)
                    for a in range(low, high, step):
                        yield (slice(a, min(a + step, high)), None), (None, slice(b, b + width))

    def scores(self, i, j) -> tuple[np.ndarray, np.ndarray]:
        """Scores of the pairs in both orders."""
        either, forth, back = defaultdict(list), defaultdict(list), defaultdict(list)
        for _, weight, test, ordered in self.tests:
            if weight:
                (forth if ordered else either)[weight].append(test.holds(i, j))
                if ordered:
                    back[weight].append(test.holds(j, i))
        common = self.total(either)
        return common + self.total(forth), common + self.total(back)

    def total(self, held: dict[int, list[np.ndarray]]) -> np.ndarray:
        total = self.kind(0)
        for weight, flags in held.items():
            n = flags[0].view(np.int8).copy()
            for flag in flags[1:]:
                n += flag.view(np.int8)
            total = total + (n if weight == 1 else n.astype(self.kind, copy=False) * self.kind(weight))
        return total

    def chosen(self, i, j, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of the pairs marked in ``which``."""
        first, second = np.broadcast_arrays(self.numbers[i], self.numbers[j])
        return first[which], second[which]


def column_of(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name)
    return column.chunk(0) if column.num_chunks == 1 else pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def calendar_inputs(columns: list[str]) -> list[str]:
    return [c for c in columns if re.fullmatch(r"k\d+", c)]


def dealt_rows(inputs: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``inputs`` with a ``key`` column, copied so that each pair of rows with one key meets in one ``_group``.

    A key with more than ``cell_rows`` rows is cut into cells and each two cells are a
    group; small keys are packed together. Cells grow with their key up to a bound, so that
    the copies of a row don't.
    """
    spark = inputs.sparkSession
    sizes = inputs.groupBy("key").agg(F.count(F.lit(1)).alias("_rows"))
    size = F.greatest(F.lit(cell_rows), F.least(F.col("_rows") / CELLS, F.lit(CELL_GROWTH * cell_rows)))
    large = sizes.where(F.col("_rows") > cell_rows).select("key", F.ceil(F.col("_rows") / size).cast("int").alias("_cells"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cells = F.coalesce("_cells", F.lit(1))
    # At most one key in ``cell_rows`` rows is large.
    rows = inputs.join(F.broadcast(large), "key", "left").withColumns(
        {"_cells": cells, "_cell": F.pmod(F.xxhash64(F.lit("cell"), "id"), cells).cast("int")}
    )
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_cells") - 1)))
    rows = rows.withColumns({"_first": F.least("_cell", "_other"), "_second": F.greatest("_cell", "_other")})
    packs = F.pmod(F.xxhash64(F.lit("pack"), "key"), F.lit(4 * partitions))
    group = F.when(F.col("_cells") > 1, F.xxhash64("key", "_first", "_second")).otherwise(packs)
    return rows.withColumn("_group", group).drop("_cells", "_other").repartition(partitions, "_group")


def dealt_groups(inputs: DataFrame, cell_rows: int) -> GroupedData:
    if "key" not in inputs.columns:
        inputs = inputs.withColumn("key", F.xxhash64("block"))
    return dealt_rows(inputs, cell_rows).groupBy("_group")


def compare_rows(
    inputs: DataFrame, rules: MatchRules, look: Callable[[Rows], pa.Table], schema: T.StructType | str, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """What ``look`` returns for each group of ``inputs`` (``pair_inputs`` rows) that meets in a task.

    Without a ``key`` column, all pairs of a block meet; otherwise those with one key.
    """
    return dealt_groups(inputs, cell_rows).applyInArrow(lambda table: look(Rows(table, rules)), schema)


def pair_schema(inputs: DataFrame) -> T.StructType:
    """Pairs as ``id_a, id_b, listing_id_a, ..., block, score_ab, score_ba``, named as by ``unordered_pairs``."""
    sides = [T.StructField(f"{name}_{side}", inputs.schema[c].dataType) for c, name in SIDES.items() for side in "ab"]
    scores = [T.StructField(name, T.IntegerType()) for name in ("score_ab", "score_ba")]
    return T.StructType([*sides, T.StructField("block", inputs.schema["block"].dataType), *scores])


def pair_table(rows: Rows, found: list[tuple[np.ndarray, ...]]) -> pa.Table:
    """Pairs (row numbers and scores in both orders) as ``pair_schema`` rows with the smaller id first."""
    i, j, ab, ba = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 4
    ids = rows.table.column("id").to_numpy()
    turned = ids[i] > ids[j]
    i, j = np.where(turned, j, i), np.where(turned, i, j)
    columns = {f"{name}_{s}": rows.table.column(c).take(pa.array(at)) for c, name in SIDES.items() for s, at in (("a", i), ("b", j))}
    columns["block"] = rows.table.column("block").take(pa.array(i))
    scores = {"score_ab": np.where(turned, ba, ab), "score_ba": np.where(turned, ab, ba)}
    return pa.table(columns | {name: pa.array(score.astype(np.int32)) for name, score in scores.items()})


def telling_rule(inputs: DataFrame, rules: MatchRules) -> int | None:
    """The equality rule that tells the rows apart best, unless many rows share its values too."""
    equal = [i for i, r in enumerate(rules.attributes) if isinstance(r, Equal) and r.weight > 0]
    if not equal:
        return None
    sharing = [(F.count(f"r{i}") / F.approx_count_distinct(f"r{i}")).alias(f"r{i}") for i in equal]
    found = [(rows, i) for rows, i in zip(inputs.agg(*sharing).first(), equal, strict=True) if rows is not None]
    rows, rule = min(found, default=(None, None))
    return rule if found and rows <= SHARING else None


def key_sets(rules: MatchRules, calendar_count: int, min_score: int, alone: int | None = None) -> list[tuple[int, ...]] | None:
    """Sets of equality rules of which a pair must satisfy one whole set to score ``min_score``, as few as possible.

    A pair may miss only so much weight. With the rules dealt into parts of which it
    cannot miss one rule each, one part holds whole. Two or three parts bring more pairs
    together than the ``link_subsets``, but copy a row less often, and comparing is cheap.

    A rule ``alone`` brings few rows together by itself, and pairs that miss it must hold
    most others. Where that takes no more sets than parts, far fewer pairs are compared.
    """
    subsets = link_subsets(rules, calendar_count, min_score)
    if not subsets:
        return subsets
    equal = {i: r.weight for i, r in enumerate(rules.attributes) if isinstance(r, Equal) and r.weight > 0}
    others = sum(max(r.weight, 0) for r in rules.attributes if not isinstance(r, Equal))
    others += max(rules.calendar.weight, 0) * calendar_count if rules.calendar is not None else 0
    spare = sum(equal.values()) + others - min_score
    missed = np.cumsum(sorted(equal.values()))
    parts = int(np.searchsorted(missed, spare, "right")) + 1
    selective = link_subsets(rules, calendar_count, min_score, alone=alone) if alone is not None else subsets
    if len(selective) <= parts:
        return selective
    if parts > min(3, len(subsets) - 1):
        return subsets
    return [tuple(part.tolist()) for part in np.array_split(list(equal), parts)]


def reaching(
    inputs: DataFrame, rules: MatchRules, min_score: int, once: bool = True
) -> tuple[DataFrame, Callable[[Rows], Iterator[tuple]]]:
    """Rows keyed so that all pairs whose better order scores ``min_score`` meet, and how to find these in a group.

    Each pair is found as row numbers of both sides and the scores of both orders; only ``once``,
    or for every rule set that it satisfies.
    """
    calendar_count = len(calendar_inputs(inputs.columns))
    subsets = link_subsets(rules, calendar_count, min_score)
    if subsets:
        subsets = key_sets(rules, calendar_count, min_score, telling_rule(inputs, rules))

    def find(rows: Rows) -> Iterator[tuple]:
        for i, j in rows.pairs():
            ab, ba = rows.scores(i, j)
            high = np.maximum(ab, ba) >= min_score
            if high.any():
                pairs = (*rows.chosen(i, j, high), ab[high], ba[high])
                yield pairs if subsets is None or not once else first_meetings(rows, subsets, pairs)

    return inputs if subsets is None else keyed_inputs(inputs, subsets), find


def pairs_reaching(
    inputs: DataFrame, rules: MatchRules, min_score: int, cell_rows: int = CELL_ROWS,
    keep: Callable[[Rows, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """The candidate pairs whose better order scores at least ``min_score``, each once, as ``pair_schema`` rows.

    Only rows that agree on one of the ``key_sets`` are compared. ``keep`` may judge
    the pairs found (row numbers of both sides) further.
    """
    keyed, find = reaching(inputs, rules, min_score)

    def look(rows: Rows) -> pa.Table:
        found = []
        for pairs in find(rows):
            if keep is not None:
                kept = keep(rows, pairs[0], pairs[1])
                pairs = tuple(column[kept] for column in pairs)
            found.append(pairs)
        return pair_table(rows, found)

    return compare_rows(keyed, rules, look, pair_schema(inputs), cell_rows)


def joining_links(inputs: DataFrame, rules: MatchRules, thresholds: list[int], cell_rows: int = CELL_ROWS) -> DataFrame:
    """``src, dst, score``: links that give the same components at each threshold as all pairs that reach it.

    Many alike listings in one block link to each other in nearly all pairs. Each group of rows
    returns a spanning forest of its links, so their number grows with the rows only.
    """
    keyed, find = reaching(inputs, rules, min(thresholds), once=False)

    def look(rows: Rows) -> pa.Table:
        forest = Forest(len(rows.numbers), thresholds)
        for i, j, ab, ba in find(rows):
            forest.add(i, j, np.maximum(ab, ba))
        i, j, score = forest.thin()
        ids = rows.table.column("id").to_numpy()
        return pa.table({"src": ids[i], "dst": ids[j], "score": score.astype(np.int32)})

    return compare_rows(keyed, rules, look, "src long, dst long, score int", cell_rows)


def first_meetings(rows: Rows, subsets: list[tuple[int, ...]], pairs: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """The pairs met in the copy for the first rule set they satisfy; they meet once for each set."""
    i, j, *_ = pairs
    first = np.full(len(i), -1)
    for s in reversed(range(len(subsets))):
        held = np.logical_and.reduce([rows.tests[r][2].holds(i, j) for r in subsets[s]])
        first[held] = s
    own = rows.table.column("subset").to_numpy()[i] == first
    return tuple(column[own] for column in pairs)


def uneven_pairs(inputs: DataFrame, rules: MatchRules = DEFAULT_RULES, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The candidate pairs whose two orders score differently, each once, as ``pair_schema`` rows."""

    def look(rows: Rows) -> pa.Table:
        found = []
        for i, j in rows.pairs():
            ab, ba = rows.scores(i, j)
            uneven = ab != ba
            if uneven.any():
                found.append((*rows.chosen(i, j, uneven), ab[uneven], ba[uneven]))
        return pair_table(rows, found)

    return compare_rows(inputs, rules, look, pair_schema(inputs), cell_rows)


def count_scores(inputs: DataFrame, rules: MatchRules = DEFAULT_RULES, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``score, pairs``: how many ordered candidate pairs have each score."""

    def look(rows: Rows) -> pa.Table:
        least = sum(min(0, weight) for _, weight, *_ in rows.tests)
        counts = np.zeros(sum(abs(weight) for _, weight, *_ in rows.tests) + 1, np.int64)
        for i, j in rows.pairs():
            ab, ba = rows.scores(i, j)
            counts += 2 * np.bincount(ab.ravel() - least, minlength=len(counts))
            uneven = ab != ba
            if uneven.any():
                for scores, n in ((ab, -1), (ba, 1)):
                    counts += n * np.bincount(scores[uneven] - least, minlength=len(counts))
        held = np.flatnonzero(counts)
        return pa.table({"score": pa.array((held + least).astype(np.int32)), "pairs": counts[held]})

    counted = compare_rows(inputs, rules, look, "score int, pairs long", cell_rows)
    return counted.groupBy("score").agg(F.sum("pairs").alias("pairs"))


def count_rules(inputs: DataFrame, rules: MatchRules = DEFAULT_RULES, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``number, pairs, linked_pairs``: how many ordered candidate pairs meet each rule, and how many of them score the threshold.

    Rules are numbered in the order of ``rules.attributes``, followed by the calendar columns; -1 counts all pairs.
    Pairs that meet a rule are counted by value; only pairs that can score the threshold are compared.
    """
    keyed, find = reaching(inputs, rules, rules.threshold)

    def look(rows: Rows) -> pa.Table:
        met = np.zeros(len(rows.tests) + 1, np.int64)
        for i, j, *scores in find(rows):
            for score, pair in zip(scores, ((i, j), (j, i)), strict=True):
                first, second = (side[score >= rules.threshold] for side in pair)
                met += [*(np.count_nonzero(test.holds(first, second)) for _, _, test, _ in rows.tests), len(first)]
        return pa.table([pa.array([*range(len(rows.tests)), -1], pa.int32()), pa.array(met)], ["number", "linked_pairs"])

    linked = compare_rows(keyed, rules, look, "number int, linked_pairs long", cell_rows)
    linked = linked.groupBy("number").agg(F.sum("linked_pairs").alias("linked_pairs"))
    return count_meeting(inputs, rules).join(linked, "number", "full").na.fill(0)


def count_meeting(inputs: DataFrame, rules: MatchRules) -> DataFrame:
    """``number, pairs``: how many ordered candidate pairs meet each rule, numbered as by ``count_rules``, without forming a pair.

    Rows are counted by block, platform and value. Pairs on one platform are counted among
    all pairs of a block and taken off again.
    """
    tolerances = {f"r{i}": None if isinstance(r, Equal) else r.tolerance for i, r in enumerate(rules.attributes)}
    if rules.calendar is not None:
        tolerances |= dict.fromkeys(calendar_inputs(inputs.columns), rules.calendar.tolerance)
    fields = [F.struct(F.lit(-1).alias("number"), F.lit("").alias("text"), *(F.lit(None).cast("double").alias(c) for c in ("value", "low", "high")))]
    for number, (c, tolerance) in enumerate(tolerances.items()):
        same = tolerance is None
        value = F.lit(None).cast("double") if same else F.col(c).cast("double")
        near = [value if same else value + sign * F.lit(float(tolerance)) for sign in (-1, 1)]
        text = F.col(c).cast("string") if same else F.lit(None).cast("string")
        fields.append(F.struct(F.lit(number).alias("number"), text.alias("text"), value.alias("value"), near[0].alias("low"), near[1].alias("high")))
    held = inputs.select("block", "differ", F.inline(F.array(*fields))).where("text is not null or value is not null")
    held = held.groupBy("number", "block", "differ", "text", "value", "low", "high").agg(F.count(F.lit(1)).alias("n"))

    same = held.where("text is not null").groupBy("number", "block", "text").agg(F.expr("sum(n) * sum(n) - sum(n * n)").alias("pairs"))

    # Rows near a value are those below its upper end less those up to its lower end. Both are
    # read off a running count over values and ends in order, for the block and for each platform.
    block = F.lit(None).cast(inputs.schema["differ"].dataType)
    sides = [F.struct(F.lit(sign).alias("sign"), side.alias("side")) for sign, side in ((1, block), (-1, F.col("differ")))]
    ends = [F.struct(F.col(c).alias("at"), F.lit(kind).alias("kind"), F.lit(takes).alias("takes")) for c, kind, takes in (("value", 1, 0), ("high", 0, 1), ("low", 2, -1))]
    near = held.where("value is not null").repartition("number", "block").select("*", F.inline(F.array(*sides)))
    near = near.select("number", "block", "sign", "side", "n", "low", "high", F.inline(F.array(*ends))).where("takes = 0 or low < high")
    order = Window.partitionBy("number", "block", "sign", "side").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = near.withColumn("below", F.sum(F.when(F.col("takes") == 0, F.col("n")).otherwise(0)).over(order))
    near = near.select("number", F.expr("sign * takes * n * below").alias("pairs"))
    return same.select("number", "pairs").union(near).groupBy("number").agg(F.sum("pairs").alias("pairs"))


def best_scores(inputs: DataFrame, rules: MatchRules = DEFAULT_RULES, cell_rows: int = CELL_ROWS) -> DataFrame:
    """``id, best_score``: the highest score of each row that has a candidate, over both orders."""

    def look(rows: Rows) -> pa.Table:
        none = np.iinfo(np.int32).min
        best = np.full(len(rows.numbers), none, np.int32)
        for i, j in rows.pairs():
            score = np.maximum(*rows.scores(i, j))
            if score.ndim == 1:
                np.maximum.at(best, i, score)
                np.maximum.at(best, j, score)
            else:
                for side, axis in ((i[0], 1), (j[1], 0)):
                    best[side] = np.maximum(best[side], score.max(axis))
        met = best > none
        return pa.table({"id": rows.table.column("id").filter(pa.array(met)), "best_score": best[met]})

    found = compare_rows(inputs.drop("listing_id"), rules, look, "id long, best_score int", cell_rows)
    return found.groupBy("id").agg(F.max("best_score").alias("best_score"))


def every_pair(
    inputs: DataFrame, rules: MatchRules = DEFAULT_RULES, outcomes: bool = True, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Every ordered candidate pair, as ``listing_id, platform, other_listing_id, other_platform, zipcode``.

    With ``outcomes`` follow ``<rule>_match`` for each attribute rule, ``calendar_matches``
    and ``score``; without, nothing is compared. Pairs leave a task tile by tile.
    """
    kinds = {c: inputs.schema[c].dataType for c in ("listing_id", "differ", "block")}
    named = {"listing_id": "listing_id", "platform": "differ", "other_listing_id": "listing_id", "other_platform": "differ", "zipcode": "block"}
    fields = [T.StructField(name, kinds[c]) for name, c in named.items()]
    flags = [f"{r.rule}_match" for r in rules.attributes]
    if outcomes:
        fields += [T.StructField(name, T.BooleanType()) for name in flags]
        fields += [T.StructField(name, T.IntegerType()) for name in ("calendar_matches", "score")]
    names = [field.name for field in fields]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = Rows(pa.Table.from_batches(batches), rules)
        held = {c: column_of(rows.table, c) for c in kinds}
        for tile in rows.pairs():
            for i, j in (tile, tile[::-1]):
                pair = [pa.array(side.ravel()) for side in np.broadcast_arrays(rows.numbers[i], rows.numbers[j])]
                columns = [held[c].take(pair[name.startswith("other_")]) for name, c in named.items()]
                if outcomes:
                    met = [np.broadcast_to(test.holds(i, j), np.broadcast(rows.numbers[i], rows.numbers[j]).shape).ravel() for _, _, test, _ in rows.tests]
                    calendar = sum((m.astype(np.int32) for m in met[len(flags) :]), np.zeros(len(pair[0]), np.int32))
                    columns += [*map(pa.array, met[: len(flags)]), pa.array(calendar), pa.array(rows.scores(i, j)[0].ravel().astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names)

    return dealt_groups(inputs, cell_rows).applyInArrow(look, T.StructType(fields))
