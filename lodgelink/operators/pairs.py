"""Blocking and scoring of candidate pairs.

Candidate pairs are rows with an equal block key (the zipcode) and different
platforms. The work of a block grows with the square of its size, and one hot
block can hold a large share of all rows, so blocks are split into a grid of
cells: a row of a block split ``s`` ways falls in one cell ``c`` (a hash of its
id), its left copies go to cells ``(c, 0..s-1)`` and its right copies to
``(0..s-1, c)``. Every pair of rows then meets in exactly one cell pair, each
task scores at most about ``cell_rows`` squared pairs, and the data copied
grows with ``s``, not ``s`` squared. Every block above ``cell_rows`` is split.

Each unordered pair is joined once (first id smaller) and scored in both
orders in the same pass, since only the tolerance rules depend on the order.

Jobs that only need pairs able to reach a score (the links at the threshold,
near misses) join on finer keys instead of whole blocks: a pair can only reach
the score if it satisfies every rule of some minimal set of equality rules
(``link_subsets``), so rows are keyed by block, set and the set's values, and
each pair is kept in the first set it satisfies. This is exact, and the work
grows with the rows sharing such a key rather than with the square of the
block.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.operators.clean import calendar_columns
from lodgelink.operators.rules import DEFAULT_RULES, Equal, MatchRules, Within, holds_equal, holds_within
from lodgelink.functions.numbers import strict_int

DEFAULT_CELL_ROWS = 2000
# The size of a large key is copied to this many salts, so that the key's rows
# look it up in as many tasks.
SIZE_SALTS = 64
# Rule sets are made longer, and so more selective, while there are at most this
# many of them; a row is copied once per set.
DEFAULT_KEY_SETS = 32


def pair_inputs(
    rows: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    id_col: str = "id",
    calendar: list[str] | None = None,
    new_col: str | None = None,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """One compact row per pairable listing row, with every rule input read once.

    Columns: id, listing_id, block, differ, ``r<i>`` per attribute rule (as
    the rule reads it), ``k<j>`` per calendar column (as long), ``new``
    when ``new_col`` is given, and the ``extra`` columns as they are. Rows with a null block or platform never pair
    and are left out. Reading numbers once per row, not once per pair, keeps
    the pair stage small; writing this table (see ``Resolution``) also lets
    both sides of the self-join read a narrow file.
    """
    calendar = calendar if calendar is not None else calendar_columns(rows.columns)
    if rules.calendar is None:
        calendar = []
    cols = [F.col(new_col).alias("new")] if new_col else []
    cols += [
        F.col(id_col).alias("id"),
        F.col("listing_id").alias("listing_id"),
        F.col(rules.block_on).alias("block"),
        F.col(rules.differ_on).alias("differ"),
    ]
    for i, r in enumerate(rules.attributes):
        cols.append(r.read(F.col(r.column)).alias(f"r{i}"))
    if rules.calendar is not None:
        for j, c in enumerate(calendar):
            cols.append(strict_int(c).cast("long").alias(f"k{j}"))
    return rows.where(F.col(rules.block_on).isNotNull() & F.col(rules.differ_on).isNotNull()).select(*cols, *extra)


def link_subsets(
    rules: MatchRules, calendar_count: int, min_score: int, max_sets: int = DEFAULT_KEY_SETS, alone: int | None = None
) -> list[tuple[int, ...]] | None:
    """Sets of equality rules of which a pair must satisfy one whole set to score ``min_score``.

    Every rule other than a positive-weight equality rule adds at most its
    positive weight, so a pair reaching ``min_score`` holds equality rules
    worth at least ``min_score`` minus those maxima, and misses at most the rest.
    With the rules ordered by weight, the first one a pair holds is among the
    first few, or too much weight is missed; the next one it holds follows
    likewise. All sets are extended by one rule at a time until they are worth
    enough, or until one more rule would give over ``max_sets`` sets. Shorter sets
    are just as exact and only bring more pairs together. Sets hold indices into
    ``rules.attributes``. ``None`` means no set is needed, since every candidate
    pair can reach the score; an empty list means no pair can.

    A rule ``alone`` whose values few rows share is a set by itself: the other sets are
    then for pairs that miss it, which can miss little else.
    """
    others = sum(max(r.weight, 0) for r in rules.attributes if not isinstance(r, Equal))
    if rules.calendar is not None:
        others += max(rules.calendar.weight, 0) * calendar_count
    equal = [(i, r.weight) for i, r in enumerate(rules.attributes) if isinstance(r, Equal) and r.weight > 0]
    equal.sort(key=lambda rule: (rule[0] != alone, -rule[1], rule[0]))
    need = min_score - others
    spare = sum(w for _, w in equal) - need
    if need <= 0:
        return None
    if spare < 0:
        return []
    # Per set: its rules, the position after the last one, the weight still
    # needed and the weight that may still be missed.
    sets = [((), 0, need, spare)]
    while True:
        longer = []
        for held, start, missing, slack in sets:
            if missing <= 0 or held == (alone,):
                longer.append((held, start, missing, slack))
                continue
            for position in range(start, len(equal)):
                rule, weight = equal[position]
                longer.append(((*held, rule), position + 1, missing - weight, slack))
                slack -= weight
                if slack < 0:
                    break
        if longer == sets or (sets[0][0] and len(longer) > max_sets):
            return [held for held, *_ in sets]
        sets = longer


def keyed_inputs(inputs: DataFrame, subsets: list[tuple[int, ...]]) -> DataFrame:
    """One copy of each ``pair_inputs`` row per rule set it can satisfy, keyed by block, set and values.

    Adds ``subset`` (the set's position) and ``key`` (a hash of the block,
    the position and the row's values of the set's rules). A row with a null
    value in a set never satisfies it and gets no copy for it.
    """
    if not subsets:
        return inputs.where(F.lit(False)).withColumns(
            {"subset": F.lit(0), "key": F.lit(0).cast("long")}
        )
    copies = []
    for s, rule_set in enumerate(subsets):
        values = [F.col(f"r{i}") for i in rule_set]
        present = F.lit(True)
        for v in values:
            present = present & v.isNotNull()
        key = F.xxhash64(F.col("block"), F.lit(s), *values)
        copies.append(F.when(present, F.struct(F.lit(s).alias("subset"), key.alias("key"))))
    exploded = inputs.select("*", F.inline(F.array(*copies)))
    return exploded.where(F.col("subset").isNotNull())


def first_set_condition(subsets: list[tuple[int, ...]]) -> Column:
    """True for a joined pair in the copy of the first rule set whose rules it all satisfies.

    A pair satisfying several sets meets once per set; this keeps one.
    """
    agree = {i: holds_equal(a(f"r{i}"), b(f"r{i}")) for rule_set in subsets for i in rule_set}
    first = F.when(F.lit(False), -1)
    for s, rule_set in enumerate(subsets):
        held = F.lit(True)
        for i in rule_set:
            held = held & agree[i]
        first = first.when(held, s)
    return a("subset") == first


def split_blocks(inputs: DataFrame, cell_rows: int = DEFAULT_CELL_ROWS, key: str = "block") -> DataFrame:
    """The rows with the number of grid cells of their join key (``_cells``) and their own cell (``_cell``).

    A key has one cell for each ``cell_rows`` rows, from a map-side-combined
    count. The rows are dealt out by key and salt, so a key with a large share of
    all rows is spread over tasks both here and, when the other side of the
    pair join is small enough to be broadcast, while pairs are scored.
    """
    sizes = inputs.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    large = sizes.where(F.col("_rows") > cell_rows).select(
        key,
        F.ceil(F.col("_rows") / F.lit(cell_rows)).cast("int").alias("_cells"),
        F.explode(F.sequence(F.lit(0), F.lit(SIZE_SALTS - 1))).alias("_salt"),
    )
    partitions = int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("id"), F.lit(SIZE_SALTS)).cast("int")
    dealt = inputs.withColumn("_salt", salt).repartition(partitions, key, "_salt")
    cells = F.coalesce(F.col("_cells"), F.lit(1))
    return (
        dealt.join(large, [key, "_salt"], "left")
        .drop("_salt")
        .withColumns({"_cells": cells, "_cell": F.pmod(F.xxhash64(F.lit("cell"), "id"), cells).cast("int")})
    )


def unordered_pairs(
    rows: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    id_col: str = "id",
    calendar: list[str] | None = None,
    cell_rows: int = DEFAULT_CELL_ROWS,
    new_col: str | None = None,
    min_score: int | None = None,
) -> DataFrame:
    """Every candidate pair once (``id_a < id_b``), with rule outcomes in both orders.

    With ``new_col`` (a boolean column), only pairs involving at least one
    new row are formed, each once: the first row is new, and the second is
    either old or a new row with a larger id. Incremental runs use this to
    score only the pairs a batch of arrivals adds.

    Output columns: id_a, id_b, listing_id_a, listing_id_b, platform_a,
    platform_b, block; ``eq_<rule>`` for order-free rules, ``ab_<rule>`` and
    ``ba_<rule>`` for order-dependent ones, ``ab_cal<j>``/``ba_cal<j>`` per
    calendar column; ``cal_ab``, ``cal_ba`` (calendar points) and
    ``score_ab``, ``score_ba``. Unused columns are pruned by the optimizer.

    With ``min_score``, the result keeps at least every pair whose better
    order can reach that score (see ``score_candidates``).
    """
    inputs = pair_inputs(rows, rules, id_col, calendar, new_col)
    return score_candidates(inputs, rules, cell_rows, min_score)


def score_candidates(
    inputs: DataFrame,
    rules: MatchRules = DEFAULT_RULES,
    cell_rows: int = DEFAULT_CELL_ROWS,
    min_score: int | None = None,
) -> DataFrame:
    """Join ``pair_inputs`` rows into scored unordered pairs (see ``unordered_pairs``).

    Without ``min_score``, every candidate pair of every block is formed.
    With it, only pairs that satisfy one of the ``link_subsets`` rule sets
    are formed, by joining on a key of the block and that set's values: the
    result still holds every pair that can reach ``min_score`` (plus some
    that do not, which a score filter drops), but the join no longer grows
    with the square of the block size. Links at the threshold need four of
    the five equality rules under the default preset.
    """
    new_col = "new" if "new" in inputs.columns else None
    cal = [c for c in inputs.columns if re.fullmatch(r"k\d+", c)]
    subsets = link_subsets(rules, len(cal), min_score) if min_score is not None else None
    join_key = "block"
    if subsets is not None:
        inputs = keyed_inputs(inputs, subsets)
        join_key = "key"
    inputs = split_blocks(inputs, cell_rows, key=join_key)
    fields = [c for c in inputs.columns if c not in ("_cells", "_cell")]
    cell_range = F.sequence(F.lit(0), F.col("_cells") - 1)
    left_rows = inputs.where(F.col("new")) if new_col else inputs
    left = left_rows.select(
        *[F.col(c).alias(c + "_a") for c in fields],
        F.col("_cell").alias("_lc_a"), F.explode(cell_range).alias("_rc_a"),
    )
    right = inputs.select(
        *[F.col(c).alias(c + "_b") for c in fields],
        F.explode(cell_range).alias("_lc_b"), F.col("_cell").alias("_rc_b"),
    )
    if new_col:
        order_test = (F.col("id_a") != F.col("id_b")) & (~F.col("new_b") | (F.col("id_a") < F.col("id_b")))
    else:
        order_test = F.col("id_a") < F.col("id_b")
    condition = (
        (F.col("block_a") == F.col("block_b"))
        & (F.col("_lc_a") == F.col("_lc_b"))
        & (F.col("_rc_a") == F.col("_rc_b"))
        & (F.col("differ_a") != F.col("differ_b"))
        & order_test
    )
    if subsets is not None:
        condition = (
            (F.col("key_a") == F.col("key_b"))
            & (F.col("subset_a") == F.col("subset_b"))
            & condition
            & first_set_condition(subsets)
        )
    return score_joined(left.join(right, condition, "inner"), rules, len(cal))


def score_joined(joined: DataFrame, rules: MatchRules, calendar_count: int) -> DataFrame:
    """Both scores and all rule outcomes of joined pairs of ``pair_inputs`` rows.

    The first row's columns end in ``_a`` and the second one's in ``_b``; see
    ``unordered_pairs`` for the result.
    """
    out: dict[str, Column] = {}
    score_ab: list[Column] = []
    score_ba: list[Column] = []
    for i, r in enumerate(rules.attributes):
        x, y = a(f"r{i}"), b(f"r{i}")
        w = F.lit(r.weight)
        if isinstance(r, Equal):
            out[f"eq_{r.rule}"] = holds_equal(x, y)
            hit = F.when(F.col(f"eq_{r.rule}"), w).otherwise(0)
            score_ab.append(hit)
            score_ba.append(hit)
        elif isinstance(r, Within):
            out[f"ab_{r.rule}"] = holds_within(x, y, r.tolerance)
            out[f"ba_{r.rule}"] = holds_within(y, x, r.tolerance)
            score_ab.append(F.when(F.col(f"ab_{r.rule}"), w).otherwise(0))
            score_ba.append(F.when(F.col(f"ba_{r.rule}"), w).otherwise(0))
    cal_ab: list[Column] = []
    cal_ba: list[Column] = []
    if rules.calendar is not None:
        # Calendar values are exact integers (longs), for which the tolerance
        # test is symmetric, so one outcome serves both orders.
        for j in range(calendar_count):
            x, y = a(f"k{j}"), b(f"k{j}")
            out[f"ab_cal{j}"] = holds_within(x, y, rules.calendar.tolerance)
            cal_ab.append(F.when(F.col(f"ab_cal{j}"), 1).otherwise(0))
    zero = F.lit(0)
    out["cal_ab"] = _sum(cal_ab, zero)
    cal_weight = F.lit(rules.calendar.weight if rules.calendar is not None else 0)
    keep = {
        "id_a": a("id"), "id_b": b("id"),
        "listing_id_a": a("listing_id"), "listing_id_b": b("listing_id"),
        "platform_a": a("differ"), "platform_b": b("differ"),
        "block": a("block"),
    }
    staged = joined.select(*[v.alias(k) for k, v in keep.items()], *[v.alias(k) for k, v in out.items()])
    if rules.calendar is not None:
        staged = staged.withColumns(
            {"cal_ba": F.col("cal_ab"), **{f"ba_cal{j}": F.col(f"ab_cal{j}") for j in range(calendar_count)}}
        )
    else:
        staged = staged.withColumn("cal_ba", F.col("cal_ab"))
    scores = F.struct(
        (_sum(score_ab, zero) + F.col("cal_ab") * cal_weight).cast("int").alias("score_ab"),
        (_sum(score_ba, zero) + F.col("cal_ba") * cal_weight).cast("int").alias("score_ba"),
    )
    # The two scores leave through a one-row generator. A filter on a score
    # (links, near misses) then stays above the join: pushed into the join
    # condition, the whole scoring expression would be evaluated for every
    # candidate match inside the join loop, which runs an order of magnitude
    # slower than scoring the joined rows.
    return staged.select(*staged.columns, F.inline(F.array(scores)))


def a(name: str) -> Column:
    """Column of the first row of a pair."""
    return F.col(name + "_a")


def b(name: str) -> Column:
    """Column of the second row of a pair."""
    return F.col(name + "_b")


def _sum(terms: list[Column], zero: Column) -> Column:
    total = zero
    for t in terms:
        total = total + t
    return total


def _rule_flag(r, order: str) -> Column:
    if isinstance(r, Equal):
        return F.col(f"eq_{r.rule}")
    return F.col(f"{order}_{r.rule}")


def ordered_pairs(
    pairs: DataFrame, rules: MatchRules = DEFAULT_RULES, detail: bool = False, calendar: list[str] | None = None
) -> DataFrame:
    """Both orders of every candidate pair, from ``unordered_pairs``.

    Columns: listing_id, platform, other_listing_id, other_platform, zipcode,
    id, other_id, score. With ``detail``, also ``<rule>_match`` per attribute
    rule, ``calendar_matches`` and, when ``calendar`` names the calendar
    columns, one ``<column>_match`` flag each. Built with one explode, so the
    pair join runs once for both orders.
    """

    def one_order(first: str, second: str, order: str) -> Column:
        fields = [
            F.col(f"listing_id_{first}").alias("listing_id"),
            F.col(f"platform_{first}").alias("platform"),
            F.col(f"listing_id_{second}").alias("other_listing_id"),
            F.col(f"platform_{second}").alias("other_platform"),
            F.col("block").alias("zipcode"),
            F.col(f"id_{first}").alias("id"),
            F.col(f"id_{second}").alias("other_id"),
            F.col(f"score_{order}").alias("score"),
        ]
        if detail:
            fields += [_rule_flag(r, order).alias(f"{r.rule}_match") for r in rules.attributes]
            fields.append(F.col(f"cal_{order}").cast("int").alias("calendar_matches"))
            for j, c in enumerate(calendar or []):
                fields.append(F.col(f"{order}_cal{j}").alias(f"{c}_match"))
        return F.struct(*fields)

    both = F.array(one_order("a", "b", "ab"), one_order("b", "a", "ba"))
    return pairs.select(F.explode(both).alias("_pair")).select("_pair.*")


def oriented_pairs(pairs: DataFrame) -> DataFrame:
    """Unordered pairs oriented by listing id: ``listing_id_a <= listing_id_b``.

    A null id sorts first; when the ids are equal (or both null), ``score_ab`` is the larger
    score. Columns: listing_id_a, listing_id_b, score_ab, score_ba, id_a, id_b.
    """
    la, lb = F.col("listing_id_a"), F.col("listing_id_b")
    sab, sba = F.col("score_ab"), F.col("score_ba")
    swap = (la.isNotNull() & lb.isNull()) | (la > lb) | (la.eqNullSafe(lb) & (sab < sba))
    swap = F.coalesce(swap, F.lit(False))
    return pairs.select(
        F.when(swap, lb).otherwise(la).alias("listing_id_a"),
        F.when(swap, la).otherwise(lb).alias("listing_id_b"),
        F.when(swap, sba).otherwise(sab).alias("score_ab"),
        F.when(swap, sab).otherwise(sba).alias("score_ba"),
        F.when(swap, F.col("id_b")).otherwise(F.col("id_a")).alias("id_a"),
        F.when(swap, F.col("id_a")).otherwise(F.col("id_b")).alias("id_b"),
    )


def link_edges(pairs: DataFrame, threshold: int = DEFAULT_RULES.threshold) -> DataFrame:
    """Undirected links ``(src, dst)``: pairs where either order reaches the threshold."""
    linked = F.greatest(F.col("score_ab"), F.col("score_ba")) >= F.lit(threshold)
    return pairs.where(linked).select(F.col("id_a").alias("src"), F.col("id_b").alias("dst"))
