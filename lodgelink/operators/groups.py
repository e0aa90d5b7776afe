"""From component labels to listing groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_groups(labelled: DataFrame, component: str = "component", member: str = "listing_id") -> DataFrame:
    """One row per component holding a non-null member: ``group_id``, sorted ``members``, ``size``.

    Members are the distinct non-null ``member`` values. The (component,
    member) pairs are de-duplicated first, with map-side combining, so the
    final collection of a component sees each member once however many rows
    repeat it.
    """
    distinct_members = (
        labelled.where(F.col(member).isNotNull())
        .select(F.col(component).alias("group_id"), F.col(member).alias("member"))
        .distinct()
    )
    groups = distinct_members.groupBy("group_id").agg(F.sort_array(F.collect_list("member")).alias("members"))
    return groups.withColumn("size", F.size("members"))


def drop_singletons(groups: DataFrame, min_size: int = 2) -> DataFrame:
    """Keep groups with at least ``min_size`` distinct members."""
    return groups.where(F.col("size") >= min_size)


def component_keys(labelled: DataFrame, component: str = "component", member: str = "listing_id") -> DataFrame:
    """Per component: ``group_key`` (least non-null member) and ``group_size`` (distinct members)."""
    return labelled.groupBy(component).agg(
        F.min(member).alias("group_key"), F.count_distinct(member).alias("group_size")
    )


def _memberships(groups: DataFrame, side: str) -> DataFrame:
    """One row per member of every group, with the group's id, least member and size."""
    return groups.select(
        F.explode("members").alias("listing_id"),
        F.col("group_id").alias(f"{side}_id"),
        F.array_min("members").alias(f"{side}_key"),
        F.size("members").cast("long").alias(f"{side}_size"),
    )


def group_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """How listings moved between two groupings, each given as ``group_id, members`` rows.

    One row per pair of a before group and an after group sharing listings,
    plus a row per group for its listings that are grouped on one side only
    (the other key null). Groups are told apart by ``group_id`` and shown by their
    least member, which two groups can share. Columns:
    before_key, after_key, listings (listing ids in both), before_size,
    after_size, change:

    - ``unchanged``: the two groups have exactly the same members;
    - ``newly_grouped`` / ``ungrouped``: listings grouped only after / before;
    - ``split``: the before group's listings went to several places (groups,
      or no group) while the after group drew only from it;
    - ``merged``: the after group drew from several places while the before
      group went only to it;
    - ``regrouped``: both.

    Everything is a join on listing id and grouped counts; no group is
    gathered.
    """
    moves = _memberships(before, "before").join(_memberships(after, "after"), "listing_id", "full")
    cells = moves.groupBy("before_id", "after_id").agg(
        F.count(F.lit(1)).alias("listings"),
        *[F.max(c).alias(c) for c in ("before_key", "after_key", "before_size", "after_size")],
    )
    fan_out = cells.groupBy("before_id").agg(F.count(F.lit(1)).alias("_destinations"))
    fan_in = cells.groupBy("after_id").agg(F.count(F.lit(1)).alias("_sources"))
    rated = cells.join(fan_out, "before_id", "left").join(fan_in, "after_id", "left")
    spreads = F.col("_destinations") > 1
    draws = F.col("_sources") > 1
    change = (
        F.when(F.col("before_id").isNull(), "newly_grouped")
        .when(F.col("after_id").isNull(), "ungrouped")
        .when(~spreads & ~draws, "unchanged")
        .when(spreads & ~draws, "split")
        .when(~spreads & draws, "merged")
        .otherwise("regrouped")
    )
    return rated.select("before_key", "after_key", "listings", "before_size", "after_size", change.alias("change"))
