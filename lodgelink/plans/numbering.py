"""Property numbers that last: a new resolution takes over the numbers of the one before.

Data stored under a property's number stays with the property as long as its listings
do. Where properties split or merge, a number goes where most of its listings went.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.operators.ids import add_row_id
from lodgelink.plans.catalog import property_of_listings
from lodgelink.plans.resolve import Resolution, prepare_folder
from lodgelink.plans.standard import prepare_from_pages
from lodgelink.session import materialize


def property_members(prepared: DataFrame) -> DataFrame:
    """``property_key, listing_id``: the properties that the resolution of ``prepared`` finds."""
    return materialize(property_of_listings(Resolution(prepared).labelled), "property-members")


def first_numbers(members: DataFrame) -> DataFrame:
    """``property_key, property_id`` with a number for every property of a first resolution, written as a table."""
    return add_row_id(members.select("property_key").distinct(), "property_id")


def kept_numbers(earlier: DataFrame, later: DataFrame, numbers: DataFrame) -> DataFrame:
    """``property_key, previous_key, property_id`` of the later properties that keep a number.

    An earlier property offers its number to the later one that shares most of its
    listings, and a later property takes the offer of the earlier one that shares most
    with it; ties go to the least key. So no number is given twice.
    """
    shared = earlier.withColumnRenamed("property_key", "previous_key").join(later, "listing_id")
    shared = shared.groupBy("previous_key", "property_key").agg(F.count(F.lit(1)).alias("n"))
    offers = shared.groupBy("previous_key").agg(F.min(F.struct((-F.col("n")).alias("rank"), "property_key")).alias("to"))
    taken = offers.groupBy("to.property_key").agg(F.min(F.struct("to.rank", "previous_key")).alias("best"))
    taken = taken.select("property_key", F.col("best.previous_key").alias("previous_key"))
    return taken.join(numbers.withColumnRenamed("property_key", "previous_key"), "previous_key")


def carry_numbers(earlier: DataFrame, later: DataFrame, numbers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The later properties with their numbers, and the earlier numbers that none of them keeps; both written as tables.

    ``earlier`` and ``later`` are ``property_key, listing_id``, each listing in one property;
    ``numbers`` are the earlier ``property_key, property_id``. Properties without a kept
    number get new ones above all earlier ones. Columns: property_key, listing_ids (sorted),
    previous_key (null for a new number), property_id.
    """
    kept = materialize(kept_numbers(earlier, later, numbers), "kept-numbers")
    highest = numbers.agg(F.coalesce(F.max("property_id"), F.lit(-1)).alias("highest"))
    properties = later.groupBy("property_key").agg(F.sort_array(F.collect_list("listing_id")).alias("listing_ids"))
    new = F.col("highest") + 1 + F.monotonically_increasing_id()
    numbered = properties.join(kept, "property_key", "left").join(F.broadcast(highest)).select(
        "property_key", "listing_ids", "previous_key", F.coalesce("property_id", new).alias("property_id")
    )
    retired = numbers.join(kept, "property_id", "left_anti").select("property_key", "property_id")
    return materialize(numbered, "property-numbers"), materialize(retired, "retired-numbers")


def carry_property_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of the properties found with the scrape tables, carried over to those found with stored pages."""
    earlier = property_members(prepare_folder(spark, folder))
    later = property_members(prepare_from_pages(spark, folder))
    numbered, _ = carry_numbers(earlier, later, first_numbers(earlier))
    return numbered
