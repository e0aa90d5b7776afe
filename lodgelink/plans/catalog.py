"""The deduplicated inventory: one record per real property, and reports on properties.

Listings that share a group, directly or through a chain of groups, are one property;
any other listing is a property of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.functions.numbers import strict_double, strict_int
from lodgelink.operators.clean import calendar_columns, is_calendar_column
from lodgelink.operators.components import component_labels
from lodgelink.operators.ids import add_row_id
from lodgelink.plans.resolve import Resolution, prepare_folder
from lodgelink.session import materialize

VOTED = ("title", "zipcode", "bedrooms", "bathrooms", "beds", "capacity", "pm_domain_name")
LISTED = {"listing_ids": "listing_id", "platforms": "platform", "urls": "url"}


def property_of_listings(labelled: DataFrame) -> DataFrame:
    """``property_key, listing_id`` for every non-null listing id of labelled rows (``id, listing_id, component``).

    The key is the property's least listing id. Rows of one listing can lie in
    several components, which joins those components into one property.
    """
    rows = labelled.where("listing_id is not null").select("id", "listing_id", "component")
    # A component is named by its smallest row and a listing by its own smallest row, so both are vertices of one graph.
    listings = materialize(rows.groupBy("listing_id").agg(F.min("id").alias("vertex")), "listing-vertices")
    ties = rows.join(listings, "listing_id").select(F.col("component").alias("src"), F.col("vertex").alias("dst")).distinct()
    joined = component_labels(ties).withColumnRenamed("component", "property")
    named = listings.join(joined, "vertex", "left").select("listing_id", F.coalesce("property", "vertex").alias("property"))
    keys = named.groupBy("property").agg(F.min("listing_id").alias("property_key"))
    return named.join(keys, "property").select("property_key", "listing_id")


def vote(rows: DataFrame, columns: tuple[str, ...], place: bool = True) -> DataFrame:
    """Per ``property_key``, the value of each column that most of its listings hold; ties go to the least.

    Null and empty strings don't count. A listing whose rows differ counts once for
    each value, so repeated rows change nothing. With ``place``, ``lat`` and ``lng`` are voted on as one point.
    """
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("text"), *(F.lit(None).cast("double").alias(x) for x in ("lat", "lng"))) for c in columns]
    if place:
        known = F.col("lat").isNotNull() & F.col("lng").isNotNull()
        fields.append(F.struct(F.lit("point").alias("field"), F.when(known, "-").alias("text"), "lat", "lng"))
    values = rows.select("property_key", "listing_id", F.inline(F.array(*fields))).where("text is not null and text != ''")
    value = ["property_key", "field", "text", "lat", "lng"]
    counted = values.distinct().groupBy(*value).agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("property_key", "field").agg(F.min(F.struct((-F.col("n")).alias("rank"), "text", "lat", "lng")).alias("best"))
    chosen = [F.max(F.when(F.col("field") == c, F.col("best.text"))).alias(c) for c in columns]
    if place:
        chosen += [F.max(F.when(F.col("field") == "point", F.col(f"best.{c}"))).alias(c) for c in ("lat", "lng")]
    return best.groupBy("property_key").agg(*chosen)


def listed_values(rows: DataFrame, listed: dict[str, str]) -> DataFrame:
    """Per ``property_key``, the sorted distinct non-null values of some columns, by the names of the arrays."""
    values = rows.select(
        "property_key", F.inline(F.array(*(F.struct(F.lit(name).alias("name"), F.col(c).alias("value")) for name, c in listed.items())))
    ).where("value is not null").distinct()
    arrays = [F.sort_array(F.collect_list(F.when(F.col("name") == name, F.col("value")))).alias(name) for name in listed]
    return values.groupBy("property_key").agg(*arrays)


def property_rows(spark: SparkSession, folder: str, report: Callable[[str], bool] = lambda column: True) -> DataFrame:
    """All prepared rows with a listing id, with the ``property_key`` that the resolution gives them.

    Of the other columns only those that a ``report`` reads are kept, by default all.
    """
    rows = add_row_id(prepare_folder(spark, folder))
    keys = property_of_listings(Resolution(rows, id_col="id").labelled)
    kept = rows.select("listing_id", *(c for c in rows.columns if c != "listing_id" and report(c)))
    return materialize(kept.join(keys, "listing_id"), "property-rows")


def build_catalog(rows: DataFrame) -> DataFrame:
    """One record per property from rows that carry their ``property_key``."""
    return listed_values(rows, LISTED).join(vote(rows, VOTED), "property_key", "left").select(
        "property_key", *LISTED, "title", "zipcode", "lat", "lng", "bedrooms", "bathrooms", "beds", "capacity", "pm_domain_name"
    )


def property_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The inventory of properties, written as a table."""
    return materialize(build_catalog(property_rows(spark, folder, {*LISTED.values(), *VOTED, "lat", "lng"}.__contains__)), "property-catalog")


def compare_rates(rows: DataFrame) -> DataFrame:
    """Where each property is cheapest, over the least daily rate of every platform that lists it.

    Only properties with rates on two or more platforms are compared; ``saving`` is the
    share of the dearest rate that booking on the cheapest platform saves.
    """
    rates = rows.select("property_key", "platform", strict_double("adr").alias("rate")).where(
        "platform is not null and rate > 0 and rate < double('infinity')"
    )
    rates = rates.groupBy("property_key", "platform").agg(F.min("rate").alias("rate"))
    compared = rates.groupBy("property_key").agg(
        F.count(F.lit(1)).cast("int").alias("platforms"),
        F.min(F.struct("rate", "platform")).alias("cheapest"),
        F.min(F.struct((-F.col("rate")).alias("rate"), "platform")).alias("dearest"),
    ).where("platforms > 1")
    dearest = -F.col("dearest.rate")
    return compared.join(vote(rows, ("zipcode",), place=False), "property_key", "left").select(
        "property_key", "zipcode", "platforms",
        F.col("cheapest.platform").alias("cheapest_platform"), F.col("cheapest.rate").alias("cheapest_rate"),
        F.col("dearest.platform").alias("dearest_platform"), dearest.alias("dearest_rate"),
        ((dearest - F.col("cheapest.rate")) / dearest).alias("saving"),
    )


def rate_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The cheapest and the dearest platform of every property."""
    return compare_rates(property_rows(spark, folder, {"platform", "adr", "zipcode"}.__contains__))


def count_demand(rows: DataFrame) -> DataFrame:
    """Nights booked per zipcode and month, with every property counted once.

    Of the nights that a property's listings report for a month the greatest counts;
    ``listed_nights`` adds up all listings for comparison. Values outside 0 to 31 don't count.
    """
    # Months stay side by side until properties are counted, so that a listing is one row, not one a month.
    months = {f"m{i}": c for i, c in enumerate(calendar_columns(rows.columns))}
    nights = rows.select("property_key", "listing_id", *(strict_int(c).alias(m) for m, c in months.items()))
    per_listing = nights.groupBy("property_key", "listing_id").agg(
        *(F.max(F.when(F.col(m).between(0, 31), F.col(m))).alias(m) for m in months)
    )
    found = [
        F.struct(
            F.to_date(F.lit(c.removeprefix("nights_") + "_01"), "yyyy_MM_dd").alias("month"),
            F.max(m).alias("nights"), F.sum(m).alias("listed_nights"), F.count(m).alias("listings"),
        )
        for m, c in months.items()
    ]
    per_property = per_listing.groupBy("property_key").agg(F.array(*found).alias("months"))
    per_property = per_property.select("property_key", F.inline("months")).where("listings > 0")
    return per_property.join(vote(rows, ("zipcode",), place=False), "property_key", "left").groupBy("zipcode", "month").agg(
        F.count(F.lit(1)).alias("properties"), F.sum("listings").alias("listings"),
        F.sum("nights").cast("long").alias("nights"), F.sum("listed_nights").cast("long").alias("listed_nights"),
    )


def monthly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Nights booked per zipcode and month over all properties."""
    return count_demand(property_rows(spark, folder, lambda c: c == "zipcode" or is_calendar_column(c)))
