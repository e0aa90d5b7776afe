"""Streaming preparation and incremental resolution of arriving listings.

``stream_prepare`` cleans, fills and geohashes each arriving listings row with
the scrape tables held as static lookups (a stream-static left join), and
appends to the prepared table through the exactly-once file sink.

``IncrementalResolution`` keeps the groups current as listings arrive. Each
micro-batch is prepared and numbered, only the pairs that involve a new row
are scored, and the new links merge existing components: the components are
a labels table (row id, listing id, component), and the new links, mapped to
the labels of their end points, form a small graph whose connected components
say which labels merge. Groups only ever merge, since rows are only added.
Every batch writes one version of the labels and of the listing-to-group map,
so replaying a batch after a failure rewrites the same versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelink.operators.components import component_labels
from lodgelink.operators.groups import collect_groups, drop_singletons
from lodgelink.operators.pairs import link_edges, unordered_pairs
from lodgelink.operators.rules import DEFAULT_RULES, MatchRules
from lodgelink.plans.resolve import prepare
from lodgelink.sources.tables import LISTINGS_NULL_TOKEN, apply_null_token
from lodgelink.streaming.pages import VersionedTable, read_parquet_stream

# monotonically_increasing_id holds the partition above this many bits and the
# row's position in the partition below.
POSITION_BITS = 33


def read_listing_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The listings export as a stream of new files, all text, with ``NA`` as null."""
    raw = read_parquet_stream(spark, path, max_files_per_trigger)
    return apply_null_token(raw, LISTINGS_NULL_TOKEN)


def stream_prepare(listings: DataFrame, homeaway: DataFrame, booking: DataFrame, precision: int = 9) -> DataFrame:
    """Prepared rows for a stream of raw listings; the scrape tables are static lookups."""
    return prepare(listings, homeaway, booking, precision=precision)


class IncrementalResolution:
    """``foreachBatch`` handler that merges each batch of listings into the groups.

    ``folder`` holds four tables: ``rows`` (prepared rows, one partition per
    batch), ``starts`` (the first row id of every partition that a batch was
    written in), ``labels`` (versioned: id, listing_id, component) and
    ``group_map`` (versioned: listing_id, group_id).
    """

    def __init__(
        self, folder: str, homeaway: DataFrame, booking: DataFrame, rules: MatchRules = DEFAULT_RULES
    ):
        self.folder = folder.rstrip("/")
        self.homeaway = homeaway
        self.booking = booking
        self.rules = rules
        self.labels = VersionedTable(f"{self.folder}/labels")
        self.group_map = VersionedTable(f"{self.folder}/group_map")

    def rows_path(self) -> str:
        return f"{self.folder}/rows"

    def starts_path(self) -> str:
        return f"{self.folder}/starts"

    def _store(self, prepared: DataFrame, batch_id: int) -> None:
        """Write a batch's rows and give each partition they were written in a range of row ids."""
        spark = prepared.sparkSession
        batch = f"batch={batch_id:012d}"
        numbered = prepared.withColumn("_position", F.monotonically_increasing_id())
        numbered.write.mode("overwrite").parquet(f"{self.rows_path()}/{batch}")
        first = 0
        if batch_id > 0:
            earlier = spark.read.parquet(self.starts_path()).where(F.col("batch") < batch_id)
            first = earlier.agg(F.max(F.col("start") + F.col("rows"))).first()[0] or 0
        sizes = (
            spark.read.parquet(f"{self.rows_path()}/{batch}")
            .groupBy(F.shiftright("_position", POSITION_BITS).alias("partition"))
            .agg(F.count(F.lit(1)).alias("rows"))
        )
        # One row per written partition.
        before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
        start = F.lit(first) + F.coalesce(F.sum("rows").over(before), F.lit(0))
        sizes.withColumn("start", start).write.mode("overwrite").parquet(f"{self.starts_path()}/{batch}")

    def _rows(self, spark: SparkSession, batches: Column) -> DataFrame:
        """Stored rows of the batches that meet a condition, with their ids."""
        partition = F.shiftright("_position", POSITION_BITS)
        rows = spark.read.parquet(self.rows_path()).where(batches).withColumn("partition", partition)
        starts = spark.read.parquet(self.starts_path()).where(batches).select("batch", "partition", "start")
        position = F.col("_position").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
        numbered = rows.join(starts, ["batch", "partition"]).withColumn("id", F.col("start") + position)
        return numbered.drop("batch", "partition", "start", "_position")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prepared = prepare(batch, self.homeaway, self.booking, precision=self.rules.geohash_precision)
        self._store(prepared, batch_id)
        new_rows = self._rows(spark, F.col("batch") == batch_id)

        previous = self.labels.previous(spark, batch_id)
        if previous is None:
            all_rows = new_rows.withColumn("new", F.lit(True))
        else:
            old_rows = self._rows(spark, F.col("batch") < batch_id)
            all_rows = old_rows.withColumn("new", F.lit(False)).unionByName(new_rows.withColumn("new", F.lit(True)))
        links = link_edges(
            unordered_pairs(all_rows, self.rules, new_col="new", min_score=self.rules.threshold),
            self.rules.threshold,
        )

        arrivals = new_rows.select("id", "listing_id", F.col("id").alias("component"))
        labels = arrivals if previous is None else previous.unionByName(arrivals)
        merged = self._merge(labels, links)
        self.labels.commit(merged, batch_id)
        group_map = (
            spark.read.parquet(self.labels.version_path(batch_id))
            .where(F.col("listing_id").isNotNull())
            .select("listing_id", F.col("component").alias("group_id"))
            .distinct()
        )
        self.group_map.commit(group_map, batch_id)

    @staticmethod
    def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
        """Relabel components joined by new links; the smallest label wins."""
        ends = labels.select(F.col("id").alias("_end"), F.col("component").alias("_label"))
        label_links = (
            links.join(ends.withColumnRenamed("_end", "src"), "src")
            .select(F.col("_label").alias("src"), "dst")
            .join(ends.withColumnRenamed("_end", "dst"), "dst")
            .select("src", F.col("_label").alias("dst"))
        )
        merges = component_labels(label_links).select(
            F.col("vertex").alias("component"), F.col("component").alias("_merged")
        )
        return labels.join(merges, "component", "left").select(
            "id", "listing_id", F.coalesce("_merged", "component").alias("component")
        )

    def groups(self, spark: SparkSession) -> DataFrame:
        """Current groups of two or more distinct listing ids: group_id, members."""
        labels = self.labels.current(spark)
        if labels is None:
            return spark.createDataFrame([], "group_id bigint, members array<string>")
        return drop_singletons(collect_groups(labels)).select("group_id", "members")
