"""Resolution that also compares listings standing close together on the map.

A missing, mistyped or differing zipcode keeps two listings of one property in
different blocks. Here the map is a second kind of block: rows meet in map tiles, and a
row close to the border of its tile also goes to the tile behind it. So two close rows
always share a tile, and the keyed search of the zipcode blocks finds all close pairs
too, without comparing every pair of a crowded tile.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelink.operators.clean import calendar_columns
from lodgelink.operators.ids import add_row_id
from lodgelink.operators.pair_tiles import Rows, pairs_reaching
from lodgelink.operators.pairs import link_edges, pair_inputs
from lodgelink.operators.rules import DEFAULT_RULES, MatchRules
from lodgelink.plans.resolve import Resolution, prepare_folder
from lodgelink.session import materialize

POINT = ("lat", "lng")
#: Width of a map tile, in greatest distances. In wider tiles fewer rows are near a border.
TILE_WIDTH = 8


def map_tiles(degrees: float) -> Column:
    """The names of the tiles that hold a row's point or lie within ``degrees`` of it: one, two or four."""
    reach = degrees * (1 + 1e-6)  # so that rounding can't hide a close pair
    places = []
    for c in POINT:
        ends = [F.floor((F.col(c) + way * reach) / (TILE_WIDTH * degrees)).cast("string") for way in (-1, 1)]
        places.append(F.array_distinct(F.array(*ends)))
    return F.flatten(F.transform(places[0], lambda lat: F.transform(places[1], lambda lng: F.concat_ws(":", lat, lng))))


class NearbyResolution(Resolution):
    """A resolution whose candidates share a zipcode or differ by less than ``degrees`` in latitude and in longitude."""

    def __init__(self, prepared: DataFrame, rules: MatchRules = DEFAULT_RULES, degrees: float = 0.01):
        read = [r.column for r in rules.attributes] + calendar_columns(prepared.columns)
        needed = dict.fromkeys(["listing_id", rules.block_on, rules.differ_on, *read, *POINT])
        super().__init__(add_row_id(prepared.select(*needed)), rules, id_col="id")
        self.degrees = degrees

    @cached_property
    def edges(self) -> DataFrame:
        return super().edges.union(self.close_edges)

    @cached_property
    def joining_edges(self) -> DataFrame:
        return super().joining_edges.union(self.close_edges)

    @cached_property
    def close_edges(self) -> DataFrame:
        """Links between rows that are close on the map."""
        placed = self.rows.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        inputs = pair_inputs(placed.withColumn(self.rules.block_on, F.lit("")), self.rules, extra=POINT)
        tiled = materialize(inputs, "placed-inputs").withColumn("block", F.explode(map_tiles(self.degrees)))
        degrees = self.degrees

        def close(rows: Rows, i: np.ndarray, j: np.ndarray) -> np.ndarray:
            points = [rows.table.column(c).to_numpy() for c in POINT]
            return np.logical_and(*(np.abs(p[i] - p[j]) < degrees for p in points))

        found = pairs_reaching(tiled, self.rules, self.rules.threshold, keep=close)
        return link_edges(found, self.rules.threshold)


def resolve_nearby(spark: SparkSession, folder: str, degrees: float = 0.01) -> DataFrame:
    """Groups over links within a zipcode or within ``degrees`` on the map, written as a table.

    Every group of the plain resolution lies within one group of this one.
    """
    return materialize(NearbyResolution(prepare_folder(spark, folder), degrees=degrees).groups, "nearby-groups")
