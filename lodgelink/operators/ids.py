"""Stable row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelink.session import materialize


def add_row_id(df: DataFrame, name: str = "id", path: str | None = None) -> DataFrame:
    """Give every row a unique bigint id, fixed once by writing the table.

    ``monotonically_increasing_id`` depends on partitioning and on the order
    rows reach a task, so recomputing it (for example after a column-pruned
    read, or after a lost executor) could renumber rows. Writing the numbered
    table to the shared output folder and reading it back fixes the ids: every
    later use, with any subset of columns, sees the same row-to-id mapping.
    Repeated rows each get their own id.
    """
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "row-ids", path)
