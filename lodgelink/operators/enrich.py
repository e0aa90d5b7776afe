"""Filling missing listing attributes from side tables, in priority order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_PREFIX = "_source_"
_SIDE_PREFIX = "_side_"


def _salted_key(df: DataFrame, key: str) -> DataFrame:
    """Join columns that spread null keys over all partitions.

    A null key never matches, but a plain hash shuffle would send every such
    row to one task; a random spreading value sends them to all tasks, and the
    ``null`` flag (always false on the side table) keeps them from matching
    anything, so the spreading never changes the result. It also works on
    streaming inputs, where row-numbering functions are not available.
    """
    is_null = F.col(key).isNull()
    spread = F.rand().cast("string")
    return df.withColumns({"_join_key": F.when(is_null, spread).otherwise(F.col(key)), "_join_null": is_null})


def _fill_keyed(
    keyed: DataFrame,
    side: DataFrame,
    key: str,
    columns: Iterable[str] | None,
    source_name: str | None,
) -> DataFrame:
    """One fill step on a table that already carries the salted join columns."""
    shared = [c for c in (columns if columns is not None else side.columns) if c != key and c in keyed.columns]
    side_cols = side.select(
        F.col(key).alias("_join_key"),
        F.lit(False).alias("_join_null"),
        *[F.col(c).alias(_SIDE_PREFIX + c) for c in shared],
    )
    joined = keyed.join(side_cols, ["_join_key", "_join_null"], "left")
    out = {c: F.coalesce(F.col(c), F.col(_SIDE_PREFIX + c)) for c in shared}
    if source_name is not None:
        for c in shared:
            tag = SOURCE_PREFIX + c
            if tag in keyed.columns:
                out[tag] = F.when(
                    F.col(tag).isNull() & F.col(_SIDE_PREFIX + c).isNotNull(), F.lit(source_name)
                ).otherwise(F.col(tag))
    return joined.withColumns(out).select(*keyed.columns)


def fill_from(
    main: DataFrame,
    side: DataFrame,
    key: str = "listing_id",
    columns: Iterable[str] | None = None,
    source_name: str | None = None,
) -> DataFrame:
    """Left-join ``side`` on ``key`` and fill null values of the shared columns.

    The main value wins whenever it is non-null (an empty string counts as a
    value); each column fills on its own. A main row with k side rows of its
    key gives k rows; with none, or with a null key, it stays once and
    unfilled. Side-only columns are dropped and the main schema is kept.

    With ``source_name``, columns ``_source_<column>`` (started by
    ``track_sources``) record which source supplied each filled value.
    """
    filled = _fill_keyed(_salted_key(main, key), side, key, columns, source_name)
    return filled.select(*main.columns)


def track_sources(df: DataFrame, columns: Iterable[str], own_name: str = "listing") -> DataFrame:
    """Start provenance columns: ``own_name`` where the row already has the value."""
    return df.withColumns(
        {SOURCE_PREFIX + c: F.when(F.col(c).isNotNull(), F.lit(own_name)) for c in columns}
    )


def fill_by_priority(
    main: DataFrame,
    sources: Sequence[tuple[str, DataFrame]] | Sequence[DataFrame],
    key: str = "listing_id",
) -> DataFrame:
    """Fill from each source in turn, so earlier sources win over later ones.

    ``sources`` holds side tables, or ``(name, side table)`` pairs when the
    main table carries provenance columns from ``track_sources``. Each join
    is on the same key, so the main side keeps its shuffle partitioning from
    one join to the next.
    """
    out = _salted_key(main, key)
    for source in sources:
        name, side = source if isinstance(source, tuple) else (None, source)
        out = _fill_keyed(out, side, key, None, name)
    return out.select(*main.columns)
