"""Columns computed from a text column in Python, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Rows go through Python in slices of about this many bytes of text; a longer text is a slice of its own.
SLICE_BYTES = 4_000_000


def row_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have about ``SLICE_BYTES`` bytes."""
    text = batch.column(column)
    sizes = np.zeros(len(text) + 1, np.int64)
    np.cumsum(pa.compute.fill_null(pa.compute.binary_length(text), 0), out=sizes[1:])
    row = 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(sizes, sizes[row] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def with_text_columns(
    rows: DataFrame,
    fields: list[tuple[str, T.DataType]],
    make: Callable[[], Callable[[pa.Array], list]],
    column: str = "text",
    keep_column: bool = True,
) -> DataFrame:
    """``rows`` with new columns computed from ``column``.

    ``make`` runs once in each task and returns the function that maps a slice
    of the column to one array per field. Columns of ``rows`` named like a
    field are replaced; ``keep_column=False`` leaves out the text itself.
    """
    new = {name.lower() for name, _ in fields}
    rows = rows.select(*(rows[f"`{c}`"] for c in rows.columns if c.lower() not in new or c == column))
    kept = [c for c in rows.columns if c.lower() not in new and (keep_column or c != column)]
    schema = T.StructType([rows.schema[c] for c in kept] + [T.StructField(name, kind) for name, kind in fields])
    arrow_types = [to_arrow_type(kind) for _, kind in fields]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for part in row_slices(batch, column):
                made = [
                    a if isinstance(a, pa.Array) and a.type == t else pa.array(a, t)
                    for a, t in zip(function(part.column(column)), arrow_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, names=schema.names)

    return rows.mapInArrow(compute, schema)


def other_columns_aside(*needed: str) -> Callable:
    """Decorates an operator on a table so that its own column names can't clash with the caller's.

    All columns but ``needed`` go through the operator under names of their own and
    get theirs back afterwards. One that is named like a column that the operator adds is replaced.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
            aside = {f"_aside_{i}": c for i, c in enumerate(rows.columns) if c.lower() not in needed}
            short = {c: name for name, c in aside.items()}
            found = operator(rows.toDF(*(short.get(c, c) for c in rows.columns)), *args, **kwargs)
            added = {c.lower() for c in found.columns if c not in aside}
            kept = [c for c in found.columns if c not in aside or aside[c].lower() not in added]
            return found.select(*kept).toDF(*(aside.get(c, c) for c in kept))

        return run

    return decorate
