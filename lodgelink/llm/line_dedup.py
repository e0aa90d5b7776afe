"""Removal of lines that other documents repeat, decided on line hashes alone.

Line hashes are range-partitioned with document and position as secondary sort
keys, so the occurrences of one line follow each other, first occurrence
first; a line that very many documents share spreads over several ranges. Each
range reduces a line to its first and last document before ranges are combined.
Documents get back the runs of lines to keep (a run-length compressed keep
bitmap), and only the final step reads the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelink.llm.text_columns import other_columns_aside
from lodgelink.session import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\f\r"
LINE = ["line_hash", "line_check"]
DOCUMENT = ["_doc_key", "_text_key"]


def text_lines(text: Column) -> Column:
    """The lines of a text, split at line feeds; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def document_keys() -> list[Column]:
    """What tells stored rows apart: the document id (null last) and the text."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("_doc_key"),
        F.xxhash64("text").alias("_text_key"),
    ]


def line_occurrences(documents: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key has at least ``min_chars`` characters: hash, document and position."""
    lines = documents.select(*document_keys(), F.posexplode(text_lines(F.col("text"))).alias("position", "line"))
    keyed = lines.withColumn("key", F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, UPPER.lower()))
    return keyed.where(F.length("key") >= min_chars).select(
        F.xxhash64("key").alias("line_hash"), F.xxhash64(F.lit(1), "key").alias("line_check"), *DOCUMENT, "position"
    )


def keep_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """For each document that loses lines, the positions it loses (``dropped``, ascending)."""
    order = [*LINE, "_doc_key", "position"]
    found = materialize(line_occurrences(documents, min_chars), "line-hashes")
    ordered = materialize(found.repartitionByRange(*order).sortWithinPartitions(*order), "sorted-line-hashes")
    # Written, so that Spark can split the join below where one line fills a partition.
    first = materialize(
        ordered.groupBy(*LINE)
        .agg(F.min("_doc_key").alias("first_doc"), F.max("_doc_key").alias("last_doc"))
        .where("first_doc < last_doc"),
        "repeated-lines",
    )
    repeated = ordered.join(first, LINE).where("_doc_key > first_doc")
    return repeated.groupBy(*DOCUMENT).agg(F.array_sort(F.collect_set("position")).alias("dropped"))


@other_columns_aside("doc_id", "text")
def drop_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """``documents`` with ``text`` rid of lines that an earlier document holds.

    A line's key is the line without surrounding ASCII white space and with A-Z
    in lower case. A key of at least ``min_chars`` characters found in two or
    more documents keeps its lines only in the document with the smallest
    ``doc_id``; rows with one id count as one document, and rows without an id
    as one that comes last. Shorter lines and all others stay, joined by line
    feeds. Every row is returned, a null text as the empty text, with

    - ``n_lines``: lines before dropping,
    - ``n_dropped``: lines dropped,
    - ``keep_runs``: runs of kept lines as (start, length), from line 0.

    Columns of these names in the input are replaced.
    """
    added = ["n_lines", "n_dropped", "keep_runs"]
    kept = [c for c in documents.columns if c.lower() not in added]
    joined = (
        documents.select(*(F.col(f"`{c}`") for c in kept), *document_keys())
        .join(keep_bitmaps(documents, min_chars), DOCUMENT, "left")
        .withColumn("_lines", text_lines(F.col("text")))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("dropped", F.coalesce("dropped", F.array().cast("array<int>")))
    )
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda p: p + 1))
    ends = F.concat(F.col("dropped"), F.array(F.col("n_lines").cast("int")))
    runs = F.filter(
        F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b - a).alias("length"))),
        lambda run: run["length"] > 0,
    )
    lines = F.flatten(F.transform("keep_runs", lambda run: F.slice("_lines", run["start"] + 1, run["length"])))
    text = F.when(F.size("dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(F.array_join(lines, "\n"))
    return joined.withColumn("keep_runs", runs).select(
        *((text.alias(c) if c.lower() == "text" else F.col(f"`{c}`")) for c in kept),
        "n_lines", F.size("dropped").cast("long").alias("n_dropped"), "keep_runs",
    )
