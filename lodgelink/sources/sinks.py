"""Writers for side tables, URL lists, result tables and the console preview."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgelink.sources.tables import CSV_FORMAT


def write_csv_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write text columns as CSV with a header line, to be read back unchanged by ``read_csv_text``."""
    df.write.mode(mode).options(**CSV_FORMAT).csv(path, header=True)


def write_side_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write a scrape side table as CSV with a header line.

    Appending adds new part files, each starting with its own header, so no
    header line ever lands inside a file and a header-aware reader sees only
    data rows. The texts ``null`` and the empty string stay apart from missing values.
    """
    write_csv_text(df, path, mode)


def write_url_lists(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One folder per platform (``platform=<name>``) of headerless ``listing_id,url`` lines.

    Values are written as stored. Every task writes its own part of each list, so
    a platform with most of the URLs is written by all of them.
    """
    lists = df.select("platform", "listing_id", "url").write.mode(mode).partitionBy("platform")
    lists.options(**CSV_FORMAT).csv(path, header=False)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a result table as parquet."""
    df.write.mode(mode).parquet(path)


def show_groups(groups: DataFrame, n: int = 1000) -> None:
    """Print up to ``n`` groups to the console, member lists untruncated."""
    groups.show(n, truncate=False)
