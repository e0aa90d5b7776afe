"""Readers and writers for the job's tables."""

from lodgelink.sources.sinks import show_groups, write_csv_text, write_side_table, write_table, write_url_lists
from lodgelink.sources.tables import (
    RentalTables,
    apply_null_token,
    read_csv_text,
    read_listings,
    read_pages,
    read_scrape,
    read_url_list,
    table_path,
)

__all__ = [
    "RentalTables",
    "apply_null_token",
    "read_csv_text",
    "read_listings",
    "read_pages",
    "read_scrape",
    "read_url_list",
    "show_groups",
    "table_path",
    "write_csv_text",
    "write_side_table",
    "write_table",
    "write_url_lists",
]
