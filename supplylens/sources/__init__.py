"""Raw feed sources and table sinks."""

from supplylens.sources.raw import (
    MissingColumnsError,
    declared_columns,
    feed_files,
    load_named_source,
    load_raw_tables,
    load_source,
    raw_path,
    raw_row_counts,
    register_feeds,
)
from supplylens.sources.schemas import PARTNER_TABLES, RAW_COLUMNS, RAW_TABLES, raw_schema
from supplylens.sources.sinks import (
    cut_lineage,
    fresh_if_changed,
    state_folder,
    storage_root,
    table_path,
    write_table,
)

__all__ = [
    "MissingColumnsError",
    "PARTNER_TABLES",
    "RAW_COLUMNS",
    "RAW_TABLES",
    "cut_lineage",
    "declared_columns",
    "feed_files",
    "fresh_if_changed",
    "load_named_source",
    "load_raw_tables",
    "load_source",
    "raw_path",
    "raw_row_counts",
    "raw_schema",
    "register_feeds",
    "state_folder",
    "storage_root",
    "table_path",
    "write_table",
]
