"""Raw schemas, raw readers and Parquet sinks."""

from paddock.sources.catalog import register_views, stored_table
from paddock.sources.raw import ARCHIVE_LAYOUT, PARQUET_LAYOUT, RawArchive, RawSource, read_raw
from paddock.sources.schemas import DATASETS, RAW_SCHEMAS
from paddock.sources.sinks import new_run_folder, replace_partitions, shared_root, write_table

__all__ = [
    "ARCHIVE_LAYOUT",
    "DATASETS",
    "PARQUET_LAYOUT",
    "RAW_SCHEMAS",
    "RawArchive",
    "RawSource",
    "new_run_folder",
    "read_raw",
    "register_views",
    "stored_table",
    "replace_partitions",
    "shared_root",
    "write_table",
]
