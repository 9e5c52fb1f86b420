"""Reading the raw extracts and writing the tables built from them."""

from stockroom.sources.extracts import RAW_COLUMNS, read_raw, read_raw_stream, raw_schema
from stockroom.sources.tables import (
    export_by_store,
    overwrite_partitions,
    read_table,
    write_clustered,
    write_table,
)

__all__ = [
    "RAW_COLUMNS",
    "export_by_store",
    "overwrite_partitions",
    "raw_schema",
    "read_raw",
    "read_raw_stream",
    "read_table",
    "write_clustered",
    "write_table",
]
