"""Sources and sinks: raw CSV drops, landed tables and raw source tables."""

from tidemark.sources.csv import (
    read_csv,
    read_csv_records,
    read_csv_typed,
    read_raw,
    write_csv,
)
from tidemark.sources.tables import (
    read_source,
    read_table,
    replace_partitions,
    replace_table,
)

__all__ = [
    "read_csv",
    "read_csv_records",
    "read_csv_typed",
    "read_raw",
    "write_csv",
    "read_source",
    "read_table",
    "replace_partitions",
    "replace_table",
]
