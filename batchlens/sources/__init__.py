"""Reading and writing text files and catalog tables."""
from batchlens.sources.tables import (
    create_table,
    drop_table,
    insert_select,
    insert_values,
    overwrite_table,
    scan_table,
    table_files,
)

__all__ = [
    "create_table",
    "drop_table",
    "insert_select",
    "insert_values",
    "scan_table",
    "table_files",
]
