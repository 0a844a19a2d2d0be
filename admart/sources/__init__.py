"""Reading the raw layer with declared schemas, and writing warehouse tables."""

from admart.sources.sinks import (
    append_table,
    overwrite_days,
    overwrite_table,
    read_table,
)
from admart.sources.tables import (
    read_declared,
    table_path,
    warehouse_dir,
)

__all__ = [
    "append_table",
    "overwrite_days",
    "overwrite_table",
    "read_declared",
    "read_table",
    "table_path",
    "warehouse_dir",
]
