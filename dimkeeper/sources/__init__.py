"""Reading sources and dimensions with declared schemas, and writing states.

Parquet files are the storage here; every new state goes to a fresh location
so a job never overwrites a path it is reading.
"""

from dimkeeper.sources.io import (
    append_history,
    read_dimension,
    read_source,
    write_full,
)
from dimkeeper.sources.storage import new_location, workspace

__all__ = [
    "append_history",
    "read_dimension",
    "read_source",
    "write_full",
    "new_location",
    "workspace",
]
