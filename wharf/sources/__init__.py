"""Table sources and sinks."""

from wharf.sources.tables import SCHEMAS, read_table, table_path
from wharf.sources.release import read_release, write_release

__all__ = ["SCHEMAS", "read_table", "table_path", "read_release", "write_release"]
