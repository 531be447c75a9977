"""Raw inputs: declared schemas, loading, ingest into managed tables and link checks."""

from terratitle.sources.catalog import LandTables, SchemaMismatch, check_schema, read_table, table_path
from terratitle.sources.schemas import LINK_COLUMNS, SCHEMAS, TABLE_NAMES

__all__ = [
    "LandTables",
    "SchemaMismatch",
    "check_schema",
    "read_table",
    "table_path",
    "SCHEMAS",
    "TABLE_NAMES",
    "LINK_COLUMNS",
]
