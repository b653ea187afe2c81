"""Table schemas, readers and writers: Parquet, CSV, JSON records and JDBC."""

from demand_analytics.sources.tables import (
    SCHEMAS,
    MissingColumnsError,
    conform,
    read_table,
    read_tables,
    require_columns,
    table_path,
)

__all__ = ["SCHEMAS", "MissingColumnsError", "conform", "read_table", "read_tables",
           "require_columns", "table_path"]
