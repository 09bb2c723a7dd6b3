"""Table sources (Parquet folders, JDBC, catalog) and schema checks."""

from starmart.sources.ranges import balanced_ranges, copy_in_ranges
from starmart.sources.tables import (
    CatalogSource,
    JdbcSource,
    ParquetFolderSource,
    SchemaError,
    TableSource,
    app_source,
    check_schema,
    scan_table,
    schema_report,
)

__all__ = [
    "CatalogSource",
    "JdbcSource",
    "ParquetFolderSource",
    "SchemaError",
    "TableSource",
    "app_source",
    "balanced_ranges",
    "check_schema",
    "copy_in_ranges",
    "scan_table",
    "schema_report",
]
