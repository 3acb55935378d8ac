"""Table sources, schema binding and text sinks."""

from marquee.sources.binding import (
    SchemaBindingError,
    bind_columns,
    bind_schema,
    can_up_cast,
    check_required,
    null_counts,
)
from marquee.sources.jdbc import JdbcConnection, JdbcSource, read_table
from marquee.sources.layout import BUCKET_KEYS, store_bucketed
from marquee.sources.named import (
    CatalogSource,
    ParquetFolderSource,
    TableNotFoundError,
    TableSource,
    load_table,
    load_tables,
)
from marquee.sources.text_sink import read_lines, write_lines

__all__ = [
    "BUCKET_KEYS",
    "CatalogSource",
    "JdbcConnection",
    "JdbcSource",
    "ParquetFolderSource",
    "SchemaBindingError",
    "TableNotFoundError",
    "TableSource",
    "bind_columns",
    "bind_schema",
    "can_up_cast",
    "check_required",
    "load_table",
    "load_tables",
    "null_counts",
    "read_lines",
    "read_table",
    "store_bucketed",
    "write_lines",
]
