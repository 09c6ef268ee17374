"""Raw sources and the table warehouse."""

from tablewright.sources.schemas import RAW_TABLES, declared_schema
from tablewright.sources.raw import SchemaMismatch, read_source, read_sources, schema_differences, source_path
from tablewright.sources.warehouse import Warehouse, WarehouseError, checkpoint_root

__all__ = [
    "RAW_TABLES",
    "declared_schema",
    "SchemaMismatch",
    "read_source",
    "read_sources",
    "schema_differences",
    "source_path",
    "Warehouse",
    "WarehouseError",
    "checkpoint_root",
]
