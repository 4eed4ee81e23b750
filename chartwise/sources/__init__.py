"""Readers and writers at the edges of a job."""

from chartwise.sources.sinks import export_csv, replace_table, write_typed_table
from chartwise.sources.tables import SCHEMAS, read_csv, scan_table, validate_schema

__all__ = [
    "SCHEMAS", "scan_table", "read_csv", "validate_schema",
    "replace_table", "write_typed_table", "export_csv",
]
