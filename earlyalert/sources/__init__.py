"""Typed sources and sinks for the course extracts."""

from earlyalert.sources.tables import (
    KEY_COLUMNS,
    SCHEMAS,
    CourseTables,
    MissingColumnError,
    bind_by_name,
    read_table,
)

__all__ = [
    "KEY_COLUMNS",
    "SCHEMAS",
    "CourseTables",
    "MissingColumnError",
    "bind_by_name",
    "read_table",
]
