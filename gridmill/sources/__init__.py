"""Readers for the study tables and writers for the study reports."""

from gridmill.sources.tables import read_table, read_tables, with_row_ordinal

__all__ = ["read_table", "read_tables", "with_row_ordinal"]
