"""Readers and writers: declared-schema tables, the positional sheet, CSV."""

from panelworks.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
