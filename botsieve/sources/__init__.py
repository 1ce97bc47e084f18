"""Readers for the request tables, as batch tables or as streams."""

from botsieve.sources.tables import read_table, table_path, read_stream

__all__ = ["read_table", "table_path", "read_stream"]
