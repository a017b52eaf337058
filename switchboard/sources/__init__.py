"""Readers for the stored tables and for the message bus."""

from switchboard.sources.tables import read_table, table_glob

__all__ = ["read_table", "table_glob"]
