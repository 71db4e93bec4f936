"""Typed sources and sinks for the ticketing tables."""

from marquee.sources.tables import SCHEMAS, TableSet, read_table

__all__ = ["SCHEMAS", "TableSet", "read_table"]
