"""Readers for the raw sources: Parquet exports, document collections, the
paged sales REST endpoint, relational databases over JDBC and SQL text dumps."""

from stockroom.sources.tables import RawTables, read_table

__all__ = ["RawTables", "read_table"]
