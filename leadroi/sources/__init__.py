"""Typed readers for the raw input tables."""

from leadroi.sources.schemas import SCHEMAS
from leadroi.sources.tables import Tables, read_tables, read_table, stream_table

__all__ = ["SCHEMAS", "Tables", "read_tables", "read_table", "stream_table"]
