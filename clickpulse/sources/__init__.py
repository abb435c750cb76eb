"""Readers for the raw tables and writers for results."""

from clickpulse.sources.tables import (
    RAW_SCHEMAS,
    catalog_scan,
    jdbc_source,
    json_source,
    read_raw,
    sql_over_views,
)
from clickpulse.sources.sinks import jdbc_sink, read_result, result_sink, shared_dir, write_partitioned

__all__ = [
    "RAW_SCHEMAS",
    "catalog_scan",
    "jdbc_source",
    "json_source",
    "read_raw",
    "sql_over_views",
    "jdbc_sink",
    "read_result",
    "result_sink",
    "shared_dir",
    "write_partitioned",
]
