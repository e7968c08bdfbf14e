"""Sinks: Parquet result tables, per-group CSV exports and append-only tables for merges."""

from ohmflow.sinks.files import RECT_CSV_HEADER, write_group_csv, write_result_table
from ohmflow.sinks.versioned import CommitLog, VersionedTable

__all__ = ["CommitLog", "VersionedTable", "RECT_CSV_HEADER", "write_group_csv", "write_result_table"]
