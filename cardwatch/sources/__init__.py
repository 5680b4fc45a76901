"""Readers and writers: landing tables, extracts, transaction files, workbooks, JDBC, listings."""

from cardwatch.sources.tables import Inputs, read_table, table_path

__all__ = ["Inputs", "read_table", "table_path"]
