"""Inputs and outputs: declared schemas, Parquet tables, CSV files, shared folders."""

from salesops.sources.csv import MISSING_TOKENS, read_csv_export, read_csv_table, write_csv_table
from salesops.sources.tables import read_table, table_path

__all__ = [
    "MISSING_TOKENS",
    "read_csv_export",
    "read_csv_table",
    "read_table",
    "table_path",
    "write_csv_table",
]
