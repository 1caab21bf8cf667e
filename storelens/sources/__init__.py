"""Readers and writers."""

from storelens.sources.files import (
    read_csv,
    read_csv_inferred,
    read_json_array,
    sql_over_views,
    write_csv,
    write_csv_headerless,
)
from storelens.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "read_table",
    "read_csv",
    "read_csv_inferred",
    "read_json_array",
    "sql_over_views",
    "write_csv",
    "write_csv_headerless",
]
