"""Telling the rows of a stored table apart when no column does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_place() -> Column:
    """A row's file and its number in it: distinct within a table of Parquet files, and the same at every reading."""
    return F.struct("_metadata.file_path", "_metadata.row_index")
