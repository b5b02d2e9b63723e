"""Array expressions with the catalog's conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_arrays(a: Column, b: Column) -> Column:
    """Sorted, de-duplicated union of two arrays, NULL elements last.

    NULL when either input is NULL or when the union is empty.
    """
    union = F.array_union(a, b)
    return F.when(a.isNotNull() & b.isNotNull() & (F.size(union) > 0), F.array_sort(union))


def element(arr: Column, i: int) -> Column:
    """1-based subscript; NULL when out of range."""
    return F.try_element_at(arr, F.lit(i))


def split_text(text: Column, sep: str) -> Column:
    """Split on a literal separator; empty text gives an empty array and NULL stays NULL."""
    import re

    parts = F.split(text, re.escape(sep), -1)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(parts)
