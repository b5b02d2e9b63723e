"""Parsing of the annotation time and file-date formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def ingest_ts(text: Column) -> Column:
    """The ingest time, written ``yyyy/MM/dd HH:mm:ss.SSS+00`` (always UTC), as ``timestamp_ntz``; NULL when it does not parse."""
    body = F.regexp_extract(text, r"^(\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}\.\d{3})\+00\z", 1)
    # cast without a time zone, so the session's own zone never shifts the time
    return F.when(body != "", F.replace(body, F.lit("/"), F.lit("-"))).try_cast("timestamp_ntz")


def ingest_day(text: Column) -> Column:
    return F.to_date(ingest_ts(text))


def file_date(source_file: Column) -> Column:
    """The date of the delivery folder in ``incoming/YYYY-MM-DD/...``."""
    d = F.regexp_extract(source_file, r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1)
    return F.try_to_date(F.when(d != "", d), "yyyy-MM-dd")
