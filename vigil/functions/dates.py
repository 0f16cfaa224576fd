"""Time-zone-explicit date expressions, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def local_date(ts: Column, zone: str = "UTC") -> Column:
    """The calendar date of a timestamp on the wall clock of ``zone``."""
    if zone == "UTC":
        return utc_date(ts)
    return utc_date(F.from_utc_timestamp(ts, zone))
