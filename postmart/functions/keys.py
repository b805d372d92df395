"""Deterministic star schema keys, derived only from values so they are stable across rebuilds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the hyphen-joined column values, using a placeholder for nulls."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("_null_")) for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def date_key(day: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)
