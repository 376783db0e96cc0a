"""Calendar helpers that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def month_start(date_col: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month``."""
    return F.trunc(date_col, "month").alias("month")


def month_number(date_col: Column | str = "month") -> Column:
    """Return a month ordinal that increases by one per calendar month, across years."""
    return F.year(date_col) * 12 + F.month(date_col)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
