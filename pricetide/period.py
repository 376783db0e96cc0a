"""Inclusive date ranges."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """A date range from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"reversed range: {self.start} is after {self.end}")

    def including(self, day: date) -> Period:
        """Return the shortest period that contains both this period and ``day``."""
        return Period(min(self.start, day), max(self.end, day))

    def days(self) -> list[date]:
        return [
            self.start + timedelta(n) for n in range((self.end - self.start).days + 1)
        ]

    def month_count(self) -> int:
        """Return the number of calendar months that overlap the period."""
        return (
            12 * (self.end.year - self.start.year)
            + self.end.month
            - self.start.month
            + 1
        )

    def whole_months(self) -> Period:
        """Return the period expanded to calendar month boundaries."""
        _, last_day = monthrange(self.end.year, self.end.month)
        return Period(self.start.replace(day=1), self.end.replace(day=last_day))

    def contains(self, column: str = "date") -> Column:
        return F.expr(
            f"{column} >= DATE'{self.start}' AND {column} <= DATE'{self.end}'"
        )

    def each_day(self) -> Column:
        """Return a ``date`` generator column that explodes each row into one row per day."""
        return F.expr(
            f"explode(sequence(DATE'{self.start}', DATE'{self.end}')) AS date"
        )

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one row per day in the period."""
        return spark.range(0, 1, 1, 1).select(self.each_day())


# Default date range for jobs. Its start date is the index base date.
INDEX_PERIOD = Period(date(2025, 5, 17), date(2028, 5, 15))
