"""Price index arithmetic that behaves the same with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBLISHED_DIGITS = 4
_NOISE_DIGITS = 12


def indicator(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null where the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def log_ratio(price: Column, base: Column) -> Column:
    """Return ``ln(price / base)`` if both are positive, otherwise null."""
    return F.when(base > 0, F.log(safe_divide(price, base)))


def round_index(value: Column, digits: int | None = PUBLISHED_DIGITS) -> Column:
    """Round half to even after scaling, as NumPy does. ``digits=None`` disables rounding.

    The low-order bits of a distributed sum depend on summation order, so this floating-point
    noise is removed first to keep it from affecting how ties are rounded.
    """
    if digits is None:
        return value
    scale = 10.0**digits
    return F.rint(F.round(value, _NOISE_DIGITS) * scale) / scale


def total_of(name: str) -> Column:
    """Sum a column, keeping its name. Returns 0 if it has no non-null values."""
    return F.expr(f"coalesce(sum({name}), 0) AS {name}")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate non-null values to their weighted mean, or null if their weights sum to 0."""
    return safe_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def geometric_mean(value: Column) -> Column:
    """Aggregate positive values to their geometric mean."""
    return F.exp(F.avg(F.log(value)))
