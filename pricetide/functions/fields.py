"""Parsers for manually entered text fields. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

DATE_FORMAT = "yyyy-MM-dd"

_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9](?::[0-5]?[0-9])?"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DELIMITED_DATE_PATTERN = (
    rf"{_YEAR_PATTERN}([-/])[0-9]{{1,2}}\1[0-9]{{1,2}}(?: {_TIME_PATTERN})?"
)
_COMPACT_DATE_PATTERN = rf"{_YEAR_PATTERN}[0-9]{{4}}"
_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_PRICE_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]++(?:\.0*+)?"


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``, ignoring surrounding spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_TOKENS), text)


def to_day(text: Column) -> Column:
    """Parse ``yyyyMMdd``, ``yyyy-M-d[ H:m[:s]]`` or ``yyyy/M/d[ H:m[:s]]`` as a date.

    There is no intermediate timestamp, so the result does not depend on the session's time zone.
    """
    trimmed = F.trim(text)
    normalized = F.when(
        _matches_pattern(text, _DELIMITED_DATE_PATTERN),
        F.replace(trimmed, F.lit("/"), F.lit("-")),
    ).when(
        _matches_pattern(text, _COMPACT_DATE_PATTERN),
        F.concat_ws(
            "-", trimmed.substr(1, 4), trimmed.substr(5, 2), trimmed.substr(7, 2)
        ),
    )
    return normalized.try_cast("date")


def to_iso_day(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` as a date."""
    return F.when(_matches_pattern(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def to_price(text: Column) -> Column:
    """Parse ``[+-]digits[.digits]`` as a double."""
    return F.when(_matches_pattern(text, _PRICE_PATTERN), text.try_cast("double"))


def to_comparable_price(text: Column) -> Column:
    """Parse a price as a decimal that compares exactly with numbers of up to 17 decimal places.

    Further digits can only break a tie, so they collapse to a 1 in the 18th place unless all are 0.
    Returns null for magnitudes of 10 ** 17 or more.
    """
    truncated = F.regexp_replace(text, r"(\.[0-9]{17})0*+[1-9][0-9]*+", r"$1\1")
    return truncated.try_cast("decimal(35,18)")


def format_plain_decimal(value: Column) -> Column:
    """Format a double as the shortest exponent-free text that round-trips via :func:`to_price`."""
    text = value.cast("string")
    sign, first_digit, fraction, exponent_text = (
        F.regexp_extract(text, r"(-?)(\d)\.(\d*?)0*E(-?\d+)", group)
        for group in (1, 2, 3, 4)
    )
    exponent = exponent_text.try_cast("int")
    small_text = F.concat(
        sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), first_digit, fraction
    )
    decimals = F.coalesce(
        F.nullif(F.substr(fraction, exponent + 1), F.lit("")), F.lit("0")
    )
    large_text = F.concat(
        sign, first_digit, F.rpad(fraction, exponent, "0"), F.lit("."), decimals
    )
    return (
        F.when(~text.contains("E"), text)
        .when(exponent < 0, small_text)
        .otherwise(large_text)
    )


def to_number(text: Column, data_type: str = "double") -> Column:
    """Parse a finite decimal number with an optional exponent."""
    value = text.try_cast(data_type)
    return F.when(
        _matches_pattern(text, _NUMBER_PATTERN) & (F.abs(value) < float("inf")), value
    )


def to_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, accepting spreadsheet-style values such as ``11.0``."""
    digits = F.substring_index(text, ".", 1)
    return F.when(_matches_pattern(text, _INTEGER_PATTERN), digits.try_cast(data_type))


def to_id(text: Column) -> Column:
    """Parse an id consisting solely of 1 to 18 ASCII digits as a bigint."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
