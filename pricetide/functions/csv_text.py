"""Parse CSV with an unknown column count. Quoted fields may contain commas, quotes and newlines.

All quantifiers are possessive, so matching takes linear time and constant stack space for input
of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\r\n]*+'
_NON_BLANK_LINE_START_PATTERN = r"(?<![^\r\n])(?=[ \t]*+[^\r\n])"
_MAX_ARRAY_LENGTH = 2**31 - 16

RECORD_PATTERN = (
    rf"{_NON_BLANK_LINE_START_PATTERN}{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
# Matches text with no unterminated quoted field. Opening quotes only count at the start of a field.
BALANCED_QUOTES_PATTERN = rf'(?:[^"]++|(?<=[^,\r\n])"|"{_QUOTED_TEXT_PATTERN}")*+'


def extract_first_record(text: Column) -> Column:
    """Return the first non-blank record, or an empty string if there is none."""
    return F.regexp_extract(text, RECORD_PATTERN, 0)


def extract_remaining_records(text: Column) -> Column:
    """Return all non-blank records after the first."""
    return F.slice(
        F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0), 2, _MAX_ARRAY_LENGTH
    )


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def fields(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    raw = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_FIELD_PATTERN})")
    )
    return F.when(record.contains('"'), F.transform(raw, _unquote)).otherwise(
        F.split(record, ",")
    )
