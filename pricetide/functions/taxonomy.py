"""Parsers for classification lines, usually formatted as ``name(required)  unit  code``.

``(?U)`` enables Unicode matching for digits and whitespace, since documents mix full-width and
ASCII characters.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_LENGTH = 10
MAX_LEVEL = 5
# "Table continued": marks the heading that is repeated after a page break.
CONTINUATION_MARKER = "续表"

_CODE_PATTERN = r"(?U)\d{8,10}"
_FIELD_PATTERN = r"(?U)\S++(?:\s\S++)*+"
_REQUIRED_COUNT_PATTERN = r"(?U)\((\d+)\)"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_IDEOGRAPHIC_SPACE = "\u3000"


@cache
def _build_digit_translation() -> tuple[str, str]:
    """Return all Unicode decimal digits and their ASCII equivalents, for ``F.translate``."""
    digits = "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def is_entry(line: Column) -> Column:
    """Check whether a line contains a code and is not a repeated heading."""
    return line.rlike(_CODE_PATTERN) & ~line.contains(CONTINUATION_MARKER)


def extract_code(line: Column) -> Column:
    """Extract the first run of eight or more digits, truncated or right-padded with 0 to ten."""
    return F.rpad(F.regexp_extract(line, _CODE_PATTERN, 0), CODE_LENGTH, "0")


def code_level(code: Column) -> Column:
    """Return the hierarchy level (1 to 5). Each level has two digits; unused levels are ``00``."""
    levels = [
        F.when(code.endswith("00" * (MAX_LEVEL - level)), level)
        for level in range(1, MAX_LEVEL)
    ]
    return F.coalesce(*levels, F.lit(MAX_LEVEL))


def split_fields(line: Column) -> Column:
    """Split a line into fields separated by two or more whitespace characters."""
    return F.regexp_extract_all(line, F.lit(_FIELD_PATTERN), 0)


def extract_name_and_required_count(fields: Column) -> tuple[Column, Column]:
    """Return the first field without parenthesised numbers, and the first such number or 0."""
    raw_name = F.get(fields, 0)
    name = F.regexp_replace(
        F.regexp_replace(raw_name, _REQUIRED_COUNT_PATTERN, ""),
        _OUTER_WHITESPACE_PATTERN,
        "",
    )
    digits = F.concat(
        F.lit("0"), F.regexp_extract(raw_name, _REQUIRED_COUNT_PATTERN, 1)
    )
    # F.translate is slow, so it is only a fallback for the few numbers with non-ASCII digits.
    ascii_digits = F.translate(digits, *_build_digit_translation())
    return name, F.coalesce(digits.try_cast("bigint"), ascii_digits.try_cast("bigint"))


def extract_unit(fields: Column) -> Column:
    """Return the second field without ideographic spaces, or an empty string if it is missing."""
    return F.replace(F.coalesce(F.get(fields, 1), F.lit("")), F.lit(_IDEOGRAPHIC_SPACE))
