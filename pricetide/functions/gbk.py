"""Strict GBK encoding and decoding, evaluated in the JVM.

Java's GBK charset also maps the euro sign and the user-defined areas, and decodes one byte sequence
differently. The constants below undo those extensions, so that validation and decoded text match
Python's ``gbk`` codec exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ENCODING = "GBK"
BYTE_ORDER_MARK = "\ufeff"

# Decode malformed bytes to U+FFFD instead of failing the job.
REPLACE_MALFORMED_BYTES_CONF = {"spark.sql.legacy.codingErrorAction": "true"}

_NON_GBK_CHARS = r"\u20AC\uE000-\uF8FF\uFFFD"
_JAVA_A892, _STANDARD_A892 = "\u2641", "\u2295"


def enable_charset(spark: SparkSession) -> None:
    """Enable GBK support for the session. The setting stays on because tables are read lazily."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def normalize_decoded(text: Column) -> Column:
    """Convert JVM-decoded GBK text to the standard GBK mapping."""
    return F.replace(text, F.lit(_JAVA_A892), F.lit(_STANDARD_A892))


def decode(content: Column) -> Column:
    """Decode GBK bytes. Select the result while :data:`REPLACE_MALFORMED_BYTES_CONF` is set."""
    return normalize_decoded(F.decode(content, ENCODING))


def is_valid_decoding(text: Column) -> Column:
    """Check whether text returned by :func:`decode` came from valid GBK bytes."""
    return ~text.rlike(f"[{_NON_GBK_CHARS}]")


def replace_unencodable(text: Column) -> Column:
    """Prepare text for a GBK writer so that unencodable characters are written as ``?``."""
    sanitized = F.regexp_replace(text, f"[{_NON_GBK_CHARS}{_JAVA_A892}]", "?")
    return F.replace(sanitized, F.lit(_STANDARD_A892), F.lit(_JAVA_A892))
