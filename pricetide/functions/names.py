"""Normalise and tokenise product names, which are mostly Chinese and lack reliable word breaks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column) -> Column:
    """Apply NFKC normalisation and lower-casing to remove character width and case differences."""

    # Spark has no built-in Unicode normalisation.
    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFKC").str.lower()

    return normalize_names(name)


def remove_whitespace(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)\s+", "")


def words(text: Column) -> Column:
    """Split on whitespace and commas and return the distinct tokens."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"(?U)([^\s,]+)")))


def character_ngrams(text: Column, length: int) -> Column:
    """Return the distinct n-grams of ``length`` code points."""
    # Consuming one code point per match keeps the search from starting inside a surrogate pair.
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{length}}}))."))
    )
