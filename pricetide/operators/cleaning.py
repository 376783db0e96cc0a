"""Parsing and validation of raw price lines. All steps work row by row, on batches and streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.fields import (
    null_if_missing,
    to_day,
    to_id,
    to_number,
    to_price,
    to_whole_number,
)
from pricetide.operators.frames import with_costly_columns

# Listed in order of precedence: a line is rejected with the first rule that it fails.
REJECTION_REASONS = (
    "bad_date",
    "missing_price",
    "bad_price",
    "nonpositive_price",
    "missing_product",
    "missing_category",
)
NULL_FILL_VALUE = -1


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed ``date`` and ``amount``, and a rejection ``reason`` (null for valid lines).

    ``lines`` must have the string columns ``product_id``, ``category_id``, ``price`` and
    ``change_date``, which are left unchanged.
    """
    price = F.col("price")
    parsed = with_costly_columns(
        lines, date=to_day(F.col("change_date")), amount=to_price(price)
    )
    violations = {
        "bad_date": F.isnull("date"),
        "missing_price": F.isnull(null_if_missing(price)),
        "bad_price": F.isnull("amount"),
        "nonpositive_price": F.col("amount") <= 0,
        "missing_product": F.isnull(null_if_missing(F.col("product_id"))),
        "missing_category": F.isnull(null_if_missing(F.col("category_id"))),
    }
    return parsed.withColumn(
        "reason", F.coalesce(*(F.when(violations[r], r) for r in REJECTION_REASONS))
    )


def filter_valid_lines(
    validated: DataFrame, name_column: str = "product_name"
) -> DataFrame:
    """Return the lines that passed validation, with ``price`` as a double."""
    typed_columns = {
        "price": F.col("amount"),
        name_column: null_if_missing(F.col(name_column)),
    }
    valid_lines = validated.filter("reason IS NULL")
    return valid_lines.withColumns(typed_columns).drop(
        "amount", "reason", "change_date"
    )


def filter_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the collector lines that failed validation, with the reason and raw field values."""
    return validated.filter("reason IS NOT NULL").select(
        "drop_id",
        "reason",
        "file_name",
        "product_id",
        "category_id",
        "price",
        "change_date",
    )


def select_price_columns(valid_lines: DataFrame) -> DataFrame:
    """Select the output columns for cleaned collector lines."""
    return valid_lines.select(
        "drop_id", "product_id", "category_id", "product_name", "price", "date"
    )


def clean_prices(lines: DataFrame) -> DataFrame:
    """Return the valid collector lines as typed rows. Duplicates are kept and ids remain strings."""
    return select_price_columns(filter_valid_lines(validate_lines(lines)))


def quarantine(lines: DataFrame) -> DataFrame:
    """Return the collector lines that :func:`clean_prices` rejects, deduplicated."""
    return filter_rejected_lines(validate_lines(lines)).distinct()


def with_integer_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Cast string ids to integers so that leading zeros are ignored. Invalid ids become null."""
    return df.withColumns({name: to_id(F.col(name)) for name in columns})


def fill_category_nulls(
    categories: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls with -1 in numeric and string columns, limited to ``subset`` if given."""
    columns = list(subset or categories.columns)
    return categories.fillna(NULL_FILL_VALUE, columns).fillna(
        str(NULL_FILL_VALUE), columns
    )


def clean_categories(lines: DataFrame) -> DataFrame:
    """Parse the string fields of a category file and fill missing or unparseable values."""
    parsed = lines.select(
        null_if_missing(F.col("category_id")).alias("category_id"),
        null_if_missing(F.col("name")).alias("name"),
        to_number(F.col("weight"), "decimal(8,4)").alias("weight"),
        to_whole_number(F.col("hierarchy"), "int").alias("hierarchy"),
        to_whole_number(F.col("parent")).alias("parent"),
    )
    return fill_category_nulls(parsed)
