"""Deduplicate, screen and upsert incoming lines into the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.fields import to_comparable_price
from pricetide.operators.cleaning import (
    validate_lines,
    filter_valid_lines,
    with_integer_ids,
)
from pricetide.operators.frames import first_per_key, running_frame, union_all
from pricetide.operators.panel import (
    MONTH_KEY,
    repartition_by_month_range,
    filter_known_prices,
)
from pricetide.sources.storage import materialize

PRICE_KEY = ["product_id", "date"]
PRICE_VALUES = ["category_id", "product_name", "price"]
PRODUCT_VALUES = ["category_id", "product_name"]
STORED_PRICE_TYPE = "decimal(12,2)"
SUSPECT_PRICE_FACTOR = 2
HOT_KEY_THRESHOLD = 100_000


def with_null_drop_id(prices: DataFrame) -> DataFrame:
    """Add a null ``drop_id`` to prices that no collector line has updated yet."""
    return prices.withColumn("drop_id", F.lit(None).cast("bigint"))


def deduplicate_prices(
    prices: DataFrame, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Deduplicate the price history, keeping the first priced row per product and day.

    A single shuffle deduplicates the rows and partitions them by month for writing. The few products
    with more than ``hot_key_threshold`` quotes are deduplicated first to avoid skew.
    """
    quotes = filter_known_prices(prices).select("row_id", *PRICE_KEY, *PRICE_VALUES)
    hot_keys = (
        quotes.groupBy("product_id").count().filter(F.col("count") > hot_key_threshold)
    )
    hot_keys = F.broadcast(
        materialize(hot_keys.select("product_id"), "flooding-products")
    )
    deduplicated_hot_quotes = first_per_key(
        quotes.join(hot_keys, "product_id", "semi"), PRICE_KEY, "row_id"
    )
    combined = quotes.join(hot_keys, "product_id", "anti").unionByName(
        deduplicated_hot_quotes
    )
    deduplicated = first_per_key(
        repartition_by_month_range(combined, prices.count()), MONTH_KEY, "row_id"
    )
    return with_null_drop_id(deduplicated.select(*PRICE_KEY, *PRICE_VALUES))


def filter_loadable_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the valid collector lines whose ids and price can be cast to the stored table's types."""
    validated = validate_lines(raw_lines).withColumn(
        "rounded", F.col("price").try_cast(STORED_PRICE_TYPE)
    )
    lines = with_integer_ids(filter_valid_lines(validated), "product_id", "category_id")
    lines = lines.withColumn("price", F.col("rounded")).select(
        "drop_id", *PRICE_KEY, *PRICE_VALUES
    )
    return lines.dropna(subset=["product_id", "category_id", "price"])


def get_latest_price_updates(lines: DataFrame) -> DataFrame:
    """Return the latest loadable line per product and day, ordered by ``drop_id``."""
    return first_per_key(lines, PRICE_KEY, F.desc("drop_id"))


def _union_old_and_new(
    stored: DataFrame, updates: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Union two tables, each unique on ``key_cols``, with values in an ``old`` or ``new`` struct."""
    values = F.struct(*updates.drop(*key_cols).columns)
    return union_all(
        [
            stored.select(*key_cols, values.alias("old")),
            updates.select(*key_cols, values.alias("new")),
        ]
    )


def _apply_updates(
    combined: DataFrame, key_cols: list[str], action_sql: str, outdated: str = "false"
) -> DataFrame:
    """Upsert whole rows by key, ignoring updates that match the ``outdated`` predicate."""
    paired = combined.groupBy(key_cols).agg(
        *(F.first(side, True).alias(side) for side in ("old", "new"))
    )
    paired = paired.withColumn("new", F.expr(f"IF({outdated}, NULL, new)"))
    merged = paired.selectExpr(
        *key_cols, "coalesce(new, old) AS merged", f"{action_sql} AS action"
    )
    return merged.select(*key_cols, "merged.*", "action")


def merge_prices(
    stored: DataFrame, updates: DataFrame, *, by_day: bool = False
) -> DataFrame:
    """Upsert updates into the stored prices, recording the ``action`` taken on each row.

    A late-arriving line never overwrites a newer one, even across merges. With ``by_day``, the
    merge's single shuffle also partitions the result for writing.
    """
    action_sql = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END"
    combined = _union_old_and_new(stored, updates, PRICE_KEY)
    key_cols = PRICE_KEY
    if by_day:
        combined = repartition_by_month_range(combined, combined.count())
        key_cols = MONTH_KEY
    merged = _apply_updates(
        combined, key_cols, action_sql, outdated="new.drop_id < old.drop_id"
    )
    return merged.drop("month") if by_day else merged


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the first row per product, ordered by category and then name, with nulls last."""
    order_by = [F.asc_nulls_last(name) for name in PRODUCT_VALUES]
    return first_per_key(products, ["product_id"], *order_by).select(
        "product_id", *PRODUCT_VALUES
    )


def get_latest_product_updates(lines: DataFrame) -> DataFrame:
    """Return the latest product file record per product, ordered by file path and record number."""
    typed = with_integer_ids(lines, "product_id", "category_id").filter(
        "product_id IS NOT NULL"
    )
    latest = first_per_key(
        typed, ["product_id"], F.desc("file_path"), F.desc("record_no")
    )
    return latest.select(
        "product_id", "category_id", F.col("name").alias("product_name")
    )


def merge_products(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the stored products, recording the ``action`` taken on each row."""
    action_sql = """CASE WHEN old IS NULL THEN 'inserted'
                     WHEN new IS NULL OR new <=> old THEN 'unchanged' ELSE 'updated' END"""
    return _apply_updates(
        _union_old_and_new(stored, updates, ["product_id"]), ["product_id"], action_sql
    )


def screen_lines(
    raw_lines: DataFrame, daily: DataFrame, max_factor: int = SUSPECT_PRICE_FACTOR
) -> DataFrame:
    """Compare each valid line with its product's latest ``daily`` price on or before its date.

    This is an as-of join. The distinct lookup keys are unioned with the product's history, whose
    size is bounded by the calendar, and the forward-filled prices are joined back to the lines.
    AQE splits that join if it is skewed by a product and day with many lines.
    """
    validated = validate_lines(raw_lines).withColumn(
        "exact_price", to_comparable_price(F.col("price"))
    )
    lines = with_integer_ids(filter_valid_lines(validated), "product_id")
    lines = lines.select("drop_id", *PRICE_KEY, "price", "exact_price").dropna(
        subset="product_id"
    )
    lines = materialize(lines.distinct(), "screened-lines")

    history = daily.selectExpr(
        *PRICE_KEY, "date AS stored_date", "price AS stored_price"
    )
    lookup_keys = lines.select(PRICE_KEY).distinct().withColumn("asked", F.lit(True))
    as_of_window = Window.partitionBy("product_id").orderBy(
        "date", F.asc_nulls_first("asked")
    )
    filled_cols = {
        name: F.last(name, True).over(running_frame(as_of_window))
        for name in ("stored_date", "stored_price")
    }
    as_of_prices = (
        union_all([history, lookup_keys]).withColumns(filled_cols).filter("asked")
    )
    in_range_sql = f"exact_price <= {max_factor} * stored_price AND {max_factor} * exact_price >= stored_price"
    return lines.join(as_of_prices, PRICE_KEY).selectExpr(
        "drop_id",
        *PRICE_KEY,
        "price",
        "stored_date",
        "stored_price",
        f"""CASE WHEN stored_price IS NULL THEN 'no_history'
                 WHEN {in_range_sql} THEN 'ok' ELSE 'suspect' END AS verdict""",
    )
