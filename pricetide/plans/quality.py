"""Jobs that run data quality checks on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import quality
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import load_positive_daily_prices, load_products_and_leaves
from pricetide.plans.outputs import log
from pricetide.sources.tables import (
    scan_table,
    scan_categories,
    scan_prices,
    scan_products,
)


def preview_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five categories and the tree's node counts as a post-load sanity check."""
    return quality.preview_categories(scan_categories(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input table rows and valid feed lines as control totals for a load."""
    tables = ("prices", "products", "categories", "price_drops")
    return quality.table_counts(
        *(scan_table(spark, data_dir, table) for table in tables)
    )


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each documented rule. A missing column raises an error."""
    return quality.validate_inputs(
        scan_prices(spark, data_dir, check=True),
        scan_products(spark, data_dir, check=True),
        scan_categories(spark, data_dir, check=True),
    )


def leaf_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that leaf weights sum to approximately 1 under both leaf rules, and warn if not."""
    totals_df = quality.leaf_weight_check(scan_categories(spark, data_dir))
    for total in totals_df.filter("NOT ok").collect():
        log.warning(
            "leaf weights by %s sum to %s, not 1", total.leaf_rule, total.total_weight
        )
    return totals_df


def level_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that weights sum to approximately 1 at every level of the category hierarchy."""
    return quality.level_weight_check(scan_categories(spark, data_dir))


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate (product, date) keys, flagging those whose first and maximum prices differ."""
    return quality.duplicate_price_keys(scan_prices(spark, data_dir))


def daily_coverage(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Report daily basket coverage by quoted and forward-filled prices, to detect outages."""
    products_df, leaves_df = load_products_and_leaves(spark, data_dir)
    return quality.daily_coverage(
        scan_prices(spark, data_dir), products_df, leaves_df, period
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to each product's median price, such as misplaced decimal points."""
    return quality.price_outliers(load_positive_daily_prices(spark, data_dir))
