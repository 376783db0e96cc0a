"""Jobs that reshape the price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import categories, panel, two_period
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import load_positive_daily_prices, load_products_and_leaves
from pricetide.plans.outputs import log, output_folder
from pricetide.sources.stored_tables import read_by_month, write_by_month
from pricetide.sources.tables import scan_categories, scan_prices, scan_products


def first_daily_price(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate to the first non-null price per product and day, stored by month and day."""
    daily_df = panel.first_daily_price(scan_prices(spark, data_dir))
    daily_df = daily_df.withColumnRenamed("position", "row_id")
    with output_folder(spark, output, "first_daily_price").new_version() as version:
        write_by_month(panel.repartition_by_day_range(daily_df), version.path)
    log.info("%s: saved", version.path)
    return read_by_month(spark, version.path, daily_df.schema.toNullable().toDDL())


def forward_fill(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Build a dense product-by-day panel of forward-filled current and previous-day prices."""
    return panel.forward_fill(panel.daily_prices(scan_prices(spark, data_dir)), period)


def consecutive_day_pairs(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """List the price pairs used in the daily links, so that an auditor can recompute the links."""
    basket_df = categories.build_basket(*load_products_and_leaves(spark, data_dir))
    daily_df = panel.daily_prices(scan_prices(spark, data_dir))
    return panel.consecutive_day_pairs(daily_df, basket_df, period)


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot observed prices to one row per product and month, with one column per day."""
    prices_df = scan_prices(spark, data_dir)
    return panel.price_matrix(panel.daily_prices(prices_df), prices_df.count())


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the history into constant-price intervals (SCD Type 2) for point-in-time lookups."""
    return panel.price_spells(load_positive_daily_prices(spark, data_dir))


def product_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's quoted category history and check it against the products table."""
    return panel.category_history(
        scan_prices(spark, data_dir), scan_products(spark, data_dir)
    )


def two_period_prices(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """List each product's base and report price, to explain a two-period index."""
    return two_period.two_period_prices(scan_prices(spark, data_dir), period)


def basket_products(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """List the index basket under both leaf rules, with leaf weights and base-day prices."""
    base_prices_df = panel.daily_prices(
        scan_prices(spark, data_dir, Period(period.start, period.start))
    )
    products_df = scan_products(spark, data_dir)
    categories_df = scan_categories(spark, data_dir)
    return categories.build_basket_products(products_df, categories_df, base_prices_df)
