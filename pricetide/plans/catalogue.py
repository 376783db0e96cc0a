"""Jobs that resolve the category hierarchy and relationships between products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import categories, families, similarity
from pricetide.plans.inputs import load_positive_daily_prices
from pricetide.sources.tables import scan_categories, scan_products


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closure table of the category tree for roll-ups and drill-downs."""
    return categories.build_category_closure(scan_categories(spark, data_dir))


def replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings into families by following replacement chains of any length."""
    return families.replacement_chains(scan_products(spark, data_dir))


def relaunch_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price change at each replacement, which a matched-model index does not capture."""
    daily_df = load_positive_daily_prices(spark, data_dir)
    products_df = scan_products(spark, data_dir)
    return families.relaunch_price_jumps(daily_df, products_df)


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely relaunches or duplicates by fuzzy matching listing names within a category."""
    return similarity.similar_listings(scan_products(spark, data_dir))
