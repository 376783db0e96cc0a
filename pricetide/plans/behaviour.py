"""Jobs that analyse product pricing behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import behaviour
from pricetide.operators.panel import monthly_prices
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import load_positive_daily_prices, load_products_and_leaves
from pricetide.sources.tables import scan_prices


def top_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by price increase and by price decrease per leaf and month."""
    monthly_df = monthly_prices(load_positive_daily_prices(spark, data_dir))
    return behaviour.rank_price_movers(
        monthly_df, *load_products_and_leaves(spark, data_dir)
    )


def price_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and magnitude of price increases and decreases per leaf and month."""
    daily_df = load_positive_daily_prices(spark, data_dir)
    return behaviour.compute_price_change_stats(
        daily_df, *load_products_and_leaves(spark, data_dir)
    )


def temporary_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temporary price drops to distinguish promotions from permanent price changes."""
    return behaviour.find_temporary_discounts(
        load_positive_daily_prices(spark, data_dir)
    )


def product_churn(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Track product entries and exits per leaf to measure attrition of the base-date basket."""
    products_df, leaves_df = load_products_and_leaves(spark, data_dir)
    return behaviour.compute_product_churn(
        scan_prices(spark, data_dir), products_df, leaves_df, period.start
    )
