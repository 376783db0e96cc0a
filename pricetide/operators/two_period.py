"""Two-period price comparisons, using only prices observed on the base and report dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import safe_divide, weighted_mean
from pricetide.operators.categories import (
    join_leaf_categories,
    join_leaf_weights,
    build_basket,
)
from pricetide.period import Period


def two_period_prices(prices_df: DataFrame, period: Period) -> DataFrame:
    """Return each product's maximum price on the period's start and end dates, and their ``ratio``.

    The ratio is null unless the base price is positive and the report price is non-negative.
    """
    price_date, price = F.col("date"), F.col("price")
    base_price = F.col("base_price")
    report_price = F.col("report_price")
    non_nan_price = F.when(~F.isnan(price), price)
    return (
        prices_df.filter(price_date.isin(period.start, period.end))
        .groupBy("product_id")
        .agg(
            F.max(F.when(price_date == period.start, non_nan_price)).alias(
                "base_price"
            ),
            F.max(F.when(price_date == period.end, non_nan_price)).alias(
                "report_price"
            ),
        )
        .withColumn(
            "ratio",
            F.when(
                (base_price > 0) & (report_price >= 0),
                safe_divide(report_price, base_price),
            ),
        )
    )


def valid_price_pairs(prices_df: DataFrame, period: Period) -> DataFrame:
    """Return ``(product_id, ratio)`` for products with a valid two-period price ratio."""
    return two_period_prices(prices_df, period).select("product_id", "ratio").dropna()


def positive_ratios(
    prices_df: DataFrame, products_df: DataFrame, leaves_df: DataFrame, period: Period
) -> DataFrame:
    """Return ``(product_id, ratio, category_id)`` for basket products with both prices positive."""
    return join_leaf_categories(
        valid_price_pairs(prices_df, period).filter("ratio > 0"), products_df, leaves_df
    )


def two_period_index(
    prices_df: DataFrame, products_df: DataFrame, leaves_df: DataFrame, period: Period
) -> DataFrame:
    """Return one row with the unrounded weighted sum of the per-leaf geometric mean ratios."""
    mean_log_ratio = weighted_mean(F.log("ratio"), F.col("listings"))
    leaf_index = F.when(F.min("ratio") == 0, 0.0).otherwise(F.exp(mean_log_ratio))
    leaf_indices_df = (
        valid_price_pairs(prices_df, period)
        .join(build_basket(products_df, leaves_df), "product_id")
        .groupBy("category_id")
        .agg(leaf_index.alias("price_index"))
    )
    return join_leaf_weights(leaf_indices_df, leaves_df).selectExpr(
        "sum(price_index * weight) AS cpi"
    )
