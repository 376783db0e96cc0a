"""Single-pass approximate price history summaries. Each group shuffles a fixed-size sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.dates import month_number, month_start
from pricetide.operators.panel import filter_positive_prices

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2**13 buckets give distinct counts a standard error of about 1.1%.
LOG_SKETCH_BUCKETS = 13
# With this many counters, the error in a product's count is below 0.1% of its category's rows.
MAX_TRACKED_PRODUCTS = 3000
# Midpoint between the share that must be reported (1%) and the share that must not be (0.5%).
HOT_PRODUCT_MIN_SHARE = 0.0075


def price_quantiles(prices: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Compute approximate quantiles of positive prices per category and month."""
    quantiles = F.percentile_approx("price", list(QUANTILES.values()), accuracy)
    return (
        filter_positive_prices(prices)
        .groupBy("category_id", month_start())
        .agg(
            F.count("*").alias("quotes"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def product_sketches(prices: DataFrame) -> DataFrame:
    """Build a mergeable HLL ``sketch`` of products with a positive price per category and month."""
    return (
        filter_positive_prices(prices)
        .groupBy("category_id", month_start())
        .agg(
            F.count("*").alias("quotes"),
            F.hll_sketch_agg("product_id", LOG_SKETCH_BUCKETS).alias("sketch"),
        )
    )


def priced_products(sketches: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Estimate monthly and trailing-window distinct product counts from the sketches alone."""
    window = Window.partitionBy("category_id").orderBy(month_number())
    trailing_sketch = F.hll_union_agg("sketch").over(
        window.rangeBetween(1 - trailing_months, 0)
    )
    return sketches.select(
        "category_id",
        "month",
        "quotes",
        F.hll_sketch_estimate("sketch").alias("month_products"),
        F.hll_sketch_estimate(trailing_sketch).alias("year_products"),
    )


def hot_products(
    prices: DataFrame, min_share: float = HOT_PRODUCT_MIN_SHARE
) -> DataFrame:
    """Return products estimated to account for at least ``min_share`` of a category's quotes."""
    # Upper bound on the number of products that can each reach the minimum share.
    top_k = int(1 / min_share) + 1
    max_tracked = max(MAX_TRACKED_PRODUCTS, top_k)
    return (
        prices.groupBy("category_id")
        .agg(
            F.count("*").alias("category_quotes"),
            F.expr(f"approx_top_k(product_id, {top_k}, {max_tracked}) AS frequent"),
        )
        .selectExpr("*", "inline(frequent) AS (product_id, estimated_quotes)")
        .filter(F.col("estimated_quotes") >= F.col("category_quotes") * min_share)
        .select("category_id", "product_id", "category_quotes", "estimated_quotes")
    )
