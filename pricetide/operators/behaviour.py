"""Pricing behaviour over time: top movers, change frequency, discounts and churn."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import geometric_mean, safe_divide
from pricetide.functions.dates import month_start
from pricetide.operators.categories import join_leaf_categories
from pricetide.operators.frames import unbounded_frame
from pricetide.operators.panel import (
    filter_positive_prices,
    price_spells,
    with_adjacent_observations,
    product_window,
    with_previous_month,
)

TOP_MOVERS = 5
MAX_DISCOUNT_PRICE_RATIO = Decimal("0.95")
MAX_DISCOUNT_DAYS = 30


def rank_price_movers(
    monthly: DataFrame, products: DataFrame, leaves: DataFrame, top_n: int = TOP_MOVERS
) -> DataFrame:
    """Return the products whose closing price rose most and fell most, per leaf and month.

    Each task keeps only its local top N before the shuffle, so large leaves are cheap.
    """
    price_changes = (
        with_previous_month(monthly, "closing_price")
        .withColumnsRenamed(
            {"previous_closing_price": "old_price", "closing_price": "new_price"}
        )
        .filter("new_price <> old_price")
        .withColumn("direction", F.expr("IF(new_price > old_price, 'up', 'down')"))
    )
    # With 26 decimal places, two price ratios tie only if they are exactly equal.
    exact_ratio = F.expr("CAST(new_price AS decimal(24,14)) / old_price")
    partition_keys = ["category_id", "month", "direction"]
    rank_window = Window.partitionBy(partition_keys).orderBy(
        F.when(F.col("direction") == "up", -exact_ratio).otherwise(exact_ratio),
        "product_id",
    )
    return (
        join_leaf_categories(price_changes, products, leaves)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*partition_keys, "place", "product_id", "old_price", "new_price")
        .withColumn("ratio", safe_divide(F.col("new_price"), F.col("old_price")))
    )


def compute_price_change_stats(
    daily: DataFrame, products: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Compute the frequency and size of changes between consecutive prices, per leaf and month."""
    price = F.col("price")
    previous_price = F.col("previous_price")
    is_rise = price > previous_price
    is_cut = price < previous_price
    ratio = safe_divide(price, previous_price)
    comparisons = with_adjacent_observations(daily).filter(previous_price.isNotNull())
    return (
        join_leaf_categories(comparisons, products, leaves)
        .groupBy("category_id", month_start())
        .agg(
            F.count("*").alias("comparisons"),
            F.count_if(is_rise).alias("rises"),
            F.count_if(is_cut).alias("cuts"),
            safe_divide(F.count_if(is_rise) + F.count_if(is_cut), F.count("*")).alias(
                "change_share"
            ),
            geometric_mean(F.when(is_rise, ratio)).alias("rise_ratio"),
            geometric_mean(F.when(is_cut, ratio)).alias("cut_ratio"),
            F.avg(F.datediff("date", "previous_date")).alias("mean_gap_days"),
        )
    )


def find_temporary_discounts(
    daily: DataFrame,
    max_ratio: Decimal = MAX_DISCOUNT_PRICE_RATIO,
    max_days: int = MAX_DISCOUNT_DAYS,
) -> DataFrame:
    """Find cuts to at most ``max_ratio`` times the prior price that fully recover within ``max_days``."""
    window = product_window("valid_from")
    candidates = price_spells(daily).select(
        "product_id",
        F.col("valid_from").alias("start_date"),
        F.lead("valid_from").over(window).alias("recovery_date"),
        F.col("previous_price").alias("regular_price"),
        F.col("price").alias("discount_price"),
        F.lead("price").over(window).alias("recovery_price"),
    )
    return candidates.filter(f"""discount_price <= {max_ratio} * regular_price
            AND recovery_price >= regular_price
            AND datediff(recovery_date, start_date) <= {max_days}""")


def compute_product_churn(
    prices: DataFrame, products: DataFrame, leaves: DataFrame, base_date: date
) -> DataFrame:
    """Count the active, new, last-seen, matched and base-date products per leaf and month."""
    product_months = (
        filter_positive_prices(prices)
        .groupBy("product_id", month_start())
        .agg(F.bool_or(F.col("date") == base_date).alias("on_base_date"))
    )
    window = product_window("month")
    previous_month = F.lag("month").over(window)
    flags = {
        "entered": previous_month.isNull(),
        "last_seen": F.lead("month").over(window).isNull(),
        "matched": previous_month == F.add_months("month", -1),
        "in_base": F.bool_or("on_base_date").over(unbounded_frame(window)),
    }
    return (
        join_leaf_categories(product_months.withColumns(flags), products, leaves)
        .groupBy("category_id", "month")
        .agg(
            F.count("*").alias("active"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )
