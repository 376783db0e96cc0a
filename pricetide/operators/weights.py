"""Derive time-varying category weights and chain-link an index across weight changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import weighted_mean
from pricetide.operators.categories import get_min_leaf_per_product
from pricetide.operators.elementary import leaf_history_window
from pricetide.operators.frames import (
    unbounded_frame,
    preceding_frame,
    running_frame,
    union_all,
)
from pricetide.operators.headline import WEIGHT_TOTAL_TYPE
from pricetide.operators.panel import filter_positive_prices
from pricetide.operators.series import align_to_calendar, date_window
from pricetide.period import Period

# Weights are integer multiples of 1 / WEIGHT_PARTS.
WEIGHT_PARTS = 10_000


def _weight_changes(
    weights_df: DataFrame, leaves_df: DataFrame, period: Period
) -> DataFrame:
    """Return ``(category_id, date, new_weight)``, clamping earlier dates to the period start."""
    applicable_df = weights_df.join(leaves_df, "category_id", "left_semi").filter(
        F.isnotnull("weight") & (F.col("valid_from") <= period.end)
    )
    latest_weight = F.max_by(
        F.expr("greatest(weight, 0)"), F.struct("valid_from", "entry_id")
    )
    effective_date = F.greatest("valid_from", F.lit(period.start)).alias("date")
    return applicable_df.groupBy("category_id", effective_date).agg(
        latest_weight.alias("new_weight")
    )


def reweighted_index(
    levels_df: DataFrame, weights_df: DataFrame, leaves_df: DataFrame, period: Period
) -> DataFrame:
    """Aggregate leaf index levels into ``(date, link_date, total_weight, cpi)`` as weights change.

    When any leaf's weight changes, the series is chain-linked on the previous day. It then follows
    the mean leaf change under the new weights, so reweighting causes no discontinuity and does not
    revise earlier values. Each leaf uses its last entry per day; negative weights are clamped to 0.
    """
    changes_df = _weight_changes(weights_df, leaves_df, period)
    day_before_change = F.when(F.col("changes") > 0, F.date_sub("date", 1))
    link_date = F.greatest(
        F.max(day_before_change).over(running_frame(date_window())), F.lit(period.start)
    )
    links_df = align_to_calendar(
        changes_df, period, F.count("new_weight").alias("changes")
    )
    links_df = links_df.select("date", link_date.alias("link_date"))

    leaf_window = leaf_history_window()
    level = F.col("index_level")
    is_day_after_link = F.datediff("date", "link_date") == 1
    leaf_daily_df = (
        levels_df.join(links_df, "date")
        .join(changes_df, ["category_id", "date"], "left")
        .withColumn(
            "link_level", F.when(is_day_after_link, F.lag(level).over(leaf_window))
        )
        .select(
            "date",
            "link_date",
            F.last("new_weight", True).over(running_frame(leaf_window)).alias("weight"),
            F.try_divide(
                level, F.last("link_level", True).over(running_frame(leaf_window))
            ).alias("change"),
        )
    )
    daily_df = (
        union_all([leaf_daily_df, links_df])
        .groupBy("date", "link_date")
        .agg(
            F.expr(
                f"CAST(coalesce(sum(weight), 0) AS {WEIGHT_TOTAL_TYPE}) AS total_weight"
            ),
            F.coalesce(
                weighted_mean(F.col("change"), F.col("weight")), F.lit(1.0)
            ).alias("change"),
        )
    )
    is_link_date = F.lead("link_date").over(date_window()) == F.col("date")
    chain_factor = F.coalesce(
        F.product("closing").over(preceding_frame(date_window())), F.lit(1.0)
    )
    return daily_df.withColumn("closing", F.when(is_link_date, F.col("change"))).select(
        "date",
        "link_date",
        "total_weight",
        (chain_factor * F.col("change")).alias("cpi"),
    )


def yearly_spending(
    prices_df: DataFrame,
    products_df: DataFrame,
    leaves_df: DataFrame,
    ancestors_df: DataFrame,
) -> DataFrame:
    """Return exact ``(year, category_id, spending)`` totals for every leaf and its ancestors.

    Uses each product's first quote per day with a positive price and volume. A product listed in
    several leaves is assigned to the one with the lowest ID.
    """
    total_spending = F.sum("spending").alias("spending")
    return (
        filter_positive_prices(prices_df)
        .filter("sales_volume > 0")
        .groupBy("product_id", "date")
        .agg(F.expr("min_by(price, row_id) * min_by(sales_volume, row_id) AS spending"))
        .join(get_min_leaf_per_product(products_df, leaves_df), "product_id")
        .groupBy(F.year("date").alias("year"), "category_id")
        .agg(total_spending)
        .join(ancestors_df, "category_id")
        .groupBy("year", F.col("ancestor_id").alias("category_id"))
        .agg(total_spending)
    )


def spending_weights(spending_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Add each category's ``hierarchy`` and ``weight``, its share of that level's yearly spending.

    Shares are rounded with the largest remainder method so that each level sums to 1.
    """
    level_window = Window.partitionBy("year", "hierarchy")
    remainder_window = level_window.orderBy(F.desc("remainder"), "category_id")
    shortfall = WEIGHT_PARTS - F.sum("parts").over(unbounded_frame(remainder_window))
    allocated_parts = F.col("parts") + (
        F.row_number().over(remainder_window) <= shortfall
    ).cast("int")
    return (
        spending_df.join(
            categories_df.select("category_id", "hierarchy"), "category_id"
        )
        .withColumn("scaled", F.col("spending") * WEIGHT_PARTS)
        .withColumn("total", F.sum("spending").over(level_window))
        .selectExpr("*", "scaled div total AS parts", "scaled % total AS remainder")
        .select(
            "year",
            "category_id",
            "hierarchy",
            F.col("spending").cast("decimal(38,2)"),
            (allocated_parts.cast("decimal(5,0)") / WEIGHT_PARTS)
            .cast("decimal(8,4)")
            .alias("weight"),
        )
    )
