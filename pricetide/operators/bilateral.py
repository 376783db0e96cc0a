"""Month-on-month comparisons of the products that are priced in both months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.dates import month_number
from pricetide.operators.categories import join_leaf_categories
from pricetide.operators.elementary import leaf_history_window
from pricetide.operators.frames import running_frame
from pricetide.operators.panel import product_window, with_previous_month
from pricetide.sources.storage import materialize


def _aggregate_matched_prices(
    monthly: DataFrame, products: DataFrame, leaves: DataFrame, **formulas: str
) -> DataFrame:
    matched = join_leaf_categories(
        monthly.filter("previous_price IS NOT NULL"), products, leaves
    )
    return matched.groupBy("category_id", "month").agg(
        F.count("*").alias("matched"),
        *(F.expr(sql).alias(name) for name, sql in formulas.items()),
    )


def compute_elementary_indices(
    monthly: DataFrame, products: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Compute the four standard unweighted indices per leaf and month from mean monthly prices."""
    return _aggregate_matched_prices(
        with_previous_month(monthly, "price"),
        products,
        leaves,
        jevons="exp(avg(ln(price / previous_price)))",
        carli="avg(price / previous_price)",
        harmonic="1 / avg(previous_price / price)",
        dutot="sum(price) / sum(previous_price)",
    )


def compute_volume_weighted_indices(
    sales: DataFrame, products: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Compute the Laspeyres, Paasche, Fisher and Törnqvist indices per leaf and month."""
    previous_spend = "previous_price * previous_quantity"
    current_spend = "price * quantity"
    log_change = "ln(price / previous_price)"
    laspeyres = f"sum(price * previous_quantity) / sum({previous_spend})"
    paasche = f"sum({current_spend}) / sum(previous_price * quantity)"
    return _aggregate_matched_prices(
        with_previous_month(sales, "price", "quantity"),
        products,
        leaves,
        laspeyres=laspeyres,
        paasche=paasche,
        fisher=f"sqrt(({laspeyres}) * ({paasche}))",
        tornqvist=f"""exp((sum({previous_spend} * {log_change}) / sum({previous_spend})
                         + sum({current_spend} * {log_change}) / sum({current_spend})) / 2)""",
    )


def _forward_fill_months(df: DataFrame) -> DataFrame:
    """Forward-fill each row up to ``next_month`` (exclusive), adding its ``age`` in months."""
    gap_months = F.coalesce(
        month_number("next_month") - month_number("month") - 1, F.lit(0)
    )
    exploded = df.select("*", F.explode(F.sequence(F.lit(0), gap_months)).alias("age"))
    return exploded.withColumn("month", F.add_months("month", "age")).drop("next_month")


def impute_monthly_prices(
    monthly: DataFrame, products: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Impute the gaps in each product's monthly prices from its leaf's price changes.

    Month-by-month chaining reduces to a single step: the last observed price times the
    leaf's cumulative price ratio since that observation.
    """
    price_history = with_previous_month(
        monthly.select("product_id", "month", "price"), "price"
    ).withColumn("next_month", F.lead("month").over(product_window("month")))
    observed = materialize(
        join_leaf_categories(price_history, products, leaves), "monthly-prices"
    )

    window = leaf_history_window("month")
    leaf_levels = (
        observed.groupBy("category_id", "month")
        .agg(F.expr("coalesce(avg(ln(price / previous_price)), 0) AS movement"))
        .select(
            "category_id",
            "month",
            F.sum("movement").over(running_frame(window)).alias("log_level"),
            F.lead("month").over(window).alias("next_month"),
        )
    )
    leaf_levels = materialize(
        _forward_fill_months(leaf_levels).drop("age"), "leaf-movements"
    )

    join_keys = ["category_id", "month"]
    anchored = observed.join(
        leaf_levels.withColumnRenamed("log_level", "anchor"), join_keys
    )
    return (
        _forward_fill_months(anchored)
        .join(leaf_levels, join_keys)
        .selectExpr(
            "category_id",
            "product_id",
            "month",
            "price * exp(log_level - anchor) AS price",
            "age > 0 AS imputed",
        )
    )
