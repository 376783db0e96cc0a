"""Attribution of daily index movements to individual price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import log_ratio
from pricetide.operators.categories import build_basket
from pricetide.operators.elementary import compute_chain_levels
from pricetide.operators.panel import with_adjacent_observations
from pricetide.period import Period
from pricetide.sources.storage import materialize

TOP_CONTRIBUTORS = 5
# Effects are ranked at this many decimal places, so floating-point error cannot reorder ties.
_RANKING_DIGITS = 14


def rank_link_contributors(
    daily: DataFrame,
    products: DataFrame,
    leaves: DataFrame,
    period: Period,
    top_n: int = TOP_CONTRIBUTORS,
) -> DataFrame:
    """Return each day's top changes in positive daily prices, ranked by absolute ``effect``.

    The effect is the change's contribution to its leaf's log link, times the leaf's weight. This
    is a first-order approximation of its contribution to the day's headline link.
    """
    price_changes = (
        with_adjacent_observations(daily.filter(period.contains()))
        .filter("price IS DISTINCT FROM previous_price")
        .join(build_basket(products, leaves), "product_id")
        .select(
            "category_id", "date", "product_id", "listings", "previous_price", "price"
        )
    )
    price_changes = materialize(price_changes, "price-moves").withColumns(
        {
            "entered": F.expr("IF(previous_price IS NULL, listings, 0)"),
            "log_step": F.col("listings")
            * log_ratio(F.col("price"), F.col("previous_price")),
        }
    )
    chain_inputs = price_changes.select("category_id", "date", "entered", "log_step")
    leaf_levels = compute_chain_levels(chain_inputs, leaves, period)
    leverage = leaf_levels.filter("weight > 0 AND pairs > 0").selectExpr(
        "category_id", "date", "double(weight) / pairs AS leverage"
    )
    rank_window = Window.partitionBy("date").orderBy(
        F.rint(F.abs("effect") * 10.0**_RANKING_DIGITS).desc(),
        "category_id",
        "product_id",
    )
    return (
        price_changes.filter("previous_price IS NOT NULL")
        .join(materialize(leverage, "leaf-leverage"), ["category_id", "date"])
        .withColumn("effect", F.expr("leverage * log_step"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "date",
            "place",
            "category_id",
            "product_id",
            "previous_price",
            "price",
            "effect",
        )
    )
