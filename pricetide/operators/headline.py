"""Headline series: weighted daily aggregates of the leaf indices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import (
    PUBLISHED_DIGITS,
    round_index,
    total_of,
    weighted_mean,
)
from pricetide.operators.elementary import (
    filter_to_basket,
    leaf_indices,
    leaf_indices_and_levels,
)
from pricetide.operators.panel import attach_base_price, filter_known_prices
from pricetide.operators.series import (
    align_to_calendar,
    date_window,
    cumulative_product,
)
from pricetide.period import Period

HEADLINE_SCHEMA = "date date, fixed_cpi double, link double, chained_cpi double"
WEIGHT_TOTAL_TYPE = "decimal(18,4)"

# SQL expression per rule that determines whether a day with no prices gets a value.
_MISSING_DAY_EXPRESSIONS = {
    "null": "false",
    "carry": "true",
    "error": "raise_error(concat('nothing was priced on ', string(date)))",
}


@dataclass(frozen=True)
class HeadlineRules:
    """Rules for aggregating leaf indices into the published series.

    ``normalize`` divides by the total weight of the leaves that have an index that day. Without
    it, a missing leaf lowers the total. ``digits`` is the rounding precision of the fixed-base
    index and of each link before chaining, or ``None`` for no rounding. ``missing_day`` handles
    days with no prices: ``"null"`` gives a null value for that day and a null link for the next,
    ``"carry"`` forward-fills all prices, and ``"error"`` raises an error.
    """

    normalize: bool = False
    digits: int | None = PUBLISHED_DIGITS
    missing_day: str = "null"

    def __post_init__(self) -> None:
        if self.missing_day not in _MISSING_DAY_EXPRESSIONS:
            raise ValueError(
                f"missing_day must be one of {', '.join(_MISSING_DAY_EXPRESSIONS)}"
            )


PUBLISHED_RULES = HeadlineRules()


def weighted_index(index_col: str, rules: HeadlineRules) -> Column:
    """Return the weighted aggregate of ``index_col`` across leaves, or null if all are null."""
    value = F.when(F.isnotnull("category_id"), F.col(index_col))
    weight = F.col("weight")
    total = weighted_mean(value, weight) if rules.normalize else F.sum(value * weight)
    return round_index(total, rules.digits)


def _mean_level() -> Column:
    return weighted_mean(F.col("index_level"), F.col("weight"))


def _is_day_priced(missing_day: str) -> Column:
    """Return an aggregate expression that is true if the day should have an index value."""
    return F.expr(f"IF(sum(quotes) > 0, true, {_MISSING_DAY_EXPRESSIONS[missing_day]})")


def aggregate_leaf_indices(
    indices: DataFrame,
    period: Period,
    *extra_aggs: Column,
    rules: HeadlineRules = PUBLISHED_RULES,
    level: float = 1.0,
) -> DataFrame:
    """Aggregate :func:`leaf_indices` to daily ``fixed_cpi``, ``link``, ``priced`` and ``chained_cpi``.

    ``extra_aggs`` are additional aggregates over the leaves. ``level`` is the chain's level on
    the first day, which has no link.
    """
    totals = align_to_calendar(
        indices,
        period,
        weighted_index("price_index", rules).alias("fixed_cpi"),
        weighted_index("link", rules).alias("link"),
        _is_day_priced(rules.missing_day).alias("priced"),
        *extra_aggs,
    )
    is_priced, link = F.col("priced"), F.col("link")
    masked_cols = {
        "fixed_cpi": F.when(is_priced, F.col("fixed_cpi")),
        "link": F.when(is_priced & F.lag(is_priced).over(date_window()), link),
    }
    factor = F.when(F.col("date") == period.start, level).otherwise(link)
    chained_cpi = F.when(link.isNotNull(), cumulative_product(factor))
    return totals.withColumns(masked_cols).withColumn("chained_cpi", chained_cpi)


def headline_series(
    daily: DataFrame,
    products: DataFrame,
    leaves: DataFrame,
    period: Period,
    rules: HeadlineRules = PUBLISHED_RULES,
) -> DataFrame:
    """Compute the fixed-base index, daily link and chained index in one pass over daily prices.

    Returns ``(date, fixed_cpi, link, chained_cpi)`` for every day. The period's first day is the
    base day, and earlier prices are not forward-filled into the period.
    """
    prices_with_base = attach_base_price(daily.filter(period.contains()), period.start)
    indices = leaf_indices(prices_with_base, products, leaves, period)
    return aggregate_leaf_indices(indices, period, rules=rules).drop("priced")


def all_series(
    days: DataFrame,
    products: DataFrame,
    leaves: DataFrame,
    period: Period,
    base_date: date,
) -> DataFrame:
    """Compute :func:`headline_series` and ``category_chained_cpi`` in one pass over product-days.

    The fixed-base index uses each product's observed or forward-filled price on ``base_date``.
    """
    if period.including(base_date) != period:
        raise ValueError(f"the base date {base_date} lies outside the period")
    prices_with_base = attach_base_price(
        filter_known_prices(days.filter(period.contains())), base_date
    )
    indices = leaf_indices_and_levels(prices_with_base, products, leaves, period)
    category_chained_cpi = _mean_level().alias("category_chained_cpi")
    return aggregate_leaf_indices(indices, period, category_chained_cpi).drop("priced")


def normalized_index(indices: DataFrame, period: Period) -> DataFrame:
    """Compute the fixed-base index from :func:`leaf_indices`, normalized by the covered weight."""
    return align_to_calendar(
        filter_to_basket(indices).filter("price_index IS NOT NULL"),
        period,
        F.expr(
            f"CAST(coalesce(sum(weight), 0) AS {WEIGHT_TOTAL_TYPE}) AS covered_weight"
        ),
        weighted_mean(F.col("price_index"), F.col("weight")).alias("cpi"),
    )


def mean_level(levels: DataFrame, period: Period) -> DataFrame:
    """Return the weighted mean of the leaves' chained levels as ``(date, cpi)``."""
    return align_to_calendar(levels, period, _mean_level().alias("cpi"))


def chain_mean_links(
    links: DataFrame, period: Period, count_cols: Sequence[str]
) -> DataFrame:
    """Chain the weighted mean link of the positively weighted leaves, and sum ``count_cols`` per day."""
    weight = F.col("weight")
    totals = align_to_calendar(
        links,
        period,
        *map(total_of, count_cols),
        weighted_mean(F.col("link"), F.when(weight > 0, weight)).alias("link"),
    )
    return totals.withColumn("cpi", F.coalesce(cumulative_product("link"), F.lit(1.0)))


def hierarchy_index(levels: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Compute each category's weighted mean level over its positively weighted leaves."""
    return (
        levels.filter("weight > 0")
        .join(ancestors.select("category_id", "ancestor_id"), "category_id")
        .groupBy(F.col("ancestor_id").alias("category_id"), "date")
        .agg(
            F.sum("weight").cast(WEIGHT_TOTAL_TYPE).alias("leaf_weight"),
            _mean_level().alias("index_level"),
        )
    )


def chain_drift(series: DataFrame) -> DataFrame:
    """Return the three indices from :func:`all_series` with the chained-to-fixed-base ratios."""
    return series.select(
        "date", "fixed_cpi", "chained_cpi", "category_chained_cpi"
    ).withColumns(
        {
            "drift": F.try_divide("chained_cpi", "fixed_cpi"),
            "category_drift": F.try_divide("category_chained_cpi", "fixed_cpi"),
        }
    )
