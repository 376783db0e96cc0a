"""Elementary indices: the geometric mean of price ratios within each leaf category.

Prices are forward-filled, so by definition every product contributes on every day. However, the
dense product-by-day panel is never built. A forward-filled price changes nothing, so each
observation is converted into *deltas* to its leaf's pair counts and log sums. The deltas are
aggregated per leaf and day, and cumulative sums over the calendar give each day's value. The
cost is observations + leaves x days rather than products x days, and map-side aggregation
prevents large leaves from causing skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pricetide.functions.arithmetic import indicator, log_ratio, total_of
from pricetide.operators.categories import build_basket
from pricetide.operators.frames import (
    repartition_across_cores,
    preceding_frame,
    running_frame,
    union_all,
)
from pricetide.operators.panel import with_adjacent_observations, product_window
from pricetide.period import Period

MAX_PRICE_AGE_DAYS = 30
MAX_DAILY_FACTOR = 2

_INDEX_COLUMNS = [
    "category_id",
    "date",
    "weight",
    "quotes",
    "base_pairs",
    "price_index",
    "link",
]


def leaf_history_window(time_col: str = "date") -> WindowSpec:
    return Window.partitionBy("category_id").orderBy(time_col)


def leaf_changes(
    observations: DataFrame, basket: DataFrame, **measures: Column
) -> DataFrame:
    """Return each observation's deltas per leaf: each measure times the product's listing count.

    Observations of products not in ``basket`` appear once, with a null ``category_id``.
    """
    listing_count = F.coalesce("listings", F.lit(1))
    return observations.join(basket, "product_id", "left").select(
        "category_id",
        "date",
        *((measure * listing_count).alias(name) for name, measure in measures.items()),
    )


def aggregate_leaf_daily_totals(
    deltas: DataFrame, leaves: DataFrame, period: Period
) -> DataFrame:
    """Sum the deltas per leaf and day. Every leaf gets its ``weight`` and a row for every day."""
    measures = [name for name in deltas.columns if name not in ("category_id", "date")]
    date_spine = leaves.select("category_id", "weight", period.each_day())
    sums = map(total_of, ["weight", *measures])
    totals = union_all([deltas, date_spine]).groupBy("category_id", "date").agg(*sums)
    return repartition_across_cores(totals, "category_id")


def filter_to_basket(leaf_rows: DataFrame) -> DataFrame:
    """Drop the rows for products outside the basket."""
    return leaf_rows.filter("category_id IS NOT NULL")


def _null_safe_difference(after: Column, before: Column) -> Column:
    return F.nvl(after, F.lit(0)) - F.nvl(before, F.lit(0))


def _cumulative_sum(measure: str) -> Column:
    return F.sum(measure).over(running_frame(leaf_history_window()))


def _lagged_cumulative_sum(measure: str, lag_days: int = 1) -> Column:
    return F.coalesce(
        F.sum(measure).over(preceding_frame(leaf_history_window(), lag_days)), F.lit(0)
    )


def _jevons(log_sum: str, pair_count: str, zero_count: str = "0") -> Column:
    """Return the geometric mean of ``pair_count`` ratios: null if there are none, 0 if any is 0."""
    return F.expr(
        f"CASE WHEN {zero_count} > 0 THEN 0D WHEN {pair_count} > 0 THEN exp({log_sum} / {pair_count}) END"
    )


def _count_change(predicate: str, among: str = "true") -> Column:
    """Return +1 if the price starts matching ``predicate``, -1 if it stops, and 0 otherwise."""
    current, previous = (
        f"IF({among} AND {price} {predicate}, 1, 0)"
        for price in ("price", "previous_price")
    )
    return F.expr(f"{current} - {previous}")


def _index_deltas() -> dict[str, Column]:
    """Return the index deltas from ``previous_price`` to ``price``, for prices of any sign."""
    price = F.col("price")
    previous = F.col("previous_price")
    base = F.col("base_price")
    return {
        "quotes": F.lit(1),
        # A day's link has a pair for each price that was positive and has not turned negative.
        "positive": _count_change("> 0"),
        "turned_negative": F.expr("int(previous_price > 0 AND price < 0)"),
        "turned_zero": F.expr("int(previous_price > 0 AND price = 0)"),
        "link_log": log_ratio(price, previous),
        # The new price replaces the previous one in the three fixed-base totals.
        "base_pairs": _count_change(">= 0", among="base_price > 0"),
        "base_zeros": _count_change("= 0", among="base_price > 0"),
        "base_log": _null_safe_difference(
            log_ratio(price, base), log_ratio(previous, base)
        ),
    }


def _with_indices(totals: DataFrame) -> DataFrame:
    running_totals = {
        name: _cumulative_sum(name) for name in ("base_pairs", "base_zeros", "base_log")
    }
    pair_count = _lagged_cumulative_sum("positive") - F.col("turned_negative")
    return totals.withColumns({"pairs": pair_count, **running_totals}).withColumns(
        {
            "price_index": _jevons("base_log", "base_pairs", "base_zeros"),
            "link": _jevons("link_log", "pairs", "turned_zero"),
        }
    )


def _chain_deltas(
    price_col: str = "price", previous_col: str = "previous_price"
) -> dict[str, Column]:
    """Return the chained-index deltas between two consecutive positive prices."""
    return {
        "entered": F.expr(f"int({price_col} IS NOT NULL AND {previous_col} IS NULL)"),
        "log_step": log_ratio(F.col(price_col), F.col(previous_col)),
    }


def _with_levels(totals: DataFrame) -> DataFrame:
    level = F.product(F.expr("coalesce(chain_link, 1)")).over(
        running_frame(leaf_history_window())
    )
    return (
        totals.withColumn("chain_pairs", _lagged_cumulative_sum("entered"))
        .withColumn("chain_link", _jevons("log_step", "chain_pairs"))
        .withColumn("index_level", level)
    )


def _previous_non_null(column: str) -> Column:
    return F.last(column, True).over(preceding_frame(product_window()))


def leaf_indices(
    prices_with_base: DataFrame, products: DataFrame, leaves: DataFrame, period: Period
) -> DataFrame:
    """Compute each leaf's daily index relative to the base day and to the previous day.

    ``prices_with_base`` holds daily prices with each product's ``base_price``. A price pair is
    valid if the earlier price is positive and the later is non-negative. The result has
    ``price_index`` over ``base_pairs`` pairs, the daily ``link``, and the daily ``quotes`` count.
    Catalyst prunes whichever index the caller does not select.
    """
    deltas = leaf_changes(
        with_adjacent_observations(prices_with_base),
        build_basket(products, leaves),
        **_index_deltas(),
    )
    return _with_indices(aggregate_leaf_daily_totals(deltas, leaves, period)).select(
        _INDEX_COLUMNS
    )


def leaf_indices_and_levels(
    prices_with_base: DataFrame, products: DataFrame, leaves: DataFrame, period: Period
) -> DataFrame:
    """Compute :func:`leaf_indices` and the chained ``index_level`` of ``positive_price`` in one pass."""
    observations = with_adjacent_observations(prices_with_base).withColumn(
        "previous_positive", _previous_non_null("positive_price")
    )
    measures = _index_deltas() | _chain_deltas("positive_price", "previous_positive")
    deltas = leaf_changes(observations, build_basket(products, leaves), **measures)
    totals = aggregate_leaf_daily_totals(deltas, leaves, period)
    return _with_levels(_with_indices(totals)).select(*_INDEX_COLUMNS, "index_level")


def compute_chain_deltas(daily: DataFrame, basket: DataFrame) -> DataFrame:
    """Compute the additive per-leaf chained-index deltas for each positive daily price."""
    return filter_to_basket(
        leaf_changes(with_adjacent_observations(daily), basket, **_chain_deltas())
    )


def compute_chain_levels(
    deltas: DataFrame, leaves: DataFrame, period: Period
) -> DataFrame:
    """Compute each leaf's daily ``link`` and ``index_level`` from :func:`compute_chain_deltas`."""
    return _with_levels(aggregate_leaf_daily_totals(deltas, leaves, period)).selectExpr(
        "category_id",
        "date",
        "weight",
        "chain_pairs AS pairs",
        "chain_link AS link",
        "index_level",
    )


def category_chain(
    daily: DataFrame, products: DataFrame, leaves: DataFrame, period: Period
) -> DataFrame:
    """Compute each leaf's daily link and chained level from the period's positive daily prices.

    Every leaf starts at 1, and its level is unchanged on days without price pairs.
    """
    deltas = compute_chain_deltas(
        daily.filter(period.contains()), build_basket(products, leaves)
    )
    return compute_chain_levels(deltas, leaves, period)


def is_within_max_age(later_col: str, earlier_col: str, max_age: int) -> Column:
    """Check whether a price dated ``earlier_col`` is still valid the day before ``later_col``."""
    return F.coalesce(F.datediff(later_col, earlier_col) <= max_age + 1, F.lit(False))


def stale_limited_links(
    daily: DataFrame,
    products: DataFrame,
    leaves: DataFrame,
    period: Period,
    max_age: int = MAX_PRICE_AGE_DAYS,
) -> DataFrame:
    """Compute each leaf's daily link, forward-filling prices for at most ``max_age`` days."""
    has_valid_previous = is_within_max_age("date", "previous_date", max_age)
    deltas = leaf_changes(
        with_adjacent_observations(daily.filter(period.contains())),
        build_basket(products, leaves),
        entered=indicator(~has_valid_previous),
        lapsing=indicator(~is_within_max_age("next_date", "date", max_age)),
        log_step=F.when(
            has_valid_previous, log_ratio(F.col("price"), F.col("previous_price"))
        ),
    )
    return (
        aggregate_leaf_daily_totals(filter_to_basket(deltas), leaves, period)
        .withColumn(
            "pairs",
            _lagged_cumulative_sum("entered")
            - _lagged_cumulative_sum("lapsing", max_age + 1),
        )
        .withColumn("link", _jevons("log_step", "pairs"))
        .select("category_id", "date", "weight", "pairs", "link")
    )


def outlier_filtered_links(
    daily: DataFrame,
    products: DataFrame,
    leaves: DataFrame,
    period: Period,
    max_factor: int = MAX_DAILY_FACTOR,
) -> DataFrame:
    """Compute each leaf's daily link, excluding pairs that differ by a factor above ``max_factor``."""
    price = F.col("price")
    previous = F.col("previous_price")
    is_outlier = (price > previous * max_factor) | (previous > price * max_factor)
    deltas = leaf_changes(
        with_adjacent_observations(daily.filter(period.contains())),
        build_basket(products, leaves),
        entered=indicator(previous.isNull()),
        excluded=indicator(is_outlier),
        log_step=F.when(~is_outlier, log_ratio(price, previous)),
    )
    return (
        aggregate_leaf_daily_totals(filter_to_basket(deltas), leaves, period)
        .withColumn("pairs", _lagged_cumulative_sum("entered") - F.col("excluded"))
        .withColumn("link", _jevons("log_step", "pairs"))
        .select("category_id", "date", "weight", "pairs", "excluded", "link")
    )
