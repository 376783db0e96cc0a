"""Test the indices computed from running totals against a day-by-day reference implementation."""

from __future__ import annotations

from datetime import timedelta
from math import prod

import pyarrow as pa
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from pricetide import Period
from pricetide.operators.headline import HeadlineRules, headline_series
from pricetide.operators.panel import daily_prices
from tests.comparing import assert_rows
from tests.datasets import START

PERIOD = Period(START, START + timedelta(5))
WEIGHTS = {1: 0.7, 2: 0.2, 3: None}
# (product_id, category_id). Product 1 is duplicated, 2 is in two leaf categories, and 5 is in none.
LISTINGS = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 2), (4, 3), (5, 9)]

quotes_in_load_order = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.sampled_from([START, START - timedelta(1), *PERIOD.days()]),
        st.sampled_from([10.0, 10.0, 11.5, 7.25, 30.0, 0.0, -2.0, None]),
    ),
    min_size=12,
    max_size=40,
)
headline_rules = st.builds(
    HeadlineRules,
    normalize=st.booleans(),
    digits=st.none(),
    missing_day=st.sampled_from(["null", "carry"]),
)


def compute_weighted_price_ratio(
    base_prices: dict, current_prices: dict, rules: HeadlineRules
) -> float | None:
    weighted_sum = 0.0
    covered_weight = 0.0
    has_index = False
    for leaf, weight in WEIGHTS.items():
        ratios = [
            current_prices[product] / base_prices[product]
            for product, category in LISTINGS
            if category == leaf
            and base_prices.get(product, 0) > 0
            and current_prices[product] >= 0
        ]
        if ratios:
            weighted_sum += (weight or 0) * prod(ratios) ** (1 / len(ratios))
            covered_weight = covered_weight + (weight or 0)
            has_index = True
    if rules.normalize:
        return weighted_sum / covered_weight if covered_weight else None
    return weighted_sum if has_index else None


def expected_headline_series(quotes: list[tuple], rules: HeadlineRules):
    base_prices = None
    current_prices = {}
    was_priced = False
    level = 1.0
    for day in PERIOD.days():
        first_prices = {
            p: price
            for p, quote_date, price in reversed(quotes)
            if quote_date == day and price is not None
        }
        previous_prices = current_prices
        current_prices = current_prices | first_prices
        base_prices = current_prices if base_prices is None else base_prices
        is_priced = bool(first_prices) or rules.missing_day == "carry"
        fixed_cpi = (
            compute_weighted_price_ratio(base_prices, current_prices, rules)
            if is_priced
            else None
        )
        link = (
            compute_weighted_price_ratio(previous_prices, current_prices, rules)
            if is_priced and was_priced
            else None
        )
        level = level if link is None else level * link
        was_priced = is_priced
        yield day, fixed_cpi, link, None if link is None else level


def run_headline_series(
    spark, quotes: list[tuple], rules: HeadlineRules, num_partitions: int = 1
):
    rows = [(row_id, *quote) for row_id, quote in enumerate(quotes)]
    schema = "row_id bigint, product_id bigint, date date, price double"
    prices = spark.createDataFrame(rows[::-1], schema).repartition(num_partitions)
    products = spark.createDataFrame(LISTINGS, "product_id bigint, category_id bigint")
    leaves = pa.table({"category_id": list(WEIGHTS), "weight": list(WEIGHTS.values())})
    daily = daily_prices(prices)
    return headline_series(
        daily, products, spark.createDataFrame(leaves), PERIOD, rules
    )


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate])
@given(quotes=quotes_in_load_order, rules=headline_rules, partitions=st.integers(1, 4))
def test_headline_series_matches_reference(spark, quotes, rules, partitions):
    assert_rows(
        run_headline_series(spark, quotes, rules, partitions),
        expected_headline_series(quotes, rules),
    )


def test_fixed_cpi_equals_covered_weight_for_constant_prices(spark):
    quotes = [(product, day, 4.2) for product in range(1, 6) for day in PERIOD.days()]
    series = run_headline_series(spark, quotes, HeadlineRules())
    assert_rows(series.select("fixed_cpi").distinct(), [(0.9,)])
