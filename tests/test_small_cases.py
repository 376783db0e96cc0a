"""Test jobs on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from pricetide import Period
from pricetide.plans import catalogue, indices, loading, monthly, taxonomy, weights
from tests.comparing import assert_rows, column, get_latest_version
from tests.datasets import ARRIVAL_TIME, START, write_tables

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))
CATEGORY_TREE = [
    (9, "all", Decimal(1), 2, None),
    (1, "apples", Decimal("0.5"), 3, 9),
    (2, "pears", Decimal("0.3"), 3, 9),
    (3, "shirts", Decimal("0.2"), 3, 9),
]
ONE_PRODUCT_PER_LEAF = [(leaf, leaf, None, None) for leaf in (1, 2, 3)]


def write_quote_tables(
    directory: Path, quotes: list[tuple], products=ONE_PRODUCT_PER_LEAF, **extra_tables
) -> str:
    """Write input tables from ``(product_id, day, price)`` quotes, each with a sales volume of 1."""
    prices = [
        (row_id, day, product_id, 0, None, Decimal(price), 1)
        for row_id, (product_id, day, price) in enumerate(quotes)
    ]
    return write_tables(
        directory,
        prices=prices,
        products=products,
        categories=CATEGORY_TREE,
        **extra_tables,
    )


def test_core_inflation_is_robust_to_single_outlier(spark, tmp_path):
    quotes = [
        *((n, JANUARY, 10) for n in (1, 2, 3)),
        (2, FEBRUARY, 11),
        (3, FEBRUARY, 20),
    ]
    period = Period(JANUARY, date(2026, 2, 28))
    result = monthly.core_inflation(
        spark, write_quote_tables(tmp_path, quotes), period=period
    )
    assert_rows(result, [(FEBRUARY, 0.5 + 0.33 + 0.4, 1.0, (0.4 + 0.33 + 0.2) / 0.8)])


def test_seasonal_adjustment_removes_recurring_december_spike(spark, tmp_path):
    december_quotes = [(1, date(year, 12, 1), 2) for year in (2025, 2026, 2027)]
    january_quotes = [(1, date(year, 1, 1), 1) for year in (2026, 2027, 2028)]
    data_dir = write_quote_tables(
        tmp_path, [(1, START, 1), *december_quotes, *january_quotes]
    )
    rows = (
        monthly.seasonally_adjusted_index(spark, data_dir)
        .filter("category_id = 1")
        .collect()
    )
    trend = [row.trend for row in sorted(rows)]
    assert trend == pytest.approx([None] * 6 + [13 / 12] * 25 + [None] * 6)
    for row in rows:
        assert row.seasonal_factor == pytest.approx(
            (24 if row.month.month == 12 else 12) / 13
        )
        assert row.adjusted_level == pytest.approx(13 / 12)


def test_geks_averages_all_link_months_and_rolling_geks_has_no_lookahead(
    spark, tmp_path
):
    # The bilateral indices are 4 from January to either month, and 2 from February to March.
    quotes = [
        (1, JANUARY, 1),
        (1, FEBRUARY, 2),
        (1, MARCH, 4),
        (2, JANUARY, 1),
        (2, FEBRUARY, 8),
    ]
    data_dir = write_quote_tables(
        tmp_path, quotes, [(1, 1, None, None), (2, 1, None, None)]
    )
    levels = {
        JANUARY: 1,
        FEBRUARY: (4 * 4 * 2) ** (1 / 3),
        MARCH: (4 * 8 * 4) ** (1 / 3),
    }
    assert_rows(
        monthly.geks_index(spark, data_dir),
        [(1, month, 3, level) for month, level in levels.items()],
    )
    rolling_levels = column(
        monthly.rolling_geks_index(spark, data_dir), "index_level", "month"
    )
    assert rolling_levels == pytest.approx([1, 4, 4 * (1 * 2 * 2) ** (1 / 3)])


def test_smaller_pack_at_same_price_increases_unit_price(spark, tmp_path):
    products = [(1, 1, None, None), (2, 1, None, 1), (3, 1, None, 2)]
    packs = [
        (1, 1, 500, "g"),
        (2, 2, Decimal("0.4"), " KG"),
        (3, 2, 0, "g"),
        (4, 3, 1, "piece"),
    ]
    quotes = [(1, JANUARY, 10), (2, FEBRUARY, 10), (3, MARCH, 15)]
    data_dir = write_quote_tables(tmp_path, quotes, products, product_packs=packs)
    series_df = indices.unit_price_index(spark, data_dir, period=Period(JANUARY, MARCH))
    increased_level = 0.5 * 500 / 400 + 0.5
    expected = [
        (JANUARY, 1, 1),
        (FEBRUARY, increased_level, 1),
        (MARCH, increased_level, 1),
    ]
    assert_rows(series_df.filter("day(date) = 1"), expected)
    expected_jumps = [(2, 1, FEBRUARY, 31, 10, 10, 1.0), (3, 2, MARCH, 28, 10, 15, 1.5)]
    assert_rows(catalogue.relaunch_price_jumps(spark, data_dir), expected_jumps)


def test_equal_weights_sum_to_one_after_rounding(spark, tmp_path):
    quotes = [
        (3, JANUARY, 2),
        (3, JANUARY, 99),
        (2, JANUARY, 1),
        (2, MARCH, 1),
        (1, MARCH, 2),
    ]
    result = weights.expenditure_weights(
        spark, write_quote_tables(tmp_path, quotes), output=str(tmp_path)
    )
    leaf_weights = [
        (2026, n, 3, 2, Decimal("0.3334" if n == 1 else "0.3333")) for n in (1, 2, 3)
    ]
    assert_rows(result, [*leaf_weights, (2026, 9, 2, 6, 1)])
    assert get_latest_version(spark, tmp_path / "expenditure_weights").notes == {
        "rows": 4
    }


def test_taxonomy_is_compared_with_previous_non_empty_edition(spark, tmp_path):
    texts = [
        "大米(3)  千克  11010100\n面粉(2)  千克  11010200",
        "无代码",
        "玉米  千克  11010300\n大米(4)  千克  11010100",
    ]
    data_dir = write_tables(
        tmp_path, taxonomy_docs=[(n, 7, text) for n, text in enumerate(texts)]
    )
    expected = [
        (2, "1101010000", 7, 0, "changed", "大米", "大米", 3, 4),
        (2, "1101020000", 7, 0, "removed", "面粉", None, 2, None),
        (2, "1101030000", 7, 0, "added", None, "玉米", None, 0),
    ]
    assert_rows(taxonomy.taxonomy_changes(spark, data_dir), expected)


def test_feed_lines_are_screened_at_full_precision_and_counted(spark, tmp_path):
    expected_verdicts = {
        "20": "ok",
        f"20.{'0' * 18}1": "suspect",
        f"20.{'0' * 60}": "ok",
        f" 5.{'0' * 60}1 ": "ok",
        f"4.{'9' * 60}": "suspect",
        "9" * 40: "suspect",
    }
    lines = [
        (drop_id, "a.csv", ARRIVAL_TIME, "1", "1", None, price, "2026-03-01")
        for drop_id, price in enumerate([*expected_verdicts, "free"])
    ]
    data_dir = write_quote_tables(tmp_path, [(1, JANUARY, 10)], price_drops=lines)
    screened_df = loading.screen_price_drops(spark, data_dir)
    assert column(screened_df, "verdict", "drop_id") == list(expected_verdicts.values())
    loading.clean_prices(spark, data_dir, output=str(tmp_path))
    assert get_latest_version(spark, tmp_path / "clean_prices").notes == {
        "rows": len(expected_verdicts)
    }
