"""Tests on a worked example of four products over six days, small enough to check by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from math import log, sqrt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pricetide import Period
from pricetide.operators.categories import leaves_by_level
from pricetide.operators.headline import HeadlineRules, headline_series
from pricetide.operators.panel import daily_prices
from pricetide.operators.series import cumulative_product, drop_null_index
from pricetide.plans import indices, panel, quality, weights
from pricetide.sources.tables import scan_categories, scan_prices, scan_products
from tests.comparing import assert_rows, column, list_latest_files, get_latest_version
from tests.datasets import write_tables


def day(day_of_month: int) -> date:
    return date(2025, 1, day_of_month)


PERIOD = Period(day(1), day(6))
CATEGORIES = [
    (1, "Food", Decimal("0.8"), 1, -1),
    (2, "Clothing", Decimal("0.2"), 1, None),
    (11, "Fruit", Decimal("0.8"), 2, 1),
    (21, "Tops", Decimal("0.2"), 2, 2),
    (111, "Apples", Decimal("0.5"), 3, 11),
    (112, "Pears", Decimal("0.3"), 3, 11),
    (211, "Shirts", Decimal("0.2"), 3, 21),
]
LISTINGS = [(1, 111), (2, 111), (3, 112), (4, 211)]
# (product, day, price) in load order. Day 4 has no prices, and product 4 first appears on day 2.
QUOTES = [
    *[(1, 1, "10"), (1, 2, "11"), (1, 5, "12.1")],
    *[(2, 1, "20"), (2, 3, "18"), (2, 5, "22")],
    *[(3, 1, "5"), (3, 2, "5.5"), (3, 2, "6"), (3, 5, "6"), (3, 6, "6.6")],
    *[(4, 2, "100"), (4, 3, "110"), (4, 5, "99")],
]
EXPECTED_FIXED_BASE = [0.8, 0.8544, 0.8275, None, 0.9368, 0.9728]
EXPECTED_FIXED_BASE_FORWARD_FILLED = [0.8, 0.8544, 0.8275, 0.8275, 0.9368, 0.9728]


@pytest.fixture
def tables(tmp_path):
    def write(
        quotes=QUOTES, listings=LISTINGS, categories=CATEGORIES, **extra_tables
    ) -> str:
        prices = [
            (row_id, day(day_of_month), product_id, 0, None, Decimal(price), 1)
            for row_id, (product_id, day_of_month, price) in enumerate(quotes)
        ]
        products = [(*listing, None, None) for listing in listings]
        rows_by_table = {
            "prices": prices,
            "products": products,
            "categories": categories,
        }
        return write_tables(tmp_path / "in", **rows_by_table, **extra_tables)

    return write


def series(spark, data_dir: str, **rules) -> dict[str, list]:
    result = headline_series(
        daily_prices(scan_prices(spark, data_dir)),
        scan_products(spark, data_dir),
        leaves_by_level(scan_categories(spark, data_dir)),
        PERIOD,
        rules=HeadlineRules(**rules),
    )
    return result.toArrow().sort_by("date").to_pydict()


def test_missing_day_yields_null_index_and_two_null_links(spark, tables):
    result = series(spark, tables())
    assert result["fixed_cpi"] == EXPECTED_FIXED_BASE
    assert result["link"] == [None, 0.8544, 0.9943, None, None, 1.03]
    expected_chained = [None, 0.8544, 0.84952992, None, None, 0.87501582]
    assert result["chained_cpi"] == pytest.approx(expected_chained)


def test_missing_day_is_forward_filled_in_carry_mode(spark, tables):
    result = series(spark, tables(), missing_day="carry")
    assert result["fixed_cpi"] == EXPECTED_FIXED_BASE_FORWARD_FILLED
    assert result["link"] == [None, 0.8544, 0.9943, 1.0, 1.087, 1.03]
    assert result["chained_cpi"][-1] == pytest.approx(0.95114219)


def test_missing_day_raises_in_error_mode(spark, tables):
    with pytest.raises(PySparkException, match="nothing was priced on 2025-01-04"):
        series(spark, tables(), missing_day="error")


def test_day_with_only_unlisted_product_is_not_missing(spark, tables):
    assert (
        series(spark, tables([*QUOTES, (9, 4, "1")]))["fixed_cpi"]
        == EXPECTED_FIXED_BASE_FORWARD_FILLED
    )


def test_normalize_divides_by_covered_weight(spark, tables):
    result = series(spark, tables(), normalize=True)
    assert result["fixed_cpi"] == [1.0, 1.068, 1.0344, None, 1.1711, 1.2161]


def test_rounding_can_be_disabled(spark, tables):
    day2_cpi = series(spark, tables(), digits=None)["fixed_cpi"][1]
    assert day2_cpi == pytest.approx(0.5 * sqrt(1.1) + 0.3 * 1.1, abs=1e-12)


@pytest.mark.parametrize(("price", "expected"), [("0", 0.33), ("-1", 0.83)])
def test_zero_price_zeroes_leaf_index_and_negative_price_is_skipped(
    spark, tables, price, expected
):
    fixed_cpi = series(spark, tables([(1, 2, price), *QUOTES]))["fixed_cpi"]
    assert (fixed_cpi[1], fixed_cpi[4:]) == (expected, EXPECTED_FIXED_BASE[4:])


def test_products_in_non_leaf_categories_are_excluded(spark, tables):
    data_dir = tables([*QUOTES, (5, 1, "1"), (5, 2, "9")], [*LISTINGS, (5, 11)])
    assert series(spark, data_dir)["fixed_cpi"] == EXPECTED_FIXED_BASE


def test_index_is_invariant_to_product_price_scale(spark, tables):
    scaled_quotes = [
        (p, n, Decimal(price) * (2 if p == 2 else 1)) for p, n, price in QUOTES
    ]
    assert series(spark, tables(scaled_quotes))["fixed_cpi"] == EXPECTED_FIXED_BASE


def test_supports_string_ids_double_prices_and_missing_load_order(spark, tables):
    data_dir = tables()
    prices_df = scan_prices(spark, data_dir).selectExpr(
        "string(product_id)", "date", "double(price)"
    )
    prices_df = prices_df.union(
        prices_df.withColumns({"date": F.lit(day(4)), "price": F.lit(float("nan"))})
    )
    products_df = scan_products(spark, data_dir)
    products_df = products_df.selectExpr("string(product_id)", "string(category_id)")
    leaves_df = leaves_by_level(scan_categories(spark, data_dir))
    leaves_df = leaves_df.selectExpr("string(category_id)", "double(weight)")
    result = headline_series(
        daily_prices(prices_df, order=["price"]), products_df, leaves_df, PERIOD
    )
    assert column(result, "fixed_cpi") == EXPECTED_FIXED_BASE


def test_category_chained_index_chains_before_aggregating(spark, tables):
    levels = column(
        indices.category_chained_index(spark, tables(), period=PERIOD), "cpi"
    )
    assert levels == pytest.approx(
        [1.0, 1.054404, 1.047494, 1.047494, 1.134845, 1.170845]
    )


@pytest.mark.parametrize(("end", "expected"), [(2, 0.91), (5, 0.936845), (4, None)])
def test_two_period_index_uses_max_price_without_forward_fill(
    spark, tables, end, expected
):
    result = indices.two_period_index(spark, tables(), period=Period(day(1), day(end)))
    assert [row.cpi for row in result.collect()] == pytest.approx([expected])


def test_links_are_multiplied_in_date_order(spark):
    links = [None, 1.0001, 1.0001, 1.0, 1.0001, 1.0002, 0.9999]
    reversed_rows = [(day(n + 1), link) for n, link in enumerate(links)][::-1]
    links_df = spark.createDataFrame(reversed_rows, "date date, cpi double")
    levels = column(
        drop_null_index(links_df).withColumn("level", cumulative_product("cpi")),
        "level",
    )
    assert levels[-1] == 1.0001 * 1.0001 * 1.0 * 1.0001 * 1.0002 * 0.9999


def test_each_series_is_written_to_single_sorted_csv(spark, tables, tmp_path):
    indices.chained_index(spark, tables(), period=PERIOD, output=str(tmp_path))
    (links_file,) = list_latest_files(spark, tmp_path / "chained_index", "links/*.csv")
    (chained_file,) = list_latest_files(
        spark, tmp_path / "chained_index", "chained/*.csv"
    )
    assert links_file.read_text().splitlines()[:3] == [
        "date,cpi",
        "2025-01-01,",
        "2025-01-02,0.8544",
    ]
    assert chained_file.read_text().splitlines()[:2] == [
        "date,cpi",
        "2025-01-02,0.8544",
    ]


def test_invalid_weight_sum_warns_and_still_computes_index(spark, tables, caplog):
    data_dir = tables(
        categories=[*CATEGORIES[:-1], (211, "Shirts", Decimal("0.1"), 3, 21)]
    )
    assert (
        column(indices.fixed_base_index(spark, data_dir, period=PERIOD), "cpi")
        == EXPECTED_FIXED_BASE
    )
    assert "sum to 0.9000" in caplog.text


def test_base_date_can_be_unpriced_and_outside_period(spark, tables, tmp_path):
    result = indices.price_index(
        spark,
        tables(),
        algorithm=["fixed", "chain"],
        period=Period(day(2), day(3)),
        base_date=day(4),
        output=str(tmp_path),
    )
    assert column(result.filter("algorithm = 'fixed'"), "cpi") == [0.9818, 1.0]
    assert column(result.filter("algorithm = 'chain'"), "cpi") == [None, 1.02]
    violations = get_latest_version(spark, tmp_path / "price_index").notes["violations"]
    assert violations == {
        "prices_duplicate_key": 1,
        "prices_unknown_category": len(QUOTES),
    }


def test_invalid_inputs_fail_fast(spark, tables, tmp_path):
    with pytest.raises(ValueError, match="unknown algorithm"):
        indices.price_index(spark, "nowhere", algorithm="paasche")
    with pytest.raises(ValueError, match="reversed range"):
        Period(day(2), day(1))
    with pytest.raises(ValueError, match="missing_day"):
        HeadlineRules(missing_day="skip")
    missing_price_df = spark.read.parquet(f"{tables()}/prices.parquet").drop("price")
    missing_price_df.write.parquet(str(tmp_path / "prices.parquet"))
    with pytest.raises(ValueError, match=r"prices lacks the column\(s\) price"):
        indices.price_index(spark, str(tmp_path))


def test_unused_columns_are_optional(spark, tables, tmp_path):
    data_dir = tables()
    for table in ("prices", "products", "categories"):
        df = spark.read.parquet(f"{data_dir}/{table}.parquet").drop(
            "sales_volume", "replaces_id"
        )
        df.write.parquet(str(tmp_path / f"{table}.parquet"))
    options = {"algorithm": "fixed", "period": PERIOD, "base_date": day(1)}
    assert (
        column(indices.price_index(spark, str(tmp_path), **options), "cpi")
        == EXPECTED_FIXED_BASE
    )


def test_catalog_tables_produce_same_series(spark, tables, tmp_path):
    data_dir = tables()
    quotes_df = scan_prices(spark, data_dir).select("price", "date", "product_id")
    quotes_df.union(quotes_df).write.saveAsTable("shop_prices", "orc")
    scan_products(spark, data_dir).write.saveAsTable("shop_products")
    scan_categories(spark, data_dir).drop("category_name").write.saveAsTable(
        "shop_tree"
    )
    table_names = {
        "prices": "shop_prices",
        "products": "shop_products",
        "categories": "shop_tree",
    }

    result = indices.catalog_to_index(
        spark, **table_names, period=PERIOD, output=str(tmp_path)
    )
    assert column(result, "fixed_cpi") == EXPECTED_FIXED_BASE
    assert column(result, "link") == [None, 0.8544, 0.9943, None, None, 1.03]
    assert len(list_latest_files(spark, tmp_path / "catalog_to_index", "*/*.csv")) == 3
    with pytest.raises(ValueError, match="no table absent"):
        indices.catalog_to_index(spark, **table_names | {"products": "absent"})
    with pytest.raises(ValueError, match=r"shop_tree lacks the column\(s\) product_id"):
        indices.catalog_to_index(spark, **table_names | {"products": "shop_tree"})


def test_category_without_children_is_leaf_in_ragged_hierarchy(spark, tables, caplog):
    bread_category = (12, "Bread", Decimal("0.1"), 2, 1)
    quotes = [*QUOTES, (5, 1, "1"), (5, 2, "2")]
    data_dir = tables(quotes, [*LISTINGS, (5, 12)], [*CATEGORIES, bread_category])
    result = indices.fixed_base_index_structural(spark, data_dir, period=PERIOD)
    assert column(result, "cpi") == [0.9, 1.0544, 1.0275, None, 1.1368, 1.1728]
    quality.leaf_weight_check(spark, data_dir)
    assert caplog.messages == ["leaf weights by structure sum to 1.1000, not 1"]


def test_coverage_counts_quoted_and_forward_filled_products(spark, tables):
    extended_period = Period(day(1), date(2025, 2, 6))
    rows = sorted(
        quality.daily_coverage(spark, tables(), period=extended_period).collect()
    )
    assert [(*row[1:5], float(row.quoted_weight)) for row in rows[:6]] == [
        (3, 3, 0, 0, 0.8),
        (4, 3, 1, 0, 1.0),
        (2, 2, 2, 0, 0.7),
        (0, 0, 4, 0, 0.0),
        (4, 4, 0, 0, 1.0),
        (1, 1, 3, 0, 0.3),
    ]
    # Quotes from 5 January are 31 days old on 5 February.
    assert [row.stale_products for row in rows[-3:]] == [0, 3, 4]


def test_stale_prices_are_excluded_from_pairs(spark, tables):
    result = indices.stale_limited_index(spark, tables(), period=PERIOD, max_age=1)
    assert column(result, "pairs") == [0, 3, 4, 2, 2, 4]
    day2_link = (0.5 * sqrt(1.1) + 0.33) / 0.8
    day3_link = 0.5 * sqrt(0.9) + 0.3 + 0.22
    day5_link = (0.5 * 22 / 18 + 0.18) / 0.7
    assert column(result, "link") == pytest.approx(
        [None, day2_link, day3_link, 1, day5_link, 1.03]
    )
    assert column(result, "cpi")[-1] == pytest.approx(
        day2_link * day3_link * day5_link * 1.03
    )


def test_second_day_price_pairs_and_ranked_contributors(spark, tables):
    data_dir = tables()
    two_day_period = Period(day(1), day(2))
    pairs_df = panel.consecutive_day_pairs(spark, data_dir, period=two_day_period).drop(
        "date", "listings"
    )
    assert_rows(
        pairs_df, [(111, 1, 10, 11), (111, 2, 20, 20), (112, 3, 5, Decimal("5.5"))]
    )
    contributors_df = indices.link_contributors(spark, data_dir, period=two_day_period)
    expected = [(1, 3, 0.3 * log(1.1)), (2, 1, 0.5 * log(1.1) / 2)]
    assert_rows(contributors_df.select("place", "product_id", "effect"), expected)


def test_rebased_index_averages_100_over_base_period(spark, tables):
    result = indices.rebased_index(
        spark, tables(), period=PERIOD, base=Period(day(1), day(2))
    )
    expected_points = [100 * price / 5.25 for price in (5, 5.5, 5.5, 5.5, 6, 6.6)]
    assert column(result.filter("category_id = 112"), "points") == pytest.approx(
        expected_points
    )
    with pytest.raises(ValueError, match="does not cover the base"):
        indices.rebased_index(
            spark, tables(), period=PERIOD, base=Period(day(6), day(7))
        )


def test_table_counts_match_input_data(spark, tables):
    counts = {"all_nodes": 7, "leaf_nodes": 3, "product_rows": 4, "price_rows": 14}
    expected = counts | {"raw_lines": 0, "clean_lines": 0}
    assert dict(quality.table_counts(spark, tables()).collect()) == expected


def test_reweighted_index_is_continuous_across_weight_changes(spark, tables):
    # Only pears are weighted at first. From day 5, shirts get equal weight (9, corrected to 1).
    weight_history = [
        (1, 112, date(2024, 1, 1), 1),
        (2, 211, day(5), 9),
        (3, 211, day(5), 1),
    ]
    result = weights.reweighted_index(
        spark, tables(category_weights=weight_history), period=PERIOD
    )
    assert column(result, "link_date") == [day(1)] * 4 + [day(4)] * 2
    assert column(result, "total_weight") == [1, 1, 1, 1, 2, 2]
    assert column(result, "cpi") == pytest.approx([1, 1.1, 1.1, 1.1, 1.095, 1.155])
