"""Test sketch, sampling and bootstrap estimates against exact or reference results."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

import numpy as np
import pandas as pd
import pytest

from pricetide import INDEX_PERIOD
from pricetide.operators import sampling, sketches
from pricetide.operators.two_period import positive_ratios
from pricetide.plans import estimates
from pricetide.plans.inputs import load_products_and_leaves
from pricetide.plans.panel_sql import TWO_PERIOD_PRICES
from pricetide.plans.shared_sql import LEAF_PRODUCTS
from pricetide.sources.tables import scan_prices
from tests.comparing import assert_rows, run_sql, get_latest_version

POSITIVE_PRICES_SQL = """
SELECT category_id, date_trunc('month', price_date)::DATE AS month, product_id, price
FROM prices WHERE price > 0
"""
LOG_RATIOS_SQL = f"""
SELECT category_id, weight::DOUBLE AS weight, product_id, ln(ratio) AS log_ratio
FROM ({TWO_PERIOD_PRICES}) JOIN ({LEAF_PRODUCTS}) USING (product_id)
JOIN categories USING (category_id) WHERE ratio > 0
"""


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def index_by_key(table, *key_columns: str) -> dict[tuple, dict]:
    return {tuple(row[name] for name in key_columns): row for row in table.to_pylist()}


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    key_columns = ("category_id", "month")
    exact_sql = f"""
    SELECT category_id, month, list(price ORDER BY price) AS prices
    FROM ({POSITIVE_PRICES_SQL}) GROUP BY ALL
    """
    expected = index_by_key(run_sql(data_dir, exact_sql), *key_columns)
    actual = index_by_key(
        estimates.approx_price_quantiles(spark, data_dir).toArrow(), *key_columns
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        prices = expected[key]["prices"]
        assert row["quotes"] == len(prices)
        for name, quantile in sketches.QUANTILES.items():
            min_rank = prices.index(row[name]) + 1
            nearest_rank = np.clip(
                quantile * len(prices), min_rank, min_rank + prices.count(row[name]) - 1
            )
            assert abs(nearest_rank - quantile * len(prices)) <= 0.01 * len(prices) + 1


def test_approx_distinct_product_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
    WITH monthly AS (
        SELECT category_id, month, count(*) AS quotes, list(DISTINCT product_id) AS products
        FROM ({POSITIVE_PRICES_SQL}) GROUP BY ALL
    )
    SELECT category_id, month, quotes, len(products) AS month_products,
           list_unique(flatten(list(products) OVER (
               PARTITION BY category_id ORDER BY month RANGE INTERVAL 11 MONTHS PRECEDING
           ))) AS year_products
    FROM monthly
    """
    expected = index_by_key(
        run_sql(data_dir, exact_sql), "category_id", "month", "quotes"
    )
    actual = estimates.approx_priced_products(spark, data_dir).toArrow()
    actual = index_by_key(actual, "category_id", "month", "quotes")
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        for name in ("month_products", "year_products"):
            assert row[name] == pytest.approx(expected[key][name], rel=0.05, abs=1)


def test_heavy_hitters_include_frequent_and_exclude_rare_products(spark, data_dir):
    exact_sql = """
    SELECT category_id, product_id, count(*) AS quotes,
           sum(count(*)) OVER (PARTITION BY category_id)::BIGINT AS total
    FROM prices GROUP BY category_id, product_id
    """
    expected = index_by_key(run_sql(data_dir, exact_sql), "category_id", "product_id")
    actual = estimates.approx_hot_products(spark, data_dir).toArrow()
    actual = index_by_key(actual, "category_id", "product_id")
    assert {
        key for key, row in expected.items() if row["quotes"] >= 0.01 * row["total"]
    } <= set(actual)
    for key, row in actual.items():
        quote_count = expected[key]["quotes"]
        total = expected[key]["total"]
        assert row["category_quotes"] == total
        assert (
            abs(row["estimated_quotes"] - quote_count) <= 0.005 * total <= quote_count
        )


def test_saved_sample_estimates_each_leaf_index(spark, data_dir, tmp_path):
    result = estimates.sampled_basket_index(spark, data_dir, output=str(tmp_path))
    sample = spark.read.parquet(
        get_latest_version(spark, tmp_path / "sample").path
    ).toPandas()
    expected, num_out_of_tolerance = [], 0
    for category_id, leaf in (
        run_sql(data_dir, LOG_RATIOS_SQL).to_pandas().groupby("category_id")
    ):
        estimate = leaf.merge(sample).log_ratio.mean()
        log_ratios = leaf.log_ratio
        expected.append((category_id, len(leaf), min(50, len(leaf)), np.exp(estimate)))
        num_out_of_tolerance += (
            abs(estimate - log_ratios.mean())
            > 4 * log_ratios.std(ddof=0) / np.sqrt(50) + 1e-12
        )
    assert_rows(result, expected)
    assert num_out_of_tolerance <= ceil(0.05 * len(expected))


def test_sampling_and_bootstrap_are_independent_of_row_order(spark, medium_dir):
    products, leaves = load_products_and_leaves(spark, medium_dir)
    ratios = positive_ratios(
        scan_prices(spark, medium_dir), products, leaves, INDEX_PERIOD
    )
    ratios = spark.createDataFrame(ratios.toArrow())
    shuffled = ratios.repartition(5).sortWithinPartitions("ratio")
    assert_rows(
        sampling.sample_basket(shuffled, 3), sampling.sample_basket(ratios, 3).collect()
    )
    interval = sampling.bootstrap_interval(ratios, leaves).collect()
    assert_rows(sampling.bootstrap_interval(shuffled, leaves), interval)


def assert_matches_reference_bootstrap(row, ratios: pd.DataFrame) -> None:
    rng = np.random.default_rng(0)
    leaves = [leaf for _, leaf in ratios[ratios.weight > 0].groupby("category_id")]
    weights = [leaf.weight.iloc[0] for leaf in leaves]
    means = [
        rng.choice(leaf.log_ratio, (10_000, len(leaf))).mean(axis=1) for leaf in leaves
    ]
    resampled = np.average(np.exp(means), axis=0, weights=weights)

    observed = np.average(
        [np.exp(leaf.log_ratio.mean()) for leaf in leaves], weights=weights
    )
    assert row.cpi == pytest.approx(observed, rel=1e-9)
    assert row.std_error == pytest.approx(resampled.std(), rel=0.1)
    assert (
        np.quantile(resampled, 0.01) <= row.lower_bound <= np.quantile(resampled, 0.04)
    )
    assert (
        np.quantile(resampled, 0.96) <= row.upper_bound <= np.quantile(resampled, 0.99)
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_confidence_interval_matches_reference_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    (row,) = estimates.bootstrap_index_interval(spark, data_dir).collect()
    assert_matches_reference_bootstrap(
        row, run_sql(data_dir, LOG_RATIOS_SQL).to_pandas()
    )


def test_resampling_large_leaf_in_blocks_matches_reference_bootstrap(spark):
    log_ratios = np.sort(np.random.default_rng(1).normal(0.1, 0.3, 1500))
    ratios = pd.DataFrame(
        {
            "category_id": 1,
            "product_id": range(len(log_ratios)),
            "ratio": np.exp(log_ratios),
        }
    )
    leaves = spark.createDataFrame(
        [(1, Decimal(1))], "category_id bigint, weight decimal(8,4)"
    )
    row = sampling.bootstrap_interval(
        spark.createDataFrame(ratios), leaves, block_size=100
    ).first()
    assert_matches_reference_bootstrap(
        row, ratios.assign(weight=1.0, log_ratio=log_ratios)
    )


def test_single_product_blocks_match_reference_bootstrap(spark):
    log_ratios = np.random.default_rng(2).normal(0.1, 0.3, 40)
    ratios = pd.DataFrame(
        {
            "category_id": 1,
            "product_id": range(len(log_ratios)),
            "ratio": np.exp(log_ratios),
        }
    )
    leaves = spark.createDataFrame(
        [(1, Decimal(1))], "category_id bigint, weight decimal(8,4)"
    )
    row = sampling.bootstrap_interval(
        spark.createDataFrame(ratios), leaves, block_size=1
    ).first()
    assert_matches_reference_bootstrap(
        row, ratios.assign(weight=1.0, log_ratio=log_ratios)
    )


def test_block_draw_counts_follow_multinomial_distribution():
    boundaries = np.array([0, 1, 4, 5, 13])
    counts = np.diff(
        [
            sampling.count_draws_below(boundary, 13, 100_000, seed=3)
            for boundary in boundaries
        ],
        axis=0,
    )
    probs = np.diff(boundaries) / 13
    assert (counts.sum(axis=0) == 13).all()
    assert np.allclose(counts.mean(axis=1), 13 * probs, atol=0.03)
    assert np.allclose(
        np.cov(counts), 13 * (np.diag(probs) - np.outer(probs, probs)), atol=0.06
    )


def test_saved_hll_sketches_can_be_merged_across_periods(spark, small_dir, tmp_path):
    estimates.approx_priced_products(spark, small_dir, output=str(tmp_path))
    saved_sketches = spark.read.parquet(
        get_latest_version(spark, tmp_path / "sketches").path
    )
    estimate = saved_sketches.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch))"
    ).first()[0]
    exact_count = run_sql(
        small_dir, "SELECT DISTINCT product_id FROM prices WHERE price > 0"
    ).num_rows
    assert estimate == pytest.approx(exact_count, rel=0.02)


def test_confidence_interval_is_null_for_empty_input(spark, empty_dir):
    assert_rows(estimates.bootstrap_index_interval(spark, empty_dir), [(None,) * 4])
