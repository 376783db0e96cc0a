"""Estimation jobs: sketch-based price history statistics and index sampling errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import sampling, sketches
from pricetide.operators.two_period import positive_ratios
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import load_products_and_leaves
from pricetide.plans.outputs import output_folder, save_table
from pricetide.sources.storage import materialize
from pricetide.sources.tables import scan_prices


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly price quantiles per category for use as plausibility thresholds."""
    return sketches.price_quantiles(scan_prices(spark, data_dir))


def approx_priced_products(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct priced product counts per category, by month and over the trailing year.

    Monthly sketches are persisted so longer periods can be queried without rescanning the prices.
    """
    sketches_df = sketches.product_sketches(scan_prices(spark, data_dir))
    return sketches.priced_products(
        save_table(sketches_df, output_folder(spark, output, "sketches"))
    )


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products in each category by quote count."""
    return sketches.hot_products(scan_prices(spark, data_dir))


def _load_ratios_and_leaves(
    spark: SparkSession, data_dir: str, period: Period
) -> tuple[DataFrame, DataFrame]:
    products_df, leaves_df = load_products_and_leaves(spark, data_dir)
    ratios_df = positive_ratios(
        scan_prices(spark, data_dir), products_df, leaves_df, period
    )
    return materialize(ratios_df, "price-ratios"), leaves_df


def sampled_basket_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Estimate each leaf's two-period index from a persisted random sample of its products."""
    ratios_df, _ = _load_ratios_and_leaves(spark, data_dir, period)
    sample_df = save_table(
        sampling.sample_basket(ratios_df), output_folder(spark, output, "sample")
    )
    return sampling.sample_estimates(ratios_df, sample_df)


def bootstrap_index_interval(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Estimate the two-period index's standard error and 95% interval by bootstrapping products."""
    return sampling.bootstrap_interval(
        *_load_ratios_and_leaves(spark, data_dir, period)
    )
