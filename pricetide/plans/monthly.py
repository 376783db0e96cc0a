"""Jobs that report monthly inflation and compute monthly category indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import bilateral, inflation, multilateral
from pricetide.operators.panel import monthly_prices, monthly_sales
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import (
    load_leaf_levels,
    load_positive_daily_prices,
    load_products_and_leaves,
)
from pricetide.sources.tables import scan_prices


def _load_price_panel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return monthly_prices(
        load_positive_daily_prices(spark, data_dir)
    ), *load_products_and_leaves(spark, data_dir)


def _load_sales_panel(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return monthly_sales(scan_prices(spark, data_dir)), *load_products_and_leaves(
        spark, data_dir
    )


def monthly_inflation(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Report the monthly index and its monthly and yearly change, overall and by leaf."""
    return inflation.monthly_inflation(
        load_leaf_levels(spark, data_dir, period), period
    )


def category_contributions(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Decompose each monthly change in the overall index into leaf contributions."""
    return inflation.category_contributions(load_leaf_levels(spark, data_dir, period))


def core_inflation(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Measure core inflation using the weighted median and trimmed mean of leaf changes."""
    return inflation.core_inflation(load_leaf_levels(spark, data_dir, period), period)


def seasonally_adjusted_index(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Remove annual seasonality from each leaf's monthly index."""
    return inflation.seasonally_adjusted(load_leaf_levels(spark, data_dir, period))


def elementary_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Jevons, Carli, harmonic and Dutot formulas, month on month."""
    return bilateral.compute_elementary_indices(*_load_price_panel(spark, data_dir))


def volume_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month leaf indices weighted by units sold."""
    return bilateral.compute_volume_weighted_indices(
        *_load_sales_panel(spark, data_dir)
    )


def imputed_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monthly prices from the leaf's price change instead of forward-filling."""
    return bilateral.impute_monthly_prices(*_load_price_panel(spark, data_dir))


def geks_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly GEKS leaf indices, comparing every pair of months to limit chain drift."""
    return multilateral.geks_index(*_load_price_panel(spark, data_dir))


def rolling_geks_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rolling GEKS leaf indices, limiting drift without revising past months."""
    return multilateral.rolling_geks_index(*_load_price_panel(spark, data_dir))


def time_product_dummy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly leaf indices by separating month effects from product effects."""
    return multilateral.time_product_dummy_index(*_load_price_panel(spark, data_dir))


def geary_khamis_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly leaf indices from prices and units sold, including unmatched products."""
    return multilateral.geary_khamis_index(*_load_sales_panel(spark, data_dir))
