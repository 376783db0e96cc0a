"""Jobs that derive category weights from expenditure and apply time-varying weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import weights
from pricetide.operators.categories import build_category_closure, leaves_by_level
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import load_leaf_levels, load_products_and_leaves
from pricetide.plans.outputs import output_folder, save_table
from pricetide.sources.tables import scan_table, scan_categories, scan_prices


def expenditure_weights(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute and save annual expenditure weights, used to review or update the basket."""
    categories = scan_categories(spark, data_dir)
    products, leaves = load_products_and_leaves(spark, data_dir)
    ancestors = build_category_closure(categories)
    spending = weights.yearly_spending(
        scan_prices(spark, data_dir), products, leaves, ancestors
    )
    folder = output_folder(spark, output, "expenditure_weights")
    return save_table(weights.spending_weights(spending, categories), folder)


def reweighted_index(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Chain-link the daily index across weight changes, without level shifts or revisions."""
    leaves = leaves_by_level(scan_categories(spark, data_dir))
    weight_history = scan_table(spark, data_dir, "category_weights")
    return weights.reweighted_index(
        load_leaf_levels(spark, data_dir, period), weight_history, leaves, period
    )
