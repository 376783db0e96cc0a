"""Input loaders shared by the jobs."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import elementary
from pricetide.operators.categories import LEAF_RULES
from pricetide.operators.panel import positive_daily_prices
from pricetide.period import Period
from pricetide.sources.delivery import FileKind
from pricetide.sources.files import list_files, unpack_files
from pricetide.sources.storage import create_temp_folder
from pricetide.sources.tables import (
    scan_categories,
    scan_prices,
    scan_products,
    scan_whole_files,
)


def load_products_and_leaves(
    spark: SparkSession, data_dir: str, leaf_rule: str = "level"
) -> tuple[DataFrame, DataFrame]:
    return scan_products(spark, data_dir), LEAF_RULES[leaf_rule](
        scan_categories(spark, data_dir)
    )


def load_positive_daily_prices(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the first positive price per product and day."""
    return positive_daily_prices(scan_prices(spark, data_dir, period))


def load_leaf_levels(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Return each leaf category's weight, daily link and chained level."""
    daily = load_positive_daily_prices(spark, data_dir, period)
    return elementary.category_chain(
        daily, *load_products_and_leaves(spark, data_dir), period
    )


def load_delivery_manifest(
    spark: SparkSession, data_dir: str, delivery: str | None, *kinds: FileKind
) -> DataFrame:
    """Return a delivery's materialized file manifest, optionally filtered to ``kinds``.

    If no ``delivery`` folder is given, ``source_files`` is first unpacked to a temporary folder.
    """

    def filter_by_kind(files: DataFrame) -> DataFrame:
        return (
            files.filter(reduce(or_, (kind.owns() for kind in kinds)))
            if kinds
            else files
        )

    folder = delivery or create_temp_folder(spark, "delivery")
    if not delivery:
        unpack_files(
            filter_by_kind(scan_whole_files(spark, data_dir, "source_files")), folder
        )
    subfolders = sorted({kind.folder for kind in kinds})
    return filter_by_kind(list_files(spark, folder, subfolders, unpacked=not delivery))
