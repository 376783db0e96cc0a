"""Jobs that process saved index link files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.series import chain_link_series
from pricetide.sources.series_files import parse_index_series
from pricetide.sources.tables import scan_table


def read_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse saved series into typed rows for charts and reports, dropping days with no value."""
    return parse_index_series(scan_table(spark, data_dir, "saved_links"))


def chain_saved_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain each saved link series into levels, with moving averages and year-on-year ratios."""
    return chain_link_series(read_index_series(spark, data_dir))
