"""Jobs that clean incoming collector lines and merge them into the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import cleaning, merging
from pricetide.plans.inputs import load_delivery_manifest, load_positive_daily_prices
from pricetide.plans.outputs import log_metrics, output_folder, output_path, save_table
from pricetide.session import run_concurrently, temporary_settings
from pricetide.sources.delivery import PRODUCT_LAYOUTS, filter_data_lines, read_products
from pricetide.sources.storage import materialize, observe_metrics, read_parquet
from pricetide.sources.stored_tables import DailyTable, collect_distinct_days
from pricetide.sources.tables import scan_table, scan_prices, scan_products

PRICE_TABLE_SCHEMA = (
    "product_id bigint, date date, category_id bigint, product_name string, "
    "price decimal(12,2), drop_id bigint, action string"
)
# Keep partitions small: each task sorts its prices, which take about 10x their disk size in memory.
MERGE_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}


def _counts_by(column: str, *values: str) -> dict[str, Column]:
    return {value: F.count_if(F.col(column) == value) for value in values}


def clean_prices(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Clean the raw collector lines into typed price rows and save them."""
    cleaned = cleaning.clean_prices(scan_table(spark, data_dir, "price_drops"))
    return save_table(cleaned, output_folder(spark, output, "clean_prices"))


def quarantine_price_drops(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save each rejected line with its reason and source, so that its collector can fix it."""
    rejected = cleaning.quarantine(scan_table(spark, data_dir, "price_drops"))
    counts = _counts_by("reason", *cleaning.REJECTION_REASONS)
    return save_table(rejected, output_folder(spark, output, "quarantine"), **counts)


def screen_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming prices that are over twice or under half the stored price as of their date."""
    raw_lines = scan_table(spark, data_dir, "price_drops")
    return merging.screen_lines(raw_lines, load_positive_daily_prices(spark, data_dir))


def price_table(spark: SparkSession, root: str) -> DailyTable:
    """Return the price table, keyed by product and day. ``action`` is from the day's last merge."""
    return DailyTable(spark, root, PRICE_TABLE_SCHEMA, by_month=True)


def upsert_prices(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected lines into the price table, rewriting only the affected days.

    The table is initialized from the price history on the first run.
    """
    table = price_table(spark, output_path(spark, output, "price_table"))

    def initialize_table() -> None:
        if not table.folder.has(0):
            history = merging.deduplicate_prices(scan_prices(spark, data_dir))
            table.replace_days(history.withColumn("action", F.lit("kept")))

    def stage_lines() -> tuple[DataFrame, int]:
        raw_lines = scan_table(spark, data_dir, "price_drops")
        lines, observation = observe_metrics(
            merging.filter_loadable_lines(raw_lines), lines=F.count("*")
        )
        return (
            materialize(lines, "price-lines"),
            raw_lines.count() - observation.get["lines"],
        )

    with temporary_settings(spark, MERGE_SETTINGS):
        _, (lines, rejected_count) = run_concurrently(
            spark, initialize_table, stage_lines
        )
        affected_days = collect_distinct_days(lines)
        updates = merging.get_latest_price_updates(lines)
        merged = merging.merge_prices(table.read(affected_days), updates, by_day=True)
        merged, observation = observe_metrics(
            merged, **_counts_by("action", "inserted", "updated")
        )
        version = table.replace_days(merged, affected_days)
    log_metrics(version, **observation.get, rejected=rejected_count)

    unchanged = table.read(table.days().difference(affected_days)).withColumn(
        "action", F.lit("kept")
    )
    return table.read(affected_days).unionByName(unchanged).drop("drop_id")


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert delivered product files into the product table, keeping one row per product.

    The first run starts from the ``products`` table; later runs start from the latest version.
    """
    table = output_folder(spark, output, "product_table")
    existing = merging.deduplicate_products(scan_products(spark, data_dir))
    if latest_version := table.latest():
        existing = read_parquet(spark, existing.schema, [latest_version.path])
    manifest = load_delivery_manifest(spark, data_dir, delivery, *PRODUCT_LAYOUTS)
    updates = merging.get_latest_product_updates(
        filter_data_lines(read_products(manifest))
    )
    counts = _counts_by("action", "inserted", "updated")
    return save_table(merging.merge_products(existing, updates), table, **counts)
