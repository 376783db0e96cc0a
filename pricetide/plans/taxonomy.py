"""Jobs that process the statistical classification (taxonomy) documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions import gbk
from pricetide.operators import taxonomy
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import load_products_and_leaves
from pricetide.plans.outputs import log, output_folder
from pricetide.sources.csv_tables import (
    GBK_CSV,
    TAXONOMY_SCHEMA,
    register_external_table,
    write_taxonomy_csv,
)
from pricetide.sources.tables import scan_table, scan_prices


def _scan_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "taxonomy_docs")


def extract_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's coded entries with their unit, required count, level and parent."""
    return taxonomy.extract_taxonomy(_scan_docs(spark, data_dir).drop("scheme_id"))


def publish_taxonomy(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "taxonomy",
    output: str | None = None,
) -> DataFrame:
    """Write the entries as GBK CSV with the standard header and register an external table."""
    with output_folder(spark, output, "taxonomy").new_version() as version:
        write_taxonomy_csv(extract_taxonomy(spark, data_dir), version.path)
    taxonomy_df = register_external_table(
        spark, table, TAXONOMY_SCHEMA, version.path, GBK_CSV
    )
    log.info("%s: registered as %s", version.path, table)
    text_cols = {
        name: gbk.normalize_decoded(F.coalesce(name, F.lit("")))
        for name in ("name", "unit")
    }
    return taxonomy_df.withColumns(text_cols)


def taxonomy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each document for duplicate codes, missing parents and mismatched parent codes."""
    return taxonomy.taxonomy_audit(_scan_docs(spark, data_dir))


def taxonomy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entries added, removed or changed between successive editions."""
    return taxonomy.taxonomy_changes(_scan_docs(spark, data_dir))


def required_sample_check(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Check each leaf category's monthly count of priced products against its schemes' minimums."""
    docs = _scan_docs(spark, data_dir)
    prices = scan_prices(spark, data_dir)
    products, leaves = load_products_and_leaves(spark, data_dir)
    return taxonomy.required_sample_check(docs, prices, products, leaves, period)
