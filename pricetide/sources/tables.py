"""Schemas and readers for the input Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetide.period import Period
from pricetide.sources.storage import get_total_bytes

ROW_GROUP_BYTES = 128 * 1024 * 1024

TABLE_COLUMNS = {
    "prices": {
        "row_id": "bigint",
        "price_date": "date",
        "product_id": "bigint",
        "category_id": "bigint",
        "product_name": "string",
        "price": "decimal(12,2)",
        "sales_volume": "int",
    },
    "products": {
        "product_id": "bigint",
        "category_id": "bigint",
        "product_name": "string",
        "replaces_id": "bigint",
    },
    "categories": {
        "category_id": "bigint",
        "category_name": "string",
        "weight": "decimal(8,4)",
        "hierarchy": "int",
        "parent": "bigint",
    },
    "category_weights": {
        "entry_id": "bigint",
        "category_id": "bigint",
        "valid_from": "date",
        "weight": "decimal(8,4)",
    },
    "product_packs": {
        "pack_id": "bigint",
        "product_id": "bigint",
        "pack_size": "decimal(12,3)",
        "unit": "string",
    },
    "price_drops": {
        "drop_id": "bigint",
        "file_name": "string",
        "arrived_at": "timestamp_ltz",
        "product_id": "string",
        "category_id": "string",
        "product_name": "string",
        "price": "string",
        "change_date": "string",
    },
    "source_files": {
        "file_path": "string",
        "arrived_at": "timestamp_ltz",
        "file_bytes": "binary",
    },
    "taxonomy_docs": {"doc_id": "bigint", "scheme_id": "bigint", "doc_text": "string"},
    "saved_links": {"series_id": "bigint", "csv_text": "string"},
}
# Columns used by only a few jobs. They are read as null when missing from a table.
OPTIONAL_COLUMNS = ("sales_volume", "replaces_id")


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def get_table_schema(table: str) -> str:
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_COLUMNS[table].items()
    )


def require_columns(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Select ``columns``, or raise a ``ValueError`` listing those missing from ``table``."""
    available_columns = {name.lower() for name in df.columns}
    if missing_columns := [name for name in columns if name not in available_columns]:
        raise ValueError(
            f"table {table} lacks the column(s) {', '.join(missing_columns)}"
        )
    return df.select(*columns).toDF(*columns)


def scan_table(
    spark: SparkSession, data_dir: str, table: str, *, check: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema.

    With ``check``, a missing column is an error unless it is optional.
    """
    path = table_path(data_dir, table)
    if check:
        required_columns = [
            name for name in TABLE_COLUMNS[table] if name not in OPTIONAL_COLUMNS
        ]
        return require_columns(spark.read.parquet(path), table, required_columns)
    return spark.read.schema(get_table_schema(table)).parquet(path)


def scan_whole_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table in which each row contains a whole file and is expensive to process.

    A Parquet row group is read by a single task, so a table with fewer estimated row groups than
    cores is repartitioned across all cores. Larger tables are not shuffled.
    """
    df = scan_table(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        get_total_bytes(spark, table_path(data_dir, table))
        < num_cores * ROW_GROUP_BYTES
    )
    return df.repartition(num_cores, df.columns[0]) if is_small else df


def scan_prices(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    *,
    check: bool = False,
) -> DataFrame:
    """Read prices, renaming ``price_date`` to ``date``. ``period`` is pushed down to the scan."""
    prices = scan_table(spark, data_dir, "prices", check=check).withColumnRenamed(
        "price_date", "date"
    )
    return prices.filter(period.contains()) if period else prices


def scan_products(
    spark: SparkSession, data_dir: str, *, check: bool = False
) -> DataFrame:
    return scan_table(spark, data_dir, "products", check=check)


def scan_categories(
    spark: SparkSession, data_dir: str, *, check: bool = False
) -> DataFrame:
    return scan_table(spark, data_dir, "categories", check=check)
