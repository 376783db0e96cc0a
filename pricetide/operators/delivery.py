"""Transformations from delivered file lines to clean tables, audit tables and index inputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import indicator, total_of
from pricetide.operators.categories import leaves_by_level
from pricetide.operators.cleaning import (
    NULL_FILL_VALUE,
    filter_valid_lines,
    with_integer_ids,
)
from pricetide.operators.frames import union_all
from pricetide.operators.panel import daily_prices

PRICE_COLUMNS = ["product_id", "category_id", "name", "price", "date"]
DELIVERY_ORDER_COLUMNS = ["file_path", "record_no"]
DELIVERED_PRICES_SCHEMA = (
    "product_id string, category_id string, name string, price double, date date, "
    "file_path string, record_no bigint"
)


def select_delivered_prices(validated: DataFrame) -> DataFrame:
    """Return the valid price lines with their source file and record number."""
    return filter_valid_lines(validated, "name").select(
        *PRICE_COLUMNS, *DELIVERY_ORDER_COLUMNS
    )


def build_load_audit(validated: DataFrame) -> DataFrame:
    """Return each file's status, total and valid line counts, and date range of valid lines."""
    valid_date = F.when(F.isnull("reason"), F.col("date"))
    return validated.groupBy("file_path", "status").agg(
        F.count("record_no").alias("lines_read"),
        F.count(valid_date).alias("lines_kept"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
    )


def reconcile_by_category(
    prices: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the three tables' control totals per category id. Null ids become the empty string."""
    combined = union_all(
        [
            prices.selectExpr("category_id", "'price' AS kind", "price", "date"),
            products.selectExpr("category_id", "'product' AS kind"),
            categories.selectExpr("category_id", "'category' AS kind"),
        ]
    )
    return combined.groupBy(F.expr("coalesce(category_id, '') AS category_id")).agg(
        *(
            F.expr(f"count_if(kind = '{k}') AS {k}_rows")
            for k in ("category", "product", "price")
        ),
        F.sum("price").alias("price_sum"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def compute_product_statuses(
    prices: DataFrame, products: DataFrame, categories: DataFrame, base_date: date
) -> DataFrame:
    """Return delivered row counts and the first exclusion reason, if any, per integer product id.

    Rows without a valid id are grouped under a null id. ``misfiled_rows`` counts the prices whose
    category matches none of the product's listings.
    """
    id_columns = ["product_id", "category_id"]
    count_columns = ["listings", "price_rows", "base_rows"]
    base_date_flag = indicator(F.col("date") == base_date).alias("base_rows")
    sources = [
        products.select(*id_columns, F.lit(1).alias("listings")),
        prices.select(*id_columns, F.lit(1).alias("price_rows"), base_date_flag),
    ]
    leaves = with_integer_ids(leaves_by_level(categories), "category_id")
    status = """CASE WHEN listings = 0 THEN 'unlisted' WHEN leaves = 0 THEN 'no_leaf'
                     WHEN price_rows = 0 THEN 'unpriced' WHEN base_rows = 0 THEN 'no_base_price'
                     ELSE 'ok' END AS status"""
    return (
        with_integer_ids(union_all(sources), *id_columns)
        .groupBy(id_columns)
        .agg(*map(total_of, count_columns))
        .join(
            leaves.selectExpr("category_id", "true AS is_leaf").distinct(),
            "category_id",
            "left",
        )
        .groupBy("product_id")
        .agg(
            *map(total_of, count_columns),
            F.expr(
                "sum(IF(listings = 0 OR category_id IS NULL, price_rows, 0)) AS misfiled_rows"
            ),
            F.expr("count_if(is_leaf AND listings > 0) AS leaves"),
        )
        .selectExpr("product_id", "listings", "price_rows", "misfiled_rows", status)
    )


def prepare_index_inputs(
    prices: DataFrame, products: DataFrame, categories: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the daily prices, products and leaves from published tables that have string ids.

    A price with a non-integer id matches no product, but its date still counts as a priced day.
    """
    leaves = with_integer_ids(leaves_by_level(categories), "category_id").dropna()
    return (
        daily_prices(with_integer_ids(prices, "product_id"), DELIVERY_ORDER_COLUMNS),
        with_integer_ids(products, "product_id", "category_id").dropna(
            subset="product_id"
        ),
        leaves.withColumn("weight", F.nullif("weight", F.lit(NULL_FILL_VALUE))),
    )
