"""Unit prices (per gram, millilitre or piece), tracked across product replacements."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import safe_divide
from pricetide.operators.elementary import category_chain
from pricetide.operators.families import find_family_roots
from pricetide.operators.headline import mean_level
from pricetide.operators.panel import first_daily_price, filter_positive_prices
from pricetide.period import Period
from pricetide.sources.storage import materialize

# Maps each unit to (measure, conversion factor to that measure's smallest unit).
UNITS = {
    "g": ("mass", 1),
    "kg": ("mass", 1000),
    "ml": ("volume", 1),
    "l": ("volume", 1000),
    "piece": ("pieces", 1),
}


def pack_sizes(packs_df: DataFrame) -> DataFrame:
    """Return ``(product_id, measure, size)`` with sizes normalised to the smallest unit.

    Uses each product's latest row with a positive size and a supported unit.
    """
    unit = F.translate(F.trim("unit"), ascii_uppercase, ascii_lowercase)
    size_exprs = (
        F.when(unit == unit_name, F.struct(F.lit(measure), F.col("pack_size") * factor))
        for unit_name, (measure, factor) in UNITS.items()
    )
    pack = F.coalesce(
        *(expr.cast("struct<measure: string, size: double>") for expr in size_exprs)
    )
    valid_df = (
        packs_df.filter("pack_size > 0").withColumn("pack", pack).dropna(subset="pack")
    )
    latest_df = valid_df.groupBy("product_id").agg(
        F.max_by("pack", "pack_id").alias("pack")
    )
    return latest_df.select("product_id", "pack.*")


def unit_price_index(
    prices_df: DataFrame,
    products_df: DataFrame,
    leaves_df: DataFrame,
    packs_df: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute the chained unit price and pack price indices as ``(date, cpi, pack_cpi)``.

    Products with a known size are grouped into items by replacement family and measure. Each item
    counts once in every leaf that lists any of its products, using its first loaded positive price
    per day. The difference between the two series measures shrinkflation.
    """
    item_key = F.struct(
        F.coalesce("leader", "product_id").alias("family"), "measure"
    ).alias("item")
    sizes_df = pack_sizes(packs_df).join(
        find_family_roots(products_df), "product_id", "left"
    )
    sizes_df = materialize(
        sizes_df.select("product_id", item_key, "size"), "sized-products"
    )
    item_prices_df = (
        first_daily_price(filter_positive_prices(prices_df.filter(period.contains())))
        .join(sizes_df, "product_id")
        .groupBy(F.col("item").alias("product_id"), "date")
        .agg(*(F.min_by(name, "position").alias(name) for name in ("price", "size")))
    )
    item_prices_df = materialize(item_prices_df, "item-days")
    listings_df = products_df.join(sizes_df, "product_id").selectExpr(
        "item AS product_id", "category_id"
    )

    def compute_index(daily_df: DataFrame, output_column: str) -> DataFrame:
        levels_df = category_chain(
            daily_df, listings_df.distinct(), leaves_df.filter("weight > 0"), period
        )
        return mean_level(levels_df, period).withColumnRenamed("cpi", output_column)

    unit_prices_df = item_prices_df.withColumn(
        "price", safe_divide(F.col("price"), F.col("size"))
    )
    return compute_index(unit_prices_df, "cpi").join(
        compute_index(item_prices_df, "pack_cpi"), "date"
    )
