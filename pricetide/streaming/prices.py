"""Streaming jobs for the price tables: clean lines, first daily prices and latest prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators.cleaning import (
    validate_lines,
    clean_prices,
    filter_valid_lines,
    select_price_columns,
    filter_rejected_lines,
)
from pricetide.sources.stored_tables import AppendOnlyTables
from pricetide.streaming.feed import FeedJob, UpsertJob, deduplicate_feed


class CleanLinesJob(FeedJob):
    """Appends valid lines to a price table and invalid ones to a quarantine table, exactly once."""

    SCHEMAS = {
        "prices": (
            "drop_id bigint, product_id string, category_id string, product_name string, "
            "price double, date date"
        ),
        "quarantine": (
            "drop_id bigint, reason string, file_name string, product_id string, "
            "category_id string, price string, change_date string"
        ),
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = AppendOnlyTables(spark, f"{root}/clean", self.SCHEMAS)
        self.sink = self.tables.folder

    def prepare(self, lines: DataFrame) -> DataFrame:
        return validate_lines(deduplicate_feed(lines))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Materialize the batch before the two writes so the state is updated only once.
            batch_df.persist().count()
            prices = select_price_columns(filter_valid_lines(batch_df))
            self.tables.append(
                batch_id, prices=prices, quarantine=filter_rejected_lines(batch_df)
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self.tables.read("prices")

    def quarantine(self) -> DataFrame:
        return self.tables.read("quarantine")


class FirstDailyPricesJob(UpsertJob):
    """Maintains the first price (lowest ``drop_id``) and summary statistics per product and day."""

    NAME, KEY = "daily", ("product_id", "date")
    SCHEMA = (
        "product_id string, date date, drop_id bigint, price double, quotes bigint, "
        "min_price double, max_price double"
    )

    def prepare(self, lines: DataFrame) -> DataFrame:
        valid_lines = deduplicate_feed(
            clean_prices(lines).select(*self.KEY, "drop_id", "price")
        )
        return valid_lines.groupBy(*self.KEY).agg(
            F.min("drop_id").alias("drop_id"),
            F.min_by("price", "drop_id").alias("price"),
            F.count("*").alias("quotes"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )


class LatestPricesJob(UpsertJob):
    """Maintains the latest known price for each product.

    Min/max aggregates ignore duplicates and arrival order, so state is one small row per product.
    """

    NAME, KEY = "latest", ("product_id",)
    SCHEMA = (
        "product_id string, date date, drop_id bigint, category_id string, price double, "
        "first_date date"
    )

    def prepare(self, lines: DataFrame) -> DataFrame:
        recency_struct = F.expr(
            "struct(-unix_date(date) AS age, drop_id, date, category_id, price)"
        )
        return (
            clean_prices(lines)
            .groupBy("product_id")
            .agg(F.min(recency_struct).alias("line"), F.min("date").alias("first_date"))
            .select("product_id", "line.*", "first_date")
            .drop("age")
        )
