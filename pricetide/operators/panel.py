"""Deduplicate raw quotes to one price per product and day, and build derived panels.

Quotes can be heavily skewed towards a single product. Every operator therefore first reduces
quotes to product-days using map-side partial aggregation. After that a product has at most
one row per calendar day, so per-product window partitions are small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pricetide.functions.arithmetic import safe_divide
from pricetide.functions.dates import month_start
from pricetide.operators.frames import unbounded_frame, task_count
from pricetide.period import Period

LOAD_ORDER = ("row_id",)
MATRIX_CELLS_PER_TASK = 500_000
ROWS_PER_PARTITION = 1_000_000
MONTH_KEY = ["month", "product_id", "date"]
_DAYS_OF_MONTH = range(1, 32)


def product_window(time_column: str = "date") -> WindowSpec:
    return Window.partitionBy("product_id").orderBy(time_column)


def _known_price_predicate(prices: DataFrame) -> str:
    is_floating_point = dict(prices.dtypes)["price"] in ("float", "double")
    return "price IS NOT NULL" + (" AND NOT isnan(price)" if is_floating_point else "")


def filter_known_prices(prices: DataFrame) -> DataFrame:
    """Return the rows whose price is neither null nor NaN."""
    return prices.filter(_known_price_predicate(prices))


def filter_positive_prices(prices: DataFrame) -> DataFrame:
    return filter_known_prices(prices).filter("price > 0")


def first_daily_price(
    prices: DataFrame, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the first non-missing price per product and day, ordered by the ``order`` columns.

    ``position`` is the selected row's sort key and ``quotes`` is the number of priced rows.
    For data without a load order, ``order=["price"]`` selects the lowest price.
    """
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    return (
        filter_known_prices(prices)
        .groupBy("product_id", "date")
        .agg(
            F.min(sort_key).alias("position"),
            F.min_by("price", sort_key).alias("price"),
            F.count("*").alias("quotes"),
        )
    )


def daily_prices(prices: DataFrame, order: Sequence[str] = LOAD_ORDER) -> DataFrame:
    """Return the first non-missing ``price`` per ``(product_id, date)``, even if non-positive."""
    return first_daily_price(prices, order).select("product_id", "date", "price")


def positive_daily_prices(
    prices: DataFrame, order: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return the first positive ``price`` per ``(product_id, date)``."""
    return daily_prices(filter_positive_prices(prices), order)


def aggregate_product_days(prices: DataFrame) -> DataFrame:
    """Aggregate quotes by product and day in one pass, for both the indices and key validation.

    Returns the first non-missing ``price`` and the first ``positive_price`` (each null if there
    is none), plus the counts of all ``quotes`` and of ``incomplete`` ones.
    """
    has_price = _known_price_predicate(prices)
    return prices.groupBy("product_id", "date").agg(
        F.expr(f"min_by(price, IF({has_price}, row_id, NULL)) AS price"),
        F.expr(
            f"min_by(price, IF({has_price} AND price > 0, row_id, NULL)) AS positive_price"
        ),
        F.count("*").alias("quotes"),
        F.expr(
            "count_if(product_id IS NULL OR date IS NULL OR category_id IS NULL) AS incomplete"
        ),
    )


def repartition_by_day_range(daily: DataFrame) -> DataFrame:
    """Range-partition product-days evenly by date, splitting large days by product."""
    return daily.repartitionByRange("date", "product_id")


def repartition_by_month_range(df: DataFrame, row_count: int) -> DataFrame:
    """Add ``month`` and range-partition by ``MONTH_KEY``, sized from the estimated ``row_count``.

    Sorting first keeps a product's rows for a month adjacent, so repeated values such as names
    compress well in the shuffle. Grouping the result by ``MONTH_KEY`` needs no further shuffle.
    """
    num_partitions = task_count(df.sparkSession, row_count, ROWS_PER_PARTITION)
    sorted_df = df.sortWithinPartitions("product_id", "date")
    return sorted_df.select("*", month_start()).repartitionByRange(
        num_partitions, *MONTH_KEY
    )


def with_adjacent_observations(daily: DataFrame) -> DataFrame:
    """Add the product's ``previous_price``, ``previous_date`` and ``next_date``."""
    window = product_window()
    return daily.withColumns(
        {
            "previous_price": F.lag("price").over(window),
            "previous_date": F.lag("date").over(window),
            "next_date": F.lead("date").over(window),
        }
    )


def attach_base_price(daily: DataFrame, base_date: date) -> DataFrame:
    """Add ``base_price``: the product's latest price on or before ``base_date``."""
    day = F.col("date")
    latest_price = F.max_by("price", F.when(day <= base_date, day))
    return daily.withColumn(
        "base_price", latest_price.over(unbounded_frame(product_window()))
    )


def carry_forward(observations: DataFrame, end: date) -> DataFrame:
    """Forward-fill the output of :func:`with_adjacent_observations` to daily rows through ``end``.

    ``observed_date`` keeps the observation date, and ``previous_price`` becomes the previous
    calendar day's price. Apply this last to avoid shuffling the exploded rows.
    """
    days = F.sequence(
        "observed_date", F.coalesce(F.date_sub("next_date", 1), F.lit(end))
    )
    return (
        observations.withColumnRenamed("date", "observed_date")
        .withColumn("date", F.explode(days))
        .withColumn(
            "previous_price", F.expr("IF(date = observed_date, previous_price, price)")
        )
    )


def forward_fill(daily: DataFrame, period: Period) -> DataFrame:
    """Forward-fill each product from its first price in ``period``, adding ``previous_price``."""
    filled = carry_forward(
        with_adjacent_observations(daily.filter(period.contains())), period.end
    )
    return filled.select(
        "product_id", "date", "price", "observed_date", "previous_price"
    )


def consecutive_day_pairs(
    daily: DataFrame, basket: DataFrame, period: Period
) -> DataFrame:
    """Pair each basket product's price with the previous day's, as input to the daily links.

    A pair is kept if the earlier price is positive and the later one is non-negative.
    """
    observations = with_adjacent_observations(daily.filter(period.contains())).join(
        basket, "product_id"
    )
    return (
        carry_forward(observations, period.end)
        .filter("previous_price > 0 AND price >= 0")
        .select(
            "category_id", "product_id", "date", "listings", "previous_price", "price"
        )
    )


def price_matrix(daily: DataFrame, row_count: int | None = None) -> DataFrame:
    """Pivot to one row per product and month, with daily prices in ``d01`` to ``d31``.

    A task holds its wide rows in memory, using many times Spark's size estimate. Partitions are
    therefore sized by the row count of ``daily``; pass an estimated ``row_count`` to skip counting.
    """
    row_count = daily.count() if row_count is None else row_count
    num_partitions = task_count(daily.sparkSession, row_count, MATRIX_CELLS_PER_TASK)
    day_columns = (
        F.expr(f"max(IF(day = {day}, price, NULL)) AS d{day:02d}")
        for day in _DAYS_OF_MONTH
    )
    days = daily.select(
        "product_id", month_start(), F.dayofmonth("date").alias("day"), "price"
    )
    # Repartition before the pivot to shuffle narrow rows instead of wide, sparse ones.
    return (
        days.repartition(num_partitions, "product_id", "month")
        .groupBy("product_id", "month")
        .agg(*day_columns)
    )


def collapse_runs(daily: DataFrame, value_column: str) -> DataFrame:
    """Collapse each product's consecutive rows with equal ``value_column`` into validity intervals.

    Returns ``valid_from``, ``valid_to`` (null for the current interval), the value,
    ``previous_<value_column>`` and the number of ``observations``.
    """
    window = product_window()
    previous_column = f"previous_{value_column}"
    run_starts = daily.withColumns(
        {
            previous_column: F.lag(value_column).over(window),
            "place": F.row_number().over(window),
            "places": F.count("*").over(unbounded_frame(window)),
        }
    ).filter(f"{previous_column} IS DISTINCT FROM {value_column}")
    next_run_start = F.coalesce(F.lead("place").over(window), F.col("places") + 1)
    return run_starts.select(
        "product_id",
        F.col("date").alias("valid_from"),
        F.date_sub(F.lead("date").over(window), 1).alias("valid_to"),
        value_column,
        previous_column,
        (next_run_start - F.col("place")).alias("observations"),
    )


def price_spells(daily: DataFrame) -> DataFrame:
    """Return the intervals during which each product's price is unchanged."""
    return collapse_runs(daily, "price")


def category_history(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's quoted category intervals, flagging those listed in ``products``."""
    daily_categories = prices.groupBy("product_id", "date").agg(
        F.min_by("category_id", "row_id").alias("category_id")
    )
    listings = products.select(
        "product_id", "category_id", F.lit(True).alias("listed")
    ).distinct()
    return (
        collapse_runs(daily_categories, "category_id")
        .join(listings, ["product_id", "category_id"], "left")
        .selectExpr(
            "product_id",
            "valid_from",
            "valid_to",
            "category_id",
            "observations AS quoted_days",
            "listed IS NOT NULL AS listed",
        )
    )


def _aggregate_by_product_month(daily: DataFrame, *aggregates: Column) -> DataFrame:
    # Shuffle by product once; this aggregation and later windows and joins reuse the partitioning.
    return (
        daily.repartition("product_id")
        .groupBy("product_id", month_start())
        .agg(*aggregates)
    )


def monthly_prices(daily: DataFrame) -> DataFrame:
    """Return the mean daily ``price`` and last price (``closing_price``) per product and month."""
    return _aggregate_by_product_month(
        daily,
        F.avg(F.col("price").cast("double")).alias("price"),
        F.max_by("price", "date").alias("closing_price"),
    )


def monthly_sales(prices: DataFrame) -> DataFrame:
    """Return units sold (``quantity``) and volume-weighted mean ``price`` per product and month.

    Each day contributes its first quote that has both a positive price and a positive volume.
    """
    daily_sales = (
        filter_positive_prices(prices)
        .filter("sales_volume > 0")
        .groupBy("product_id", "date")
        .agg(
            F.min_by("price", "row_id").cast("double").alias("price"),
            F.min_by("sales_volume", "row_id").cast("double").alias("quantity"),
        )
    )
    return _aggregate_by_product_month(
        daily_sales,
        safe_divide(F.expr("sum(price * quantity)"), F.sum("quantity")).alias("price"),
        F.sum("quantity").alias("quantity"),
    )


def with_previous_month(monthly: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous_<column>``: the product's value in the previous calendar month, or null."""
    window = product_window("month")
    is_consecutive = F.lag("month").over(window) == F.add_months("month", -1)
    return monthly.withColumns(
        {
            f"previous_{name}": F.when(is_consecutive, F.lag(name).over(window))
            for name in columns
        }
    )
