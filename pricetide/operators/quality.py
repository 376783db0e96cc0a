"""Data quality checks on the input tables. They report issues and never repair or drop rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import total_of
from pricetide.operators.categories import (
    LEAF_LEVEL,
    LEAF_RULES,
    NO_PARENT_ID,
    build_basket,
)
from pricetide.operators.cleaning import validate_lines
from pricetide.operators.elementary import MAX_PRICE_AGE_DAYS, is_within_max_age
from pricetide.operators.frames import preceding_frame, running_frame, union_all
from pricetide.operators.headline import WEIGHT_TOTAL_TYPE
from pricetide.operators.panel import (
    positive_daily_prices,
    with_adjacent_observations,
    aggregate_product_days,
)
from pricetide.operators.series import align_to_calendar, date_window
from pricetide.period import Period

# An absolute tolerance of 0.001 plus a relative one of 0.00001, for an expected total of 1.
WEIGHT_TOLERANCE = Decimal("0.00101")
MAX_NAME_LENGTH = 50
PREVIEW_ROWS = 5
OUTLIER_FACTOR = 3
OUTLIER_MIN_DAYS = 5


def _weight_totals(nodes: DataFrame, count_alias: str, *group_cols: str) -> DataFrame:
    totals = nodes.groupBy(*group_cols).agg(
        F.count("*").alias(count_alias),
        F.expr("count_if(weight IS NULL) AS null_weights"),
        F.expr(
            f"CAST(coalesce(sum(weight), 0) AS {WEIGHT_TOTAL_TYPE}) AS total_weight"
        ),
    )
    return totals.withColumn(
        "ok", F.expr(f"abs(total_weight - 1) <= {WEIGHT_TOLERANCE}")
    )


def leaf_weight_total(leaves: DataFrame) -> DataFrame:
    """Return one row with the leaf count, total weight and whether it is within tolerance of 1."""
    return _weight_totals(leaves, "leaves")


def leaf_weight_check(categories: DataFrame) -> DataFrame:
    """Return :func:`leaf_weight_total` for each leaf rule."""
    return union_all(
        leaf_weight_total(select_leaves(categories)).select(
            F.lit(rule).alias("leaf_rule"), "*"
        )
        for rule, select_leaves in LEAF_RULES.items()
    )


def level_weight_check(categories: DataFrame) -> DataFrame:
    """Return each hierarchy level's total weight and whether it is within tolerance of 1."""
    return _weight_totals(categories, "nodes", "hierarchy")


def node_counts(categories: DataFrame) -> DataFrame:
    """Return one row with the ``all_nodes`` and ``leaf_nodes`` counts."""
    return categories.selectExpr(
        "count(*) AS all_nodes", f"count_if(hierarchy = {LEAF_LEVEL}) AS leaf_nodes"
    )


def table_counts(
    prices: DataFrame, products: DataFrame, categories: DataFrame, raw_lines: DataFrame
) -> DataFrame:
    """Return ``(measure, total)`` counts of each table's rows, leaf nodes and valid raw lines."""
    validated_lines = validate_lines(raw_lines)
    count_dfs = [
        node_counts(categories),
        products.selectExpr("count(*) AS product_rows"),
        prices.selectExpr("count(*) AS price_rows"),
        validated_lines.selectExpr(
            "count(*) AS raw_lines", "count_if(reason IS NULL) AS clean_lines"
        ),
    ]
    return union_all(df.unpivot([], df.columns, "measure", "total") for df in count_dfs)


def preview_categories(categories: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``rows`` categories by ID, each with the full tree's node counts."""
    counts = node_counts(categories).select(F.struct("*")).scalar()
    sorted_df = categories.select(
        "category_id", "parent", "weight", "hierarchy"
    ).orderBy("category_id")
    return (
        sorted_df.limit(rows)
        .withColumn("counts", counts)
        .select(*sorted_df.columns, "counts.*")
    )


def _count_violations(rows: DataFrame, **rule_exprs: str) -> DataFrame:
    """Return one ``(rule, violations)`` row per SQL aggregate expression in ``rule_exprs``."""
    totals = rows.selectExpr(
        *(f"coalesce({sql}, 0) AS {rule}" for rule, sql in rule_exprs.items())
    )
    return totals.unpivot([], list(rule_exprs), "rule", "violations")


def validate_inputs(
    prices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    days: DataFrame | None = None,
) -> DataFrame:
    """Return ``(rule, violations)`` for each documented key, foreign key and value constraint.

    Rows are aggregated by key before joining to avoid skew from hot keys. The two scans of
    ``prices`` read different columns; passing product-day aggregates as ``days`` skips one.
    """
    leaf_flags = categories.groupBy("category_id").agg(
        F.expr(f"bool_or(hierarchy <=> {LEAF_LEVEL}) AS is_leaf")
    )
    listing_counts = products.groupBy("product_id").agg(F.count("*").alias("listings"))
    by_product = (
        (aggregate_product_days(prices) if days is None else days)
        .groupBy("product_id")
        .agg(F.count("*").alias("days"), total_of("quotes"), total_of("incomplete"))
    )
    by_category = prices.groupBy("category_id").agg(
        F.count("*").alias("quotes"),
        F.expr("count_if(price < 0) AS negative"),
        F.expr(f"count_if(length(product_name) > {MAX_NAME_LENGTH}) AS long_names"),
    )
    parents = leaf_flags.withColumnRenamed("category_id", "parent")
    violation_dfs = [
        _count_violations(
            by_product.join(listing_counts, "product_id", "full"),
            prices_duplicate_key="sum(quotes - days)",
            prices_unknown_product="sum(quotes) FILTER (WHERE listings IS NULL)",
            products_duplicate_key="sum(listings - 1)",
            missing_required_value="sum(incomplete)",
        ),
        _count_violations(
            by_category.join(leaf_flags, "category_id", "left"),
            prices_negative_price="sum(negative)",
            prices_long_name="sum(long_names)",
            prices_unknown_category="sum(quotes) FILTER (WHERE is_leaf IS NULL)",
            prices_non_leaf_category="sum(quotes) FILTER (WHERE NOT is_leaf)",
        ),
        _count_violations(
            products.groupBy("category_id")
            .count()
            .join(leaf_flags, "category_id", "left"),
            products_unknown_category="sum(count) FILTER (WHERE is_leaf IS NULL)",
        ),
        _count_violations(
            categories.join(parents, "parent", "left"),
            categories_duplicate_key="count(category_id) - count(DISTINCT category_id)",
            categories_long_name=f"count_if(length(category_name) > {MAX_NAME_LENGTH})",
            categories_unknown_parent=f"count_if(parent <> {NO_PARENT_ID} AND is_leaf IS NULL)",
            missing_required_value=(
                "count_if(category_id IS NULL OR category_name IS NULL OR hierarchy IS NULL)"
            ),
        ),
    ]
    return (
        union_all(violation_dfs)
        .groupBy("rule")
        .agg(F.sum("violations").alias("violations"))
    )


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """Return duplicate product-day keys, flagging those whose first price is not the maximum."""
    by_price = prices.groupBy("product_id", "date", "price").agg(
        F.count("*").alias("quotes"), F.min("row_id").alias("row_id")
    )
    return (
        by_price.groupBy("product_id", "date")
        .agg(
            F.sum("quotes").alias("quotes"),
            F.count("price").alias("distinct_prices"),
            F.expr("min_by(price, IF(price IS NULL, NULL, row_id)) AS first_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .filter("quotes > 1")
        .withColumn("rule_matters", F.expr("first_price IS DISTINCT FROM max_price"))
    )


def price_outliers(
    daily: DataFrame, factor: int = OUTLIER_FACTOR, min_days: int = OUTLIER_MIN_DAYS
) -> DataFrame:
    """Return daily prices more than ``factor`` times above or below the product's exact median."""
    product_window = Window.partitionBy("product_id")
    # Doubles represent whole and half cents exactly, so the comparisons are exact too.
    with_stats = daily.withColumn("cents", F.expr("double(price * 100)")).withColumns(
        {
            "median": F.median("cents").over(product_window),
            "days": F.count("*").over(product_window),
        }
    )
    is_outlier = f"cents > {factor} * median OR {factor} * cents < median"
    return with_stats.filter(f"days >= {min_days} AND ({is_outlier})").selectExpr(
        "product_id",
        "date",
        "price",
        "median / 100 AS median_price",
        "IF(cents > median, 'high', 'low') AS direction",
    )


def daily_coverage(
    prices: DataFrame,
    products: DataFrame,
    leaves: DataFrame,
    period: Period,
    max_age: int = MAX_PRICE_AGE_DAYS,
) -> DataFrame:
    """Count the quoted, forward-filled and stale (older than ``max_age``) basket products per day.

    The forward-filled and stale counts come from running totals of products first appearing,
    going stale and reappearing, which avoids building a product-by-day panel.
    """
    prices = prices.filter(period.contains())
    # Count a product listed under multiple leaves only once, under the lowest category ID.
    min_leaf_id = F.min("category_id").over(Window.partitionBy("product_id"))
    basket = build_basket(products, leaves).withColumn(
        "counted", F.col("category_id") == min_leaf_id
    )
    is_counted = F.col("counted")
    is_new = F.isnull("previous_date")
    event_conditions = {
        "quoted": is_counted,
        "entered": is_counted & is_new,
        "lapsing": is_counted & ~is_within_max_age("next_date", "date", max_age),
        "returned": is_counted
        & ~is_new
        & ~is_within_max_age("date", "previous_date", max_age),
    }
    daily_leaf_counts = (
        with_adjacent_observations(positive_daily_prices(prices))
        .join(basket, "product_id")
        .groupBy("category_id", "date")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in event_conditions.items()
            )
        )
        .join(leaves, "category_id")
    )
    row_counts = prices.select("date", F.lit(1).alias("price_rows"))
    agg_exprs = map(total_of, ["price_rows", "weight", *event_conditions])
    daily_totals = align_to_calendar(
        union_all([daily_leaf_counts, row_counts]), period, *agg_exprs
    )

    running_window = running_frame(date_window())
    expired_count = F.coalesce(
        F.sum("lapsing").over(preceding_frame(date_window(), max_age + 1)), F.lit(0)
    )
    return daily_totals.select(
        "date",
        "price_rows",
        F.col("quoted").alias("quoted_products"),
        (F.sum("entered").over(running_window) - F.col("quoted")).alias(
            "carried_products"
        ),
        (expired_count - F.sum("returned").over(running_window)).alias(
            "stale_products"
        ),
        F.col("weight").cast(WEIGHT_TOTAL_TYPE).alias("quoted_weight"),
    )
