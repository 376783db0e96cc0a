"""Jobs that compute daily price indices from the stored prices, products and categories."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import (
    contributors,
    elementary,
    families,
    headline,
    quality,
    two_period,
    unit_prices,
)
from pricetide.operators.categories import build_category_closure, leaves_by_level
from pricetide.operators.frames import union_all
from pricetide.operators.headline import PUBLISHED_RULES, HeadlineRules
from pricetide.operators.panel import (
    attach_base_price,
    daily_prices,
    aggregate_product_days,
)
from pricetide.operators.series import (
    cumulative_product,
    drop_null_index,
    order_by_date,
    rebase,
)
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import (
    load_leaf_levels,
    load_positive_daily_prices,
    load_products_and_leaves,
)
from pricetide.plans.outputs import (
    log,
    output_folder,
    report,
    save_series,
    warn_about_weights,
)
from pricetide.session import run_concurrently
from pricetide.sources.database import Database, read_database_days, read_database_table
from pricetide.sources.series_files import load_index_series
from pricetide.sources.storage import materialize
from pricetide.sources.tables import (
    require_columns,
    scan_table,
    scan_categories,
    scan_prices,
    scan_products,
)
from pricetide.sources.versions import Version

# Maps each algorithm to its result column in the combined series.
ALGORITHMS = {
    "fixed": "fixed_cpi",
    "chain": "chained_cpi",
    "category_chain": "category_chained_cpi",
}
DEFAULT_BASE_DATE = date(2026, 1, 1)
BASE_YEAR = Period(date(2026, 1, 1), date(2026, 12, 31))


def _compute_headline(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    rules: HeadlineRules = PUBLISHED_RULES,
    leaf_rule: str = "level",
) -> DataFrame:
    daily = daily_prices(scan_prices(spark, data_dir, period))
    products, leaves = load_products_and_leaves(spark, data_dir, leaf_rule)
    return headline.headline_series(daily, products, leaves, period, rules=rules)


def _save_headline(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    rules: HeadlineRules,
    version: Version,
    **columns: str,
) -> None:
    """Save the given headline series columns and check the leaf weights concurrently."""
    run_concurrently(
        spark,
        lambda: warn_about_weights(leaves_by_level(scan_categories(spark, data_dir))),
        lambda: save_series(
            _compute_headline(spark, data_dir, period, rules), version, **columns
        ),
    )


def fixed_base_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    rules: HeadlineRules = PUBLISHED_RULES,
    output: str | None = None,
) -> DataFrame:
    """Compute and save the daily index relative to the period's first day."""
    with output_folder(spark, output, "fixed_base_index").new_version() as version:
        _save_headline(spark, data_dir, period, rules, version, fixed="fixed_cpi")
    return load_index_series(spark, f"{version.path}/fixed")


def fixed_base_index_structural(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    rules: HeadlineRules = PUBLISHED_RULES,
) -> DataFrame:
    """Compute the fixed-base index of a ragged hierarchy, using childless categories as leaves."""
    series = _compute_headline(spark, data_dir, period, rules, leaf_rule="structure")
    return order_by_date(series.selectExpr("date", "fixed_cpi AS cpi"))


def link_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    rules: HeadlineRules = PUBLISHED_RULES,
    output: str | None = None,
) -> DataFrame:
    """Compute and save the day-over-day link index."""
    with output_folder(spark, output, "link_index").new_version() as version:
        _save_headline(spark, data_dir, period, rules, version, links="link")
    return load_index_series(spark, f"{version.path}/links")


def chained_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    rules: HeadlineRules = PUBLISHED_RULES,
    output: str | None = None,
) -> DataFrame:
    """Save the daily links and their cumulative product, which omits days without a link."""
    with output_folder(spark, output, "chained_index").new_version() as version:
        _save_headline(spark, data_dir, period, rules, version, links="link")
        links = drop_null_index(load_index_series(spark, f"{version.path}/links"))
        save_series(
            links.withColumn("level", cumulative_product("cpi")),
            version,
            chained="level",
        )
    return load_index_series(spark, f"{version.path}/chained")


def catalog_to_index(
    spark: SparkSession,
    *,
    prices: str = "prices",
    products: str = "products",
    categories: str = "categories",
    database: Database | None = None,
    period: Period = INDEX_PERIOD,
    rules: HeadlineRules = PUBLISHED_RULES,
    output: str | None = None,
) -> DataFrame:
    """Compute and save the fixed-base, link and chained series directly from three SQL tables.

    Tables are read from ``database`` if given, otherwise from the Spark catalog. The required
    columns are ``date``, ``product_id`` and ``price`` for prices; ``product_id`` and
    ``category_id`` for products; and ``category_id``, ``weight`` and ``hierarchy`` for categories.
    Prices have no load order here, so the lowest price per product and day is used.
    """

    def read_table(table: str, *columns: str) -> DataFrame:
        if database and "date" in columns:
            df = read_database_days(spark, database, "date", period, table=table)
        elif database:
            df = read_database_table(spark, database, table=table)
        elif spark.catalog.tableExists(table):
            df = spark.table(table)
        else:
            raise ValueError(f"the catalog has no table {table}")
        return require_columns(df, table, columns)

    prices_df = read_table(prices, "date", "product_id", "price")
    products_df = read_table(products, "product_id", "category_id")
    leaves = leaves_by_level(
        read_table(categories, "category_id", "weight", "hierarchy")
    )

    daily = daily_prices(
        prices_df.withColumn("date", prices_df["date"].cast("date")), order=["price"]
    )
    series = headline.headline_series(daily, products_df, leaves, period, rules)
    series, _ = run_concurrently(
        spark,
        partial(materialize, series, "series"),
        partial(warn_about_weights, leaves),
    )
    with output_folder(spark, output, "catalog_to_index").new_version() as version:
        save_series(
            series, version, fixed="fixed_cpi", links="link", chained="chained_cpi"
        )
    return order_by_date(series)


def two_period_index(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Compute the index of the period's last day relative to its first, without forward fill."""
    products, leaves = load_products_and_leaves(spark, data_dir, "structure")
    return two_period.two_period_index(
        scan_prices(spark, data_dir), products, leaves, period
    )


def category_chained_index(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Chain each leaf's daily links first, then take the weighted mean of the leaves' levels."""
    return order_by_date(
        headline.mean_level(load_leaf_levels(spark, data_dir, period), period)
    )


def _collect_violations(
    prices: DataFrame, products: DataFrame, categories: DataFrame, days: DataFrame
) -> dict[str, int]:
    """Return the violation count of each failed validation rule, and log each as a warning."""
    weight_check = quality.level_weight_check(categories).selectExpr(
        "'levels_not_summing_to_one' AS rule", "count_if(NOT ok) AS violations"
    )
    checks = quality.validate_inputs(prices, products, categories, days).union(
        weight_check
    )
    violations = dict(checks.filter("violations > 0").collect())
    for rule, count in sorted(violations.items()):
        log.warning("%s: %d", rule, count)
    return violations


def price_index(
    spark: SparkSession,
    data_dir: str,
    *,
    algorithm: str | Sequence[str] = tuple(ALGORITHMS),
    period: Period = INDEX_PERIOD,
    base_date: date = DEFAULT_BASE_DATE,
    output: str | None = None,
) -> DataFrame:
    """Validate the inputs, then compute and save the series of one or more algorithms.

    ``fixed`` compares every day with each product's observed or forward-filled price on
    ``base_date``, which may lie outside the period. ``chain`` multiplies the rounded headline
    links, and ``category_chain`` chains each leaf before weighting. Invalid arguments and missing
    columns raise errors; data quality violations are reported and do not fail the job.
    """
    algorithms = (
        [algorithm] if isinstance(algorithm, str) else list(dict.fromkeys(algorithm))
    )
    if not algorithms or not set(algorithms) <= set(ALGORITHMS):
        raise ValueError(
            f"unknown algorithm in {algorithms}; choose from {', '.join(ALGORITHMS)}"
        )
    prices = scan_prices(spark, data_dir, check=True)
    products = scan_products(spark, data_dir, check=True)
    categories = scan_categories(spark, data_dir, check=True)
    # Materialize this aggregate because the key check and all series reuse it.
    product_days = materialize(aggregate_product_days(prices), "product-days")

    def compute_and_save(
        version: Version, input_period: Period, names: list[str]
    ) -> None:
        columns = {name: ALGORITHMS[name] for name in names}
        base = base_date if "fixed" in names else input_period.start
        series = headline.all_series(
            product_days, products, leaves_by_level(categories), input_period, base
        )
        series = series.filter(period.contains()).select("date", *columns.values())
        save_series(materialize(series, "series"), version, **columns)

    # Algorithms that read the same date range share one pass.
    algorithms_by_period = defaultdict(list)
    for name in algorithms:
        algorithms_by_period[
            period.including(base_date) if name == "fixed" else period
        ].append(name)
    with output_folder(spark, output, "price_index").new_version() as version:
        run_concurrently(
            spark,
            lambda: report(
                version,
                violations=_collect_violations(
                    prices, products, categories, product_days
                ),
            ),
            *(
                partial(compute_and_save, version, input_period, names)
                for input_period, names in algorithms_by_period.items()
            ),
        )
    return union_all(
        load_index_series(spark, f"{version.path}/{name}").selectExpr(
            f"'{name}' AS algorithm", "*"
        )
        for name in algorithms
    )


def _fixed_leaf_indices(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    prices_with_base = attach_base_price(
        daily_prices(scan_prices(spark, data_dir, period)), period.start
    )
    return elementary.leaf_indices(
        prices_with_base, *load_products_and_leaves(spark, data_dir), period
    )


def category_index(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Compute the daily fixed-base leaf indices that make up the headline index."""
    indices = elementary.filter_to_basket(_fixed_leaf_indices(spark, data_dir, period))
    return indices.filter("base_pairs > 0").selectExpr(
        "category_id", "date", "base_pairs AS pairs", "price_index"
    )


def normalized_index(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Normalize the fixed-base index by its covered weight, so missing leaves do not lower it."""
    return headline.normalized_index(
        _fixed_leaf_indices(spark, data_dir, period), period
    )


def category_chain(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Compute each leaf's daily link and its chained level."""
    return load_leaf_levels(spark, data_dir, period).drop("weight")


def hierarchy_index(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Roll up the chained leaf levels into a sub-index for every group in the hierarchy."""
    ancestors = build_category_closure(scan_categories(spark, data_dir))
    return headline.hierarchy_index(
        load_leaf_levels(spark, data_dir, period), ancestors
    )


def rebased_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    base: Period = BASE_YEAR,
) -> DataFrame:
    """Rebase each category's daily sub-index so that its mean over the base period is 100.

    ``period`` must cover the entire base period.
    """
    if base.start < period.start or base.end > period.end:
        raise ValueError(
            f"the period does not cover the base days, {base.start} to {base.end}"
        )
    return rebase(hierarchy_index(spark, data_dir, period=period), base)


def link_contributors(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Rank the price changes that moved each day's index most, to explain a jump before release."""
    daily = load_positive_daily_prices(spark, data_dir, period)
    return contributors.rank_link_contributors(
        daily, *load_products_and_leaves(spark, data_dir), period
    )


def chain_drift(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Measure the daily drift of the two chained indices from the fixed-base index."""
    product_days = aggregate_product_days(scan_prices(spark, data_dir, period))
    products, leaves = load_products_and_leaves(spark, data_dir)
    return headline.chain_drift(
        headline.all_series(product_days, products, leaves, period, period.start)
    )


def stale_limited_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    max_age: int = elementary.MAX_PRICE_AGE_DAYS,
) -> DataFrame:
    """Compute a chained index that expires forward-filled prices to drop discontinued products."""
    daily = load_positive_daily_prices(spark, data_dir, period)
    products, leaves = load_products_and_leaves(spark, data_dir)
    links = elementary.stale_limited_links(daily, products, leaves, period, max_age)
    return headline.chain_mean_links(links, period, ["pairs"])


def outlier_filtered_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    max_factor: int = elementary.MAX_DAILY_FACTOR,
) -> DataFrame:
    """Compute a chained index that excludes implausible day-over-day price changes."""
    daily = load_positive_daily_prices(spark, data_dir, period)
    products, leaves = load_products_and_leaves(spark, data_dir)
    links = elementary.outlier_filtered_links(
        daily, products, leaves, period, max_factor
    )
    return headline.chain_mean_links(links, period, ["pairs", "excluded"])


def replacement_linked_index(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Compute an index linking products to their replacements, to capture relaunch price rises."""
    products, leaves = load_products_and_leaves(spark, data_dir)
    return families.replacement_linked_index(
        scan_prices(spark, data_dir), products, leaves, period
    )


def unit_price_index(
    spark: SparkSession, data_dir: str, *, period: Period = INDEX_PERIOD
) -> DataFrame:
    """Compute an index of prices per gram, litre or piece, to capture shrinkflation."""
    prices = scan_prices(spark, data_dir)
    packs = scan_table(spark, data_dir, "product_packs")
    products, leaves = load_products_and_leaves(spark, data_dir)
    return order_by_date(
        unit_prices.unit_price_index(prices, products, leaves, packs, period)
    )
