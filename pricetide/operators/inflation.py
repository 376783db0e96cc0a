"""Monthly inflation reports, derived from the leaves' daily chained levels.

Every input has one row per leaf and day, with ``weight`` and ``index_level``, so its size
depends on the category tree and the calendar but not on the number of prices.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import safe_divide, weighted_mean
from pricetide.functions.dates import month_start
from pricetide.operators.elementary import leaf_history_window
from pricetide.operators.frames import unbounded_frame, running_frame
from pricetide.period import Period

TOTAL_SERIES = "total"
TRIMMED_SHARE = Decimal("0.1")
MONTHS_PER_YEAR = 12


def monthly_levels(levels: DataFrame) -> DataFrame:
    """Compute ``days``, ``mean_level`` and ``closing_level`` per leaf and month."""
    return levels.groupBy("category_id", "weight", month_start()).agg(
        F.count("*").cast("int").alias("days"),
        F.avg("index_level").alias("mean_level"),
        F.max_by("index_level", "date").alias("closing_level"),
    )


def _count_days_per_month(levels: DataFrame, period: Period) -> DataFrame:
    calendar = period.calendar(levels.sparkSession)
    return calendar.groupBy(month_start()).agg(F.count("*").cast("int").alias("days"))


def monthly_inflation(levels: DataFrame, period: Period) -> DataFrame:
    """Compute monthly mean levels and month-on-month and year-on-year ratios, per leaf and overall."""
    # Each leaf contributes to its own series with weight 1, and to the total with its basket weight.
    weighted_levels = monthly_levels(levels).selectExpr(
        "month",
        "days",
        "mean_level",
        f"""stack(2, string(category_id), 1D,
                     '{TOTAL_SERIES}', double(IF(weight > 0, weight, NULL))) AS (series, share)""",
    )
    total_series_months = _count_days_per_month(levels, period).withColumn(
        "series", F.lit(TOTAL_SERIES)
    )
    series_window = Window.partitionBy("series").orderBy("month")
    level = F.col("mean_level")
    return (
        weighted_levels.unionByName(total_series_months, allowMissingColumns=True)
        .groupBy("series", "month")
        .agg(
            F.max("days").alias("days"),
            weighted_mean(level, F.col("share")).alias("mean_level"),
        )
        .withColumns(
            {
                "month_ratio": safe_divide(level, F.lag(level).over(series_window)),
                "year_ratio": safe_divide(
                    level, F.lag(level, MONTHS_PER_YEAR).over(series_window)
                ),
            }
        )
    )


def category_contributions(levels: DataFrame) -> DataFrame:
    """Compute each positively weighted leaf's contribution to the total's monthly relative change."""
    opening_level = F.lag("closing_level", 1, 1.0).over(leaf_history_window("month"))
    opening_total = F.expr("sum(weight * opening_level)").over(
        Window.partitionBy("month")
    )
    weighted_change = F.expr("weight * (closing_level - opening_level)")
    return (
        monthly_levels(levels.filter("weight > 0"))
        .withColumn("opening_level", opening_level)
        .withColumn("contribution", safe_divide(weighted_change, opening_total))
        .select(
            "category_id", "month", "opening_level", "closing_level", "contribution"
        )
    )


def core_inflation(
    levels: DataFrame, period: Period, trim_share: Decimal = TRIMMED_SHARE
) -> DataFrame:
    """Compute the weighted mean, median and trimmed mean of the leaves' month-on-month ratios.

    The trimmed mean removes ``trim_share`` of the weight from each tail; leaves that span a cutoff
    get partial weight. The period's first month has no ratio and is omitted.
    """
    level = F.col("mean_level")
    change = F.col("change")
    change_window = Window.partitionBy("month").orderBy("change", "category_id")
    ranked = (
        monthly_levels(levels.filter("weight > 0"))
        .withColumn(
            "change",
            safe_divide(level, F.lag(level).over(leaf_history_window("month"))),
        )
        .withColumns(
            {
                "reached": F.sum("weight").over(running_frame(change_window)),
                "total": F.sum("weight").over(unbounded_frame(change_window)),
            }
        )
    )
    lower_bound = F.expr(f"greatest(reached - weight, {trim_share} * total)")
    upper_bound = F.expr(f"least(reached, {1 - trim_share} * total)")
    retained_weight = F.greatest(upper_bound - lower_bound, F.lit(0))
    measures = ranked.groupBy("month").agg(
        weighted_mean(change, F.col("weight")).alias("mean_ratio"),
        F.expr("min(change) FILTER (WHERE 2 * reached >= total) AS median_ratio"),
        weighted_mean(change, retained_weight).alias("trimmed_ratio"),
    )
    months = (
        _count_days_per_month(levels, period)
        .select("month")
        .filter(F.col("month") > period.start)
    )
    return months.join(measures, "month", "left")


def seasonally_adjusted(levels: DataFrame) -> DataFrame:
    """Decompose each leaf's monthly level using the classical ratio-to-moving-average method.

    The trend is a centred 2 x 12 moving average. Each calendar month's seasonal factor is its mean
    ratio to the trend, normalized so that the leaf's factors average 1.
    """
    half_year = MONTHS_PER_YEAR // 2
    leaf_window = leaf_history_window("month")
    level = F.col("mean_level")
    inner_sum = F.sum(level).over(leaf_window.rowsBetween(1 - half_year, half_year - 1))
    endpoint_sum = F.lag(level, half_year).over(leaf_window) + F.lead(
        level, half_year
    ).over(leaf_window)
    season_window = Window.partitionBy("category_id", F.month("month"))
    mean_across_seasons = F.expr("avg(IF(month = first_of_season, season_mean, NULL))")
    return (
        monthly_levels(levels)
        .withColumn("trend", (inner_sum + endpoint_sum / 2) / MONTHS_PER_YEAR)
        .withColumns(
            {
                "season_mean": F.avg(safe_divide(level, F.col("trend"))).over(
                    season_window
                ),
                "first_of_season": F.min("month").over(season_window),
            }
        )
        .withColumn(
            "seasonal_factor",
            safe_divide(
                F.col("season_mean"),
                mean_across_seasons.over(Window.partitionBy("category_id")),
            ),
        )
        .selectExpr(
            "category_id",
            "month",
            "mean_level",
            "trend",
            "seasonal_factor",
            "try_divide(mean_level, seasonal_factor) AS adjusted_level",
        )
    )
