"""Operations on index series. A series has at most one row per day, so it is always small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pricetide.operators.frames import running_frame, union_all
from pricetide.period import Period

SMOOTHING_DAYS = 30
DAYS_PER_YEAR = 365


def date_window() -> WindowSpec:
    return Window.orderBy("date")


def align_to_calendar(df: DataFrame, period: Period, *aggregates: Column) -> DataFrame:
    """Aggregate ``df`` by day, giving every day of the period a row even if it has no input.

    The input is unioned with a null-padded row per day, so the aggregates must ignore nulls.
    """
    return (
        union_all([df, period.calendar(df.sparkSession)])
        .groupBy("date")
        .agg(*aggregates)
    )


def order_by_date(series: DataFrame) -> DataFrame:
    """Sort the series by date in one partition, avoiding a distributed sort's sampling pass."""
    return series.coalesce(1).orderBy("date")


def cumulative_product(link: Column | str, window: WindowSpec | None = None) -> Column:
    """Return the running product of the non-null links, or null before the first one."""
    return F.product(link).over(running_frame(window or date_window()))


def drop_null_index(series: DataFrame) -> DataFrame:
    """Drop rows with a missing ``date`` or ``cpi``."""
    return series.dropna(subset=["date", "cpi"])


def rebase(levels: DataFrame, base: Period) -> DataFrame:
    """Rebase each category's ``index_level`` to ``points``, with its ``base`` period mean at 100."""
    level = F.col("index_level")
    base_mean = F.avg(F.when(base.contains(), level)).over(
        Window.partitionBy("category_id")
    )
    points = F.try_divide(100 * level, base_mean)
    return levels.select("category_id", "date", points.alias("points"))


def chain_link_series(links: DataFrame) -> DataFrame:
    """Chain-link each saved series, adding a 30-day moving average and a year-over-year ratio.

    ``links`` has ``series_id``, ``line_no``, ``date`` and the link in ``cpi``. Repeated dates
    in a series are deduplicated by keeping the highest ``line_no``.
    """
    window = Window.partitionBy("series_id").orderBy("day_number")
    previous_year_cpi = F.max("cpi").over(
        window.rangeBetween(-DAYS_PER_YEAR, -DAYS_PER_YEAR)
    )
    return (
        links.groupBy("series_id", "date")
        .agg(F.max_by("cpi", "line_no").alias("link"))
        .withColumn("day_number", F.unix_date("date"))
        .withColumn("cpi", cumulative_product("link", window))
        .select(
            "series_id",
            "date",
            "link",
            "cpi",
            F.avg("cpi")
            .over(window.rangeBetween(1 - SMOOTHING_DAYS, 0))
            .alias("mean_30_days"),
            F.try_divide("cpi", previous_year_cpi).alias("year_ratio"),
        )
    )
