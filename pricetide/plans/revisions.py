"""Jobs that update a published series by appending new days or restating past ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import merging
from pricetide.operators.elementary import leaf_indices
from pricetide.operators.frames import unbounded_frame, union_all
from pricetide.operators.headline import (
    HEADLINE_SCHEMA,
    aggregate_leaf_indices,
    headline_series,
)
from pricetide.operators.panel import daily_prices, product_window
from pricetide.operators.series import order_by_date
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import load_products_and_leaves
from pricetide.plans.outputs import log, output_path, report
from pricetide.session import run_concurrently
from pricetide.sources.storage import materialize, observe_metrics, read_parquet
from pricetide.sources.stored_tables import DailyTable
from pricetide.sources.tables import scan_table, scan_prices
from pricetide.sources.versions import Version, VersionedFolder

# End dates of the incremental runs before the final run, which ends with the period.
EARLIER_RUN_ENDS = (date(2027, 12, 31), date(2028, 5, 14))


class IncrementalSeries:
    """The fixed-base, link and chained series, computed incrementally from persisted state.

    Each run commits its new days together with the state for the next run: each product's base
    and latest price, the chained index level, and whether the last day was priced.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.runs = VersionedFolder(spark, root)

    def read(self) -> DataFrame:
        paths = (
            f"{self.runs.get(run_number).path}/days"
            for run_number in self.runs.numbers()
        )
        return order_by_date(read_parquet(self.spark, HEADLINE_SCHEMA, paths))

    def extend(
        self, prices: DataFrame, products: DataFrame, leaves: DataFrame, period: Period
    ) -> None:
        """Append the days of ``period`` that are not stored yet, reading only their prices."""
        last_run = self.runs.latest()
        if last_run and last_run.notes["base_date"] != str(period.start):
            raise ValueError(
                f"the stored series starts on {last_run.notes['base_date']}"
            )
        watermark = date.fromisoformat(last_run.notes["through"]) if last_run else None
        if watermark and watermark >= period.end:
            return
        new_period = (
            Period(watermark + timedelta(1), period.end) if watermark else period
        )

        daily_df = materialize(
            daily_prices(prices.filter(new_period.contains())), "daily-prices"
        )
        is_base_date = F.col("date") == period.start
        history_df = daily_df.withColumn(
            "base_price", F.when(is_base_date, F.col("price"))
        )
        if last_run:
            prev_state_df = read_parquet(
                self.spark, history_df.drop("date").schema, [f"{last_run.path}/state"]
            )
            history_df = union_all(
                [history_df, prev_state_df.withColumn("date", F.lit(watermark))]
            )
        state_df = history_df.groupBy("product_id").agg(
            F.max_by("price", "date").alias("price"),
            F.max("base_price").alias("base_price"),
        )
        series_df, observation = observe_metrics(
            self._continue(history_df, products, leaves, new_period, last_run),
            level=F.expr("max_by(chained_cpi, IF(link IS NULL, NULL, date))"),
            priced=F.max_by("priced", "date"),
        )

        with self.runs.new_version() as run:
            run_concurrently(
                self.spark,
                lambda: series_df.drop("priced").write.parquet(f"{run.path}/days"),
                lambda: state_df.write.parquet(f"{run.path}/state"),
            )
            metrics = observation.get
            if metrics["level"] is None:
                metrics["level"] = last_run.notes["level"] if last_run else 1.0
            report(run, base_date=period.start, through=period.end, **metrics)

    @staticmethod
    def _continue(
        history: DataFrame,
        products: DataFrame,
        leaves: DataFrame,
        days: Period,
        last_run: Version | None,
    ) -> DataFrame:
        """Compute the series for ``days``, treating saved prices as observed the day before."""
        with_base_df = history.withColumn(
            "base_price", F.max("base_price").over(unbounded_frame(product_window()))
        )
        if last_run is None:
            return aggregate_leaf_indices(
                leaf_indices(with_base_df, products, leaves, days), days
            )
        extended_period = days.including(days.start - timedelta(1))
        quotes = F.when(
            F.col("date") == extended_period.start, int(last_run.notes["priced"])
        )
        indices_df = leaf_indices(with_base_df, products, leaves, extended_period)
        indices_df = indices_df.withColumn("quotes", quotes.otherwise(F.col("quotes")))
        return aggregate_leaf_indices(
            indices_df, extended_period, level=last_run.notes["level"]
        ).filter(days.contains())


def append_index_days(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    run_ends: Sequence[date] = EARLIER_RUN_ENDS,
    output: str | None = None,
) -> DataFrame:
    """Extend the stored series to the end of the period without rereading historical prices.

    Processing is split into incremental runs at ``run_ends``. Days already stored are skipped.
    """
    series = IncrementalSeries(spark, output_path(spark, output, "index_series"))
    prices = scan_prices(spark, data_dir)
    products, leaves = load_products_and_leaves(spark, data_dir)
    for run_end in [
        *sorted(day for day in run_ends if period.start <= day < period.end),
        period.end,
    ]:
        series.extend(prices, products, leaves, Period(period.start, run_end))
    return series.read()


def published_chain(spark: SparkSession, root: str) -> DailyTable:
    """Return the table of published links and chained levels. Version 0 is the initial release."""
    return DailyTable(spark, root, "date date, link double, chained_cpi double")


def _join_before_and_after(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        before.alias("before")
        .join(after.alias("after"), "date", "right")
        .selectExpr(
            "date",
            "before.link AS link_before",
            "after.link AS link_after",
            "before.chained_cpi AS chained_before",
            "after.chained_cpi AS chained_after",
            "before.link IS DISTINCT FROM after.link AS revised",
        )
    )


def restate(table: DailyTable, series: DataFrame, period: Period) -> None:
    """Overwrite the stored days starting at the first whose link differs in ``series``, if any."""
    revisions_df = _join_before_and_after(table.read(), series).filter("revised")
    first_revised_date, revised_count = revisions_df.agg(
        F.min("date"), F.count("*")
    ).first()
    if revised_count:
        affected_period = Period(first_revised_date, period.end)
        table.replace_days(
            series.filter(affected_period.contains()), affected_period.days()
        )
        log.info(
            "restated the series from %s; %d links changed",
            first_revised_date,
            revised_count,
        )


def restate_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    output: str | None = None,
) -> DataFrame:
    """Restate the chained index with late-arriving and corrected prices, and flag revised days."""
    table = published_chain(spark, output_path(spark, output, "published_chain"))
    products, leaves = load_products_and_leaves(spark, data_dir)
    stored_df = merging.with_null_drop_id(
        daily_prices(scan_prices(spark, data_dir, period))
    )
    lines_df = merging.filter_loadable_lines(
        scan_table(spark, data_dir, "price_drops")
    ).filter(period.contains())
    merged_df = merging.merge_prices(
        stored_df, merging.get_latest_price_updates(lines_df).select(stored_df.columns)
    )

    def compute_chained_series(daily: DataFrame) -> DataFrame:
        return headline_series(daily, products, leaves, period).drop("fixed_cpi")

    def publish_initial_version() -> None:
        if not table.folder.has(0):
            table.replace_days(compute_chained_series(stored_df), period.days())

    _, corrected_df = run_concurrently(
        spark,
        publish_initial_version,
        lambda: materialize(compute_chained_series(merged_df), "series"),
    )
    restate(table, corrected_df, period)
    return order_by_date(_join_before_and_after(table.read(as_of=0), table.read()))
