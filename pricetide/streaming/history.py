"""Stateful jobs that need each product's full price history: alerts and the chained index.

The state holds each product's daily prices. A late line changes at most two transitions between
consecutive priced days, and only the changed transitions are emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from decimal import MAX_PREC, Context, Decimal
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricetide.functions.arithmetic import total_of
from pricetide.operators.categories import build_basket
from pricetide.operators.cleaning import validate_lines, with_integer_ids
from pricetide.operators.elementary import (
    compute_chain_levels,
    filter_to_basket,
    leaf_changes,
)
from pricetide.operators.frames import union_all
from pricetide.operators.headline import mean_level
from pricetide.period import INDEX_PERIOD, Period
from pricetide.session import pickle_module_by_value, temporary_settings
from pricetide.sources.storage import observe_metrics, read_parquet
from pricetide.sources.stored_tables import DailyTable
from pricetide.sources.versions import Version, VersionedFolder
from pricetide.streaming.feed import FeedJob, UpsertJob
from pricetide.streaming.product_state import (
    BUCKET_SETTINGS,
    Rows,
    get_or_init_bucket_count,
    track_product_state,
)

pickle_module_by_value(__name__)

ALERT_INCREASE_RATIO = Decimal("1.2")
ALERT_DECREASE_RATIO = Decimal("0.8")


class PriceTransition(NamedTuple):
    """A daily price and the previous one, if any. Prices that must be exact remain strings."""

    day: int
    price: str | float
    previous_day: int | None
    previous_price: str | float | None


def _deduplicate_daily_lines(lines: pd.DataFrame) -> pd.DataFrame:
    return lines.sort_values("drop_id").drop_duplicates(["product_id", "day"])


def _merge_into_history(history: Rows, lines: Iterable[tuple]) -> Rows:
    """Merge ``(day, drop_id, price)`` rows in day order, keeping the lowest ``drop_id`` per day."""
    rows_by_day = {row[0]: row for row in history}
    for line in lines:
        rows_by_day[line[0]] = min(line, rows_by_day.get(line[0], line))
    return sorted(rows_by_day.values())


def _build_transitions(history: Rows) -> set[PriceTransition]:
    days = [row[0] for row in history]
    prices = [row[2] for row in history]
    return set(map(PriceTransition, days, prices, [None, *days], [None, *prices]))


def _track_transitions(
    validated_lines: DataFrame,
    price: Column,
    build_changes: Callable[[set[PriceTransition], set[PriceTransition]], Rows],
    schema: str,
    buckets: int | None,
) -> DataFrame:
    """Apply ``build_changes`` to the price transitions that valid lines retract and add."""

    def diff_histories(before: Rows, after: Rows) -> Rows:
        old = _build_transitions(before)
        new = _build_transitions(after)
        return build_changes(old - new, new - old)

    lines = validated_lines.where("reason IS NULL").select(
        "product_id", F.unix_date("date").alias("day"), "drop_id", price.alias("price")
    )
    return track_product_state(
        lines,
        _deduplicate_daily_lines,
        _merge_into_history,
        diff_histories,
        schema,
        buckets,
    )


def is_alert(step: PriceTransition) -> bool:
    """Check whether a price change reaches an alert threshold, using exact decimal arithmetic."""
    if step.previous_price is None:
        return False
    context = Context(prec=MAX_PREC)
    previous_price = Decimal(step.previous_price)
    low, high = (
        context.multiply(ratio, previous_price)
        for ratio in (ALERT_DECREASE_RATIO, ALERT_INCREASE_RATIO)
    )
    return not low < Decimal(step.price) < high


def _get_alert_changes(
    withdrawn: set[PriceTransition], added: set[PriceTransition]
) -> Rows:
    """Return alert upserts, with a tombstone (null prices) for each retracted alert."""
    alerts = {step.day: (None, None, None) for step in filter(is_alert, withdrawn)}
    for step in filter(is_alert, added):
        alerts[step.day] = (
            float(step.price),
            step.previous_day,
            float(step.previous_price),
        )
    return [(day, *values) for day, values in alerts.items()]


class PriceAlertsJob(UpsertJob):
    """Maintains a table of large price changes. Late lines can add, update or retract alerts."""

    NAME, KEY = "alerts", ("product_id", "date")
    SCHEMA = (
        "product_id string, date date, price double, previous_date date, "
        "previous_price double, ratio double"
    )
    SETTINGS = BUCKET_SETTINGS

    def prepare(self, lines: DataFrame) -> DataFrame:
        schema = "day int, price double, previous_day int, previous_price double"
        buckets = get_or_init_bucket_count(self.spark, self.root, self.feed_bytes)
        changes = _track_transitions(
            validate_lines(lines), F.trim("price"), _get_alert_changes, schema, buckets
        )
        return changes.selectExpr(
            "product_id",
            "date_from_unix_date(day) AS date",
            "price",
            "date_from_unix_date(previous_day) AS previous_date",
            "previous_price",
            "price / previous_price AS ratio",
        )

    def result(self) -> DataFrame:
        return self.table.read().where("price IS NOT NULL")


def _get_chain_deltas(
    withdrawn: set[PriceTransition], added: set[PriceTransition]
) -> Rows:
    """Return nonzero ``(day, entered, log_step)`` deltas for the product's leaf category totals.

    Dropping zero deltas keeps unchanged prices out of the shuffle for the basket join.
    """
    deltas = (
        (
            (step.day, 0, sign * (log(step.price) - log(step.previous_price)))
            if step.previous_price
            else (step.day, sign, 0.0)
        )
        for sign, transitions in ((-1, withdrawn), (1, added))
        for step in transitions
    )
    return [
        (day, entered, log_step)
        for day, entered, log_step in deltas
        if entered or log_step
    ]


class ChainedIndexJob(FeedJob):
    """Maintains the daily category-chained index, revising it for late lines.

    Daily leaf category totals are additive, so each batch subtracts retracted transitions and adds
    new ones. The series is then recomputed from those totals (one row per leaf and day) and
    overwritten from the earliest day affected by the batch.

    The basket is repartitioned and sorted by product at startup, then persisted to executor disk
    and reused in every batch's join until :meth:`close`.
    """

    TOTALS_SCHEMA = "category_id bigint, date date, entered bigint, log_step double"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        products: DataFrame,
        leaves: DataFrame,
        period: Period = INDEX_PERIOD,
        feed_bytes: int | None = None,
    ):
        super().__init__(spark, root, feed_bytes)
        basket = build_basket(products, leaves).repartition("product_id")
        self.listed = basket.sortWithinPartitions("product_id")
        self.leaves, self.period = leaves, period
        self.sink = VersionedFolder(spark, f"{root}/leaf_totals")
        self.series = DailyTable(spark, f"{root}/series", "date date, cpi double")

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        # AQE would coalesce the basket into a few large tasks and hide its output partitioning.
        with temporary_settings(self.spark, {"spark.sql.adaptive.enabled": "false"}):
            self.listed.persist(StorageLevel.DISK_ONLY).count()
        return super().start(lines, interval)

    def close(self) -> None:
        """Unpersist the basket once the stream has stopped. The job can still be restarted."""
        self.listed.unpersist()

    def prepare(self, lines: DataFrame) -> DataFrame:
        validated_lines = with_integer_ids(validate_lines(lines), "product_id")
        period_lines = validated_lines.where(self.period.contains()).dropna(
            subset="product_id"
        )
        schema = "day int, entered int, log_step double"
        buckets = get_or_init_bucket_count(self.spark, self.root, self.feed_bytes)
        deltas = _track_transitions(
            period_lines, F.col("amount"), _get_chain_deltas, schema, buckets
        )
        return deltas.withColumn("date", F.date_from_unix_date("day"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_version = self.sink.write_once(
            lambda version: self._revise(batch_df, version), batch_id
        )
        first_day = (
            totals_version.notes["first_day"]
            if batch_id
            else self.period.start.isoformat()
        )
        if first_day and not self.series.folder.has(batch_id):
            affected_period = Period(date.fromisoformat(first_day), self.period.end)
            levels = compute_chain_levels(
                self._read_totals(totals_version), self.leaves, self.period
            )
            series = mean_level(
                levels.where(affected_period.contains()), affected_period
            )
            self.series.replace_days(series, affected_period.days(), batch_id)

    def result(self) -> DataFrame:
        return self.series.read().orderBy("date")

    def _read_totals(self, version: Version | None) -> DataFrame:
        return read_parquet(
            self.spark, self.TOTALS_SCHEMA, [version.path] if version else []
        )

    def _revise(self, deltas: DataFrame, version: Version) -> None:
        measures = {name: F.col(name) for name in ("entered", "log_step")}
        # The basket grows with the product count, so avoid a broadcast even if it compresses well.
        basket = self.listed.hint("merge")
        changes = filter_to_basket(
            leaf_changes(deltas, basket, revised=F.lit(1), **measures)
        )
        previous_totals = self._read_totals(
            self.sink.get(version.number - 1) if version.number else None
        )
        sum_exprs = map(total_of, ["revised", *measures])
        totals = (
            union_all([changes, previous_totals])
            .groupBy("category_id", "date")
            .agg(*sum_exprs)
        )
        totals, observation = observe_metrics(
            totals, first_day=F.expr("min(IF(revised > 0, date, NULL))")
        )
        totals.drop("revised").write.parquet(version.path)
        version.notes.update(observation.get)
