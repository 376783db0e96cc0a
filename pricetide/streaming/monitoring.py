"""Feed monitoring: collector delivery metrics and product quote sessions."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import indicator, total_of
from pricetide.functions.dates import to_utc_date
from pricetide.operators.cleaning import validate_lines, clean_prices
from pricetide.operators.frames import union_all
from pricetide.session import pickle_module_by_value
from pricetide.streaming.feed import UpsertJob, deduplicate_feed
from pricetide.streaming.product_state import (
    BUCKET_SETTINGS,
    Rows,
    get_or_init_bucket_count,
    track_product_state,
)

pickle_module_by_value(__name__)

LATE_AFTER_DAYS = 2
SESSION_GAP_DAYS = 30


class FeedMonitorJob(UpsertJob):
    """Counts delivered, distinct, invalid, late and early lines per collector and arrival date."""

    NAME, KEY = "counts", ("collector", "arrival_date")
    COUNTS = (
        "deliveries",
        "distinct_lines",
        "invalid_lines",
        "late_lines",
        "early_lines",
    )
    SCHEMA = "collector string, arrival_date date, " + ", ".join(
        f"{n} bigint" for n in COUNTS
    )

    def prepare(self, lines: DataFrame) -> DataFrame:
        arrival_date = to_utc_date("arrived_at")
        collector = F.substring_index("file_name", "_", 1)
        key_columns = [collector.alias("collector"), arrival_date.alias("arrival_date")]
        delay_days = F.when(F.isnull("reason"), F.datediff(arrival_date, "date"))
        quality_flags = validate_lines(lines).select(
            *key_columns,
            "drop_id",
            F.lit(1).alias("distinct_lines"),
            indicator(F.isnotnull("reason")).alias("invalid_lines"),
            indicator(delay_days > LATE_AFTER_DAYS).alias("late_lines"),
            indicator(delay_days < 0).alias("early_lines"),
        )
        deliveries = lines.select(*key_columns, F.lit(1).alias("deliveries"))
        line_metrics = union_all([deliveries, deduplicate_feed(quality_flags)])
        return line_metrics.groupBy(*self.KEY).agg(*map(total_of, self.COUNTS))


def _count_daily_quotes(lines: pd.DataFrame) -> pd.DataFrame:
    return lines.groupby(["product_id", "day"], as_index=False, sort=False).sum()


def merge_sessions(sessions: Rows, days: Iterable[tuple]) -> Rows:
    """Merge ``(day, quotes)`` rows into a product's ``(first day, last day, quotes)`` sessions."""
    merged = []
    for start, end, quote_count in sorted(
        [*sessions, *((day, day, n) for day, n in days)]
    ):
        if merged and start - merged[-1][1] <= SESSION_GAP_DAYS:
            start, previous_end, previous_count = merged.pop()
            end = max(end, previous_end)
            quote_count = quote_count + previous_count
        merged.append((start, end, quote_count))
    return merged


def _get_session_changes(before: Rows, after: Rows) -> Rows:
    """Return session upserts, with a tombstone (zero quotes) where a start day moved earlier."""
    retracted_starts = {session[0] for session in before} - {
        session[0] for session in after
    }
    return [
        *(set(after) - set(before)),
        *((start, start, 0) for start in retracted_starts),
    ]


class QuoteSessionsJob(UpsertJob):
    """Sessionizes each product's quotes. Late data can extend a session or merge two."""

    NAME, KEY = "sessions", ("product_id", "first_date")
    SCHEMA = "product_id string, first_date date, last_date date, quotes bigint"
    SETTINGS = BUCKET_SETTINGS

    def prepare(self, lines: DataFrame) -> DataFrame:
        valid_lines = deduplicate_feed(
            clean_prices(lines).select("drop_id", "product_id", "date")
        )
        return track_product_state(
            valid_lines.selectExpr(
                "product_id", "unix_date(date) AS day", "1L AS quotes"
            ),
            _count_daily_quotes,
            merge_sessions,
            _get_session_changes,
            change_schema="first int, last int, quotes bigint",
            buckets=get_or_init_bucket_count(self.spark, self.root, self.feed_bytes),
        ).select(
            "product_id",
            *(
                F.date_from_unix_date(bound).alias(f"{bound}_date")
                for bound in ("first", "last")
            ),
            "quotes",
        )

    def result(self) -> DataFrame:
        return self.table.read().where("quotes > 0")
