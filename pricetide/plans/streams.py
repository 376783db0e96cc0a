"""Streaming jobs that consume the collector feed.

Each job processes the backlog of Parquet files in ``inbox`` and returns its result table. Rerunning
it with the same ``output`` resumes from its checkpoint. Without an inbox it replays the archived
``price_drops`` table as a stream.

Jobs that accept ``inbox_bytes``, the expected eventual size of the inbox, use it to size their
state on the first run. A replay uses the size of the archive instead.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import load_products_and_leaves
from pricetide.plans.outputs import log, output_path
from pricetide.sources.storage import get_total_bytes
from pricetide.sources.tables import table_path
from pricetide.streaming.feed import FeedJob, read_feed, replay_feed
from pricetide.streaming.history import ChainedIndexJob, PriceAlertsJob
from pricetide.streaming.monitoring import FeedMonitorJob, QuoteSessionsJob
from pricetide.streaming.prices import (
    CleanLinesJob,
    FirstDailyPricesJob,
    LatestPricesJob,
)

REPLAY_BATCHES = 3


def _process_backlog(job: FeedJob, data_dir: str, inbox: str | None) -> DataFrame:
    if inbox:
        stream_df = read_feed(job.spark, inbox)
    else:
        archive_path = table_path(data_dir, "price_drops")
        stream_df = replay_feed(
            job.spark, archive_path, f"{job.root}/replay", REPLAY_BATCHES
        )
    job.start(stream_df).awaitTermination()
    log.info("%s: caught up with the feed", job.root)
    return job.result()


def _archive_bytes(spark: SparkSession, data_dir: str) -> int:
    return get_total_bytes(spark, table_path(data_dir, "price_drops"))


def stream_clean_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Clean incoming lines, write valid ones to a table exactly once, and quarantine the rest."""
    job = CleanLinesJob(spark, output_path(spark, output, "stream_clean_prices"))
    return _process_backlog(job, data_dir, inbox)


def stream_first_daily_price(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain the first price per product and day, handling out-of-order data."""
    job = FirstDailyPricesJob(
        spark, output_path(spark, output, "stream_first_daily_price")
    )
    return _process_backlog(job, data_dir, inbox)


def stream_latest_price(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest price for each product."""
    job = LatestPricesJob(spark, output_path(spark, output, "stream_latest_price"))
    return _process_backlog(job, data_dir, inbox)


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    inbox_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Emit alerts on large price changes, and correct them when late data changes the history."""
    feed_bytes = inbox_bytes if inbox else _archive_bytes(spark, data_dir)
    job = PriceAlertsJob(
        spark, output_path(spark, output, "stream_price_alerts"), feed_bytes
    )
    return _process_backlog(job, data_dir, inbox)


def stream_chained_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    inbox: str | None = None,
    inbox_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain the category-chained index, revising past days when late data arrives."""
    root = output_path(spark, output, "stream_chained_index")
    feed_bytes = inbox_bytes if inbox else _archive_bytes(spark, data_dir)
    job = ChainedIndexJob(
        spark, root, *load_products_and_leaves(spark, data_dir), period, feed_bytes
    )
    with closing(job):
        return _process_backlog(job, data_dir, inbox)


def stream_feed_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Monitor each collector's daily volume and its invalid, duplicate and late lines."""
    job = FeedMonitorJob(spark, output_path(spark, output, "stream_feed_monitor"))
    return _process_backlog(job, data_dir, inbox)


def stream_quote_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    inbox: str | None = None,
    inbox_bytes: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each product's quotes to detect delistings and relistings."""
    feed_bytes = inbox_bytes if inbox else _archive_bytes(spark, data_dir)
    job = QuoteSessionsJob(
        spark, output_path(spark, output, "stream_quote_sessions"), feed_bytes
    )
    return _process_backlog(job, data_dir, inbox)
