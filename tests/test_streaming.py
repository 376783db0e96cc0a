"""Tests for streaming jobs with late-arriving data, duplicate deliveries and failures between commits."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pricetide.operators.elementary import leaf_changes
from pricetide.period import Period
from pricetide.plans import loading_sql, streams, streams_sql
from pricetide.plans.inputs import load_products_and_leaves
from pricetide.sources.versions import VersionedFolder
from pricetide.streaming import history
from pricetide.streaming.feed import FeedJob, read_feed
from pricetide.streaming.history import ChainedIndexJob, PriceAlertsJob
from pricetide.streaming.monitoring import QuoteSessionsJob
from pricetide.streaming.prices import (
    CleanLinesJob,
    FirstDailyPricesJob,
    LatestPricesJob,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.datasets import ARRIVAL_TIME, read_rows, write_table


def write_inbox_file(inbox: Path, rows: list[tuple]) -> Path:
    inbox.mkdir(exist_ok=True)
    path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
    write_table(path, "price_drops", rows)
    return path


def process_quote_batch(job: FeedJob, *quotes: tuple[int, str, str]) -> None:
    """Write ``(drop_id, day, price)`` quotes for product 7 as one batch and run the job to completion."""
    inbox = Path(f"{job.root}-inbox")
    write_inbox_file(
        inbox,
        [
            (n, "a_1.csv", ARRIVAL_TIME, "7", "1", None, price, day)
            for n, day, price in quotes
        ],
    )
    job.start(read_feed(job.spark, str(inbox))).awaitTermination()


@pytest.mark.parametrize(
    ("job", "sql", "last_table"),
    [
        (streams.stream_clean_prices, streams_sql.STREAM_CLEAN_PRICES, "clean"),
        (
            streams.stream_first_daily_price,
            streams_sql.STREAM_FIRST_DAILY_PRICE,
            "daily",
        ),
        (streams.stream_latest_price, streams_sql.STREAM_LATEST_PRICE, "latest"),
        (streams.stream_price_alerts, streams_sql.STREAM_PRICE_ALERTS, "alerts"),
        (streams.stream_chained_index, streams_sql.STREAM_CHAINED_INDEX, "series"),
        (streams.stream_feed_monitor, streams_sql.STREAM_FEED_MONITOR, "counts"),
        (streams.stream_quote_sessions, streams_sql.STREAM_QUOTE_SESSIONS, "sessions"),
    ],
    ids=["clean", "first", "latest", "alerts", "index", "monitor", "sessions"],
)
def test_restart_after_mid_batch_failure_is_exactly_once(
    spark, odd_dir, tmp_path, stop_before_commit, job, sql, last_table
):
    inbox = tmp_path / "inbox"
    rows = read_rows(odd_dir, "price_drops")

    def run_job():
        return job(spark, odd_dir, inbox=str(inbox), output=str(tmp_path))

    write_inbox_file(inbox, rows[:500])
    run_job()
    write_inbox_file(inbox, rows[500:])
    stop_before_commit(f"/{last_table}/_commits/000001")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_job()
    assert_matches_sql(run_job(), odd_dir, sql)


def test_replay_runs_multiple_batches_and_quarantines_rows_once(
    spark, odd_dir, tmp_path
):
    streams.stream_clean_prices(spark, odd_dir, output=str(tmp_path))
    job = CleanLinesJob(spark, f"{tmp_path}/stream_clean_prices")
    assert job.tables.folder.numbers() == list(range(streams.REPLAY_BATCHES))
    assert_matches_sql(job.quarantine(), odd_dir, loading_sql.QUARANTINE_PRICE_DROPS)


def test_backlog_is_processed_in_size_limited_batches(spark, odd_dir, tmp_path):
    rows = read_rows(odd_dir, "price_drops")
    job = LatestPricesJob(spark, f"{tmp_path}/job")
    sizes = [
        write_inbox_file(tmp_path / "inbox", rows[part::4]).stat().st_size
        for part in range(4)
    ]
    job.start(read_feed(spark, f"{tmp_path}/inbox", 2 * max(sizes))).awaitTermination()
    assert job.sink.count() == 2
    assert_matches_sql(job.result(), odd_dir, streams_sql.STREAM_LATEST_PRICE)


def test_multi_file_archive_is_replayed_in_place(spark, odd_dir, tmp_path):
    rows = read_rows(odd_dir, "price_drops")
    for part in range(streams.REPLAY_BATCHES):
        write_inbox_file(
            tmp_path / "price_drops.parquet", rows[part :: streams.REPLAY_BATCHES]
        )
    latest_df = streams.stream_latest_price(spark, str(tmp_path), output=str(tmp_path))
    assert_matches_sql(latest_df, odd_dir, streams_sql.STREAM_LATEST_PRICE)
    assert (
        VersionedFolder(spark, f"{tmp_path}/stream_latest_price/replay").latest()
        is None
    )


def test_state_survives_failure_between_write_and_checkpoint(spark, tmp_path):
    class FailAfterWriteJob(LatestPricesJob):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise InterruptedError

    with pytest.raises(StreamingQueryException):
        process_quote_batch(
            FailAfterWriteJob(spark, f"{tmp_path}/job"), (5, "2026-01-05", "10")
        )
    job = LatestPricesJob(spark, f"{tmp_path}/job")
    process_quote_batch(job, (1, "2026-01-01", "7"))
    assert_rows(job.result(), [("7", date(2026, 1, 5), 5, "1", 10.0, date(2026, 1, 1))])


def test_file_with_old_modification_time_is_still_read(spark, tmp_path):
    job = QuoteSessionsJob(spark, f"{tmp_path}/job")
    process_quote_batch(job, (1, "2026-01-01", "1"))
    old_file = write_inbox_file(
        tmp_path / "job-inbox",
        [(2, "a_1.csv", ARRIVAL_TIME, "8", "1", None, "1", "20200101")],
    )
    os.utime(old_file, (0, 1_000_000_000))
    process_quote_batch(job)
    assert_rows(job.result().select("product_id"), [("7",), ("8",)])


def test_job_with_trigger_interval_picks_up_new_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    job = PriceAlertsJob(spark, f"{tmp_path}/job")
    write_inbox_file(
        inbox, [(1, "a_1.csv", ARRIVAL_TIME, "7", "1", None, "10", "20260101")]
    )
    query = job.start(read_feed(spark, str(inbox)), interval="1 second")
    try:
        query.processAllAvailable()
        new_file = write_inbox_file(
            tmp_path / "new",
            [(2, "a_2.csv", ARRIVAL_TIME, "7", "1", None, "5", "20260102")],
        )
        new_file.rename(inbox / "later.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().select("ratio"), [(0.5,)])


def test_late_record_retracts_alert(spark, tmp_path):
    job = PriceAlertsJob(spark, f"{tmp_path}/job")
    process_quote_batch(job, (1, "2026-01-01", "0.35"), (2, "2026-01-09", "0.42"))
    assert_rows(
        job.result(), [("7", date(2026, 1, 9), 0.42, date(2026, 1, 1), 0.35, 1.2)]
    )
    process_quote_batch(job, (3, "2026-01-05", "0.38"))
    assert_rows(job.result(), [])


def test_alerts_compare_prices_at_full_precision(spark, tmp_path):
    job = PriceAlertsJob(spark, f"{tmp_path}/job")
    prices = [
        "10",
        f"11.{'9' * 19}",
        "10",
        f"8.{'0' * 40}1",
        "1" + "0" * 40,
        "11" + "9" * 39,
    ]
    process_quote_batch(
        job, *((n, f"2026-01-0{n}", price) for n, price in enumerate(prices, start=1))
    )
    assert_rows(job.result().select("date"), [(date(2026, 1, 5),)])


@pytest.mark.parametrize(
    "kind", [FirstDailyPricesJob, PriceAlertsJob, QuoteSessionsJob]
)
def test_batch_writes_only_changes_without_reading_history(spark, tmp_path, kind):
    job = kind(spark, f"{tmp_path}/job")
    process_quote_batch(
        job, *((year, f"{year}-01-01", str(1 + year % 2)) for year in range(1900, 2020))
    )
    # Corrupt the first batch's output so the next batch has to rely on the state store alone.
    for path in tmp_path.glob("job/*/v000000-*/changes/*.parquet"):
        path.write_bytes(b"unreadable")
    process_quote_batch(job, (2020, "2020-01-01", "1"), (1999, "1999-01-01", "2"))
    assert spark.read.parquet(f"{job.sink.get(1).path}/changes").count() == 1


def test_late_record_merges_two_sessions(spark, tmp_path):
    job = QuoteSessionsJob(spark, f"{tmp_path}/job")
    process_quote_batch(job, (1, "2026-01-01", "1"), (2, "2026-02-01", "1"))
    assert job.result().count() == 2
    process_quote_batch(job, (3, "2026-01-02", "1"), (1, "2026-01-01", "1"))
    assert_rows(job.result(), [("7", date(2026, 1, 1), date(2026, 2, 1), 3)])


def test_index_is_rewritten_from_earliest_affected_date(spark, odd_dir, tmp_path):
    job = ChainedIndexJob(
        spark, f"{tmp_path}/job", *load_products_and_leaves(spark, odd_dir)
    )
    rows = read_rows(odd_dir, "price_drops")
    recent_rows = [row for row in rows if (row[-1] or "").startswith("2028-05")]
    for batch in ([row for row in rows if row not in recent_rows], recent_rows):
        write_inbox_file(tmp_path / "inbox", batch)
        job.start(read_feed(spark, f"{tmp_path}/inbox")).awaitTermination()
    assert job.series.folder.get(1).notes["days"][0].startswith("2028-05")
    assert_matches_sql(job.result(), odd_dir, streams_sql.STREAM_CHAINED_INDEX)


def test_batch_does_not_shuffle_or_broadcast_basket(
    spark, odd_dir, tmp_path, monkeypatch
):
    baskets, plans = [], []

    def spy_leaf_changes(revisions_df, basket_df, **measures):
        changes_df = leaf_changes(revisions_df, basket_df, **measures)
        baskets.append(basket_df)
        plans.append(changes_df._jdf.queryExecution().executedPlan().toString())
        assert basket_df.storageLevel.useDisk and not basket_df.storageLevel.useMemory
        return changes_df

    monkeypatch.setattr(history, "leaf_changes", spy_leaf_changes)
    series_df = streams.stream_chained_index(spark, odd_dir, output=str(tmp_path))
    assert_matches_sql(series_df, odd_dir, streams_sql.STREAM_CHAINED_INDEX)
    assert len(plans) == streams.REPLAY_BATCHES
    for plan in plans:
        uncached_plan = plan.partition("InMemoryRelation")[0]
        assert uncached_plan.count("Exchange") == 1 and "Broadcast" not in uncached_plan
    assert not baskets[-1].storageLevel.useDisk


def test_unchanged_price_does_not_revise_index(spark, tmp_path):
    products_df = spark.sql("SELECT 7L AS product_id, 1L AS category_id")
    leaves_df = spark.sql("SELECT 1L AS category_id, 1.0 AS weight")
    period = Period(date(2026, 1, 1), date(2026, 1, 4))
    job = ChainedIndexJob(spark, f"{tmp_path}/job", products_df, leaves_df, period)
    process_quote_batch(job, (1, "2026-01-01", "10"))
    process_quote_batch(
        job,
        (2, "2026-01-03", " 10.0"),
        (3, "2026-01-04", "15"),
        (4, "2026-01-02", None),
    )
    assert job.series.folder.get(1).notes["days"] == ["2026-01-04"]
    # A late record turns the unchanged price into a price decrease.
    process_quote_batch(job, (5, "2026-01-02", "20"), (5, "2026-01-02", "20"))
    job.close()
    assert [row.cpi for row in job.result().collect()] == pytest.approx([1, 2, 1, 1.5])
