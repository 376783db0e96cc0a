"""Test that products sharing a state store key keep independent histories."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from pricetide.plans import streams, streams_sql
from pricetide.session import temporary_settings
from pricetide.streaming.product_state import (
    FEED_BYTES_PER_BUCKET,
    get_or_init_bucket_count,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.datasets import ARRIVAL_TIME, write_tables
from tests.test_streaming import write_inbox_file

PRODUCT_COUNT = 1500
JOBS = [
    pytest.param(
        streams.stream_quote_sessions, streams_sql.STREAM_QUOTE_SESSIONS, id="sessions"
    ),
    pytest.param(
        streams.stream_price_alerts, streams_sql.STREAM_PRICE_ALERTS, id="alerts"
    ),
    pytest.param(
        streams.stream_chained_index, streams_sql.STREAM_CHAINED_INDEX, id="index"
    ),
]


def make_feed_line(
    drop_id: int, product_id: str | None, day: str | None, price: str | None
) -> tuple:
    return drop_id, "a_1.csv", ARRIVAL_TIME, product_id, "1", None, price, day


def make_skewed_feed_lines() -> list[tuple]:
    """Build a synthetic feed with many products, a hot key, malformed or null fields and duplicates."""
    edge_case_ids = [None, "", "NA", "007", " 7", '"7",[', "货号\U0001f600"]
    product_ids = [*map(str, range(PRODUCT_COUNT)), *edge_case_ids]
    quotes = [("2026-03-01", "10"), ("2026-01-01", " 13.0 "), ("2026-01-31", "+11")]
    records = [
        (product_id, day, price) for day, price in quotes for product_id in product_ids
    ]
    records += [
        ("7", f"2026-{1 + n % 12}-{1 + n % 7}", str(5 + n % 11)) for n in range(1000)
    ]
    records += [("8", None, "1"), ("8", "2026-02-30", "1"), ("8", "2026-06-01", None)]
    lines = [
        make_feed_line(len(records) - n, *record) for n, record in enumerate(records)
    ]
    return lines + lines[::9]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    # Include products that are duplicated, in two leaf categories, in none, or not in the catalogue.
    product_categories = [(n, n % 3) for n in range(5, PRODUCT_COUNT)] + [
        (7, 1),
        (7, 2),
        (8, None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        price_drops=make_skewed_feed_lines(),
        products=[
            (product_id, category_id, "item", None)
            for product_id, category_id in product_categories
        ],
        categories=[
            (1, "a", Decimal("0.25"), 3, None),
            (2, "b", Decimal("0.75"), 3, None),
        ],
    )


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_replay_uses_far_fewer_state_keys_than_products(
    spark, crowded_dir, tmp_path, job, sql
):
    # Use a small batch size so that a product's rows reach Python in multiple Arrow batches.
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        result = job(spark, crowded_dir, output=str(tmp_path))
    assert_matches_sql(result, crowded_dir, sql)
    state = spark.read.format("statestore").load(
        f"{tmp_path}/{job.__name__}/checkpoint"
    )
    assert state.count() < PRODUCT_COUNT / 2


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_state_survives_restart_and_config_changes(
    spark, crowded_dir, tmp_path, stop_before_commit, job, sql
):
    inbox = tmp_path / "inbox"
    lines = make_skewed_feed_lines()

    def run_stream(inbox_bytes: int | None):
        return job(
            spark,
            crowded_dir,
            inbox=str(inbox),
            inbox_bytes=inbox_bytes,
            output=str(tmp_path),
        )

    write_inbox_file(inbox, lines[: 2 * PRODUCT_COUNT])
    run_stream(1)
    write_inbox_file(inbox, lines[2 * PRODUCT_COUNT :])
    stop_before_commit("/_commits/000001")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(None)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_matches_sql(run_stream(10**9), crowded_dir, sql)


def test_bucket_count_scales_with_feed_size(spark, tmp_path):
    for count in (10**4, 10**10):
        assert (
            get_or_init_bucket_count(
                spark, f"{tmp_path}/{count}", count * FEED_BYTES_PER_BUCKET
            )
            == count
        )
    assert get_or_init_bucket_count(spark, f"{tmp_path}/unknown", None) is None


def test_update_does_not_rewrite_other_products_in_bucket(spark, crowded_dir, tmp_path):
    options = {"inbox": f"{tmp_path}/inbox", "inbox_bytes": 1, "output": str(tmp_path)}
    for lines in (
        make_skewed_feed_lines(),
        [make_feed_line(0, "9", "2026-03-02", "10")],
    ):
        write_inbox_file(tmp_path / "inbox", lines)
        streams.stream_quote_sessions(spark, crowded_dir, **options)
    changes = spark.read.parquet(
        f"{tmp_path}/stream_quote_sessions/sessions/v000001-*/changes"
    )
    assert_rows(
        changes.drop("_version"), [("9", date(2026, 1, 1), date(2026, 3, 2), 4)]
    )
