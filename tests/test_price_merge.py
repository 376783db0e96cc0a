"""Test shuffle volume and file layout when deduplicating, storing and upserting prices."""

from __future__ import annotations

import re
from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from pricetide.operators.merging import deduplicate_prices
from pricetide.plans import loading, loading_sql
from pricetide.sources.tables import scan_prices
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    list_latest_files,
)
from tests.datasets import START, write_tables


def test_prices_are_deduplicated_and_range_partitioned_in_one_shuffle(spark, odd_dir):
    prices = scan_prices(spark, odd_dir)
    deduplicated_df = deduplicate_prices(prices)
    deduplicated_df.collect()
    plan = get_query_plan(deduplicated_df)
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", plan)
    quote_count = prices.filter("price IS NOT NULL").count()
    # The query plan rounds row counts to three significant digits.
    assert sum(map(float, shuffle_row_counts)) == pytest.approx(quote_count, rel=0.005)
    assert "rangepartitioning(month" in plan


@pytest.mark.parametrize("flood", [0, 10, 1000])
def test_deduplication_keeps_first_quote_regardless_of_skew_threshold(
    spark, tmp_path, flood
):
    later_day = START + timedelta(40)
    keys = (
        [(7, START)] * 50
        + [(7, later_day), (8, START), (8, START)]
        + [(None, START)] * 20
    )
    prices = [
        (n, day, product, 1, "tea", Decimal(n), 1)
        for n, (product, day) in enumerate(keys)
    ]
    deduplicated_df = deduplicate_prices(
        scan_prices(spark, write_tables(tmp_path, prices=prices[::-1])), flood
    )
    expected = [(7, START, 0), (7, later_day, 50), (8, START, 51), (None, START, 53)]
    assert_rows(deduplicated_df.select("product_id", "date", "price"), expected)


def test_upserted_prices_are_compressed_and_sorted_by_date(spark, odd_dir, tmp_path):
    merged_df = loading.upsert_prices(spark, odd_dir, output=str(tmp_path))
    assert_matches_sql(merged_df, odd_dir, loading_sql.UPSERT_PRICES)

    paths = list_latest_files(spark, tmp_path / "price_table", "month=*/*.parquet")
    files = [pq.ParquetFile(path) for path in paths]
    assert {file.metadata.row_group(0).column(0).compression for file in files} == {
        "ZSTD"
    }
    for file in files:
        days = file.read(["date"])["date"].to_pylist()
        assert days == sorted(days)
