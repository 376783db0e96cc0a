"""Test saved link files that are large enough to be split across tasks."""

from __future__ import annotations

from datetime import timedelta

from pricetide.plans import saved_series, saved_series_sql
from pricetide.sources.series_files import LINES_PER_BLOCK
from tests.comparing import assert_matches_sql
from tests.datasets import START, write_tables


def test_multi_block_file_preserves_line_numbers_and_last_values(spark, tmp_path):
    lines = (
        f"{START + timedelta(n % 500)},{1 + n % 7 / 1000:.4f}" for n in range(60_000)
    )
    long_text = "\r\n".join([",0", *lines])
    assert long_text.count("\n") > 5 * LINES_PER_BLOCK
    data_dir = write_tables(
        tmp_path, saved_links=[(1, long_text), (2, long_text[:1000])]
    )

    series_df = saved_series.read_index_series(spark, data_dir)
    assert_matches_sql(series_df, data_dir, saved_series_sql.READ_INDEX_SERIES)
    chained_df = saved_series.chain_saved_links(spark, data_dir)
    assert_matches_sql(chained_df, data_dir, saved_series_sql.CHAIN_SAVED_LINKS)
