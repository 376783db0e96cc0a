"""Test what stateful jobs persist and how they behave when rerun or resumed."""

from __future__ import annotations

import logging
import re
from datetime import date, timedelta

import pytest

from pricetide import Period
from pricetide.plans import (
    loading,
    loading_sql,
    panel,
    panel_sql,
    revisions,
    revisions_sql,
)
from pricetide.sources.stored_tables import read_by_month
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    run_sql,
    get_latest_version,
)
from tests.datasets import (
    ARRIVAL_TIME,
    END,
    START,
    generate_edge_case_tables,
    write_tables,
)


def test_incremental_run_requires_only_new_days(
    spark, odd_dir, tmp_path, stop_before_commit
):
    tables = generate_edge_case_tables(seed=7)
    output = str(tmp_path / "out")
    unpriced_day = START + timedelta(5)
    first_day = START
    for end in (START, unpriced_day, END):
        batch_prices = [row for row in tables["prices"] if first_day <= row[1] <= end]
        data_dir = write_tables(
            tmp_path / str(end), **{**tables, "prices": batch_prices}
        )
        options = {"period": Period(START, end), "run_ends": [], "output": output}
        if end == unpriced_day:
            stop_before_commit("index_series")
            with pytest.raises(InterruptedError):
                revisions.append_index_days(spark, data_dir, **options)
        revisions.append_index_days(spark, data_dir, **options)
        first_day = end + timedelta(1)

    rerun_df = revisions.append_index_days(spark, data_dir, output=output)
    assert_matches_sql(rerun_df, odd_dir, revisions_sql.APPEND_INDEX_DAYS)
    with pytest.raises(ValueError, match="stored series starts on"):
        revisions.append_index_days(
            spark, data_dir, period=Period(END, END), output=output
        )


def write_tables_with_correction(directory, day: date) -> str:
    tables = generate_edge_case_tables(seed=7)
    corrections = [
        (n, "a_1.csv", ARRIVAL_TIME, str(n), "1", None, "123.455", str(day))
        for n in range(1, 40)
    ]
    invalid_row = (99, "a_1.csv", ARRIVAL_TIME, "1", "1", None, "free", "")
    return write_tables(
        directory, **{**tables, "price_drops": [*corrections, invalid_row]}
    )


def test_restatement_preserves_first_version_and_is_idempotent(spark, tmp_path):
    correction_day = END - timedelta(3)
    data_dir = write_tables_with_correction(tmp_path / "in", correction_day)
    revisions.restate_index(spark, data_dir, output=str(tmp_path))
    rerun_df = revisions.restate_index(spark, data_dir, output=str(tmp_path))

    assert_matches_sql(rerun_df, data_dir, revisions_sql.RESTATE_INDEX)
    restated_version = get_latest_version(spark, tmp_path / "published_chain")
    assert restated_version.number == 1
    assert restated_version.notes["days"] == [
        str(day) for day in Period(correction_day, END).days()
    ]


def test_upsert_rewrites_only_affected_days_and_is_idempotent(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "pricetide")
    data_dir = write_tables_with_correction(tmp_path / "in", START)
    loading.upsert_prices(spark, data_dir, output=str(tmp_path))
    rerun_df = loading.upsert_prices(spark, data_dir, output=str(tmp_path))

    upsert_sql = loading_sql.UPSERT_PRICES
    assert_matches_sql(
        rerun_df.drop("action"),
        data_dir,
        f"SELECT * EXCLUDE (action) FROM ({upsert_sql})",
    )
    assert_rows(
        rerun_df.filter("action <> 'kept'").groupBy("action").count(), [("updated", 39)]
    )
    assert get_latest_version(spark, tmp_path / "price_table").notes["days"] == [
        str(START)
    ]
    assert "inserted=0, updated=39, rejected=1" in caplog.text


def test_upsert_ignores_late_arriving_older_record(spark, tmp_path):
    def upsert(drop_id: int, price: str):
        line = (drop_id, "a_1.csv", ARRIVAL_TIME, "7", "1", None, price, str(START))
        data_dir = write_tables(tmp_path / str(drop_id), price_drops=[line])
        return loading.upsert_prices(spark, data_dir, output=str(tmp_path))

    assert_rows(upsert(2, "20").select("price", "action"), [(20, "inserted")])
    assert_rows(upsert(1, "10").select("price", "action"), [(20, "kept")])


def test_quarantine_reports_counts_by_reason(spark, odd_dir, tmp_path):
    loading.quarantine_price_drops(spark, odd_dir, output=str(tmp_path))
    reasons = run_sql(odd_dir, loading_sql.QUARANTINE_PRICE_DROPS)["reason"].to_pylist()
    counts = {reason: reasons.count(reason) for reason in reasons}
    assert get_latest_version(spark, tmp_path / "quarantine").notes == {
        "rows": len(reasons),
        **counts,
    }


def test_date_range_read_prunes_compacted_partitions(spark, odd_dir, tmp_path):
    stored_df = panel.first_daily_price(spark, odd_dir, output=str(tmp_path))
    path = get_latest_version(spark, tmp_path / "first_daily_price").path
    week_df = read_by_month(
        spark, path, stored_df.schema.toDDL(), Period(START, START + timedelta(6))
    )

    week_filter = f"date BETWEEN '{START}' AND '{START + timedelta(6)}'"
    assert_matches_sql(
        week_df, odd_dir, f"FROM ({panel_sql.FIRST_DAILY_PRICE}) WHERE {week_filter}"
    )
    assert re.search(
        r"PartitionFilters: .*month#\d+ <= 2025-05-31", get_query_plan(week_df)
    )
