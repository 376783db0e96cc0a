"""Test the physical plan properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from pricetide.operators import headline
from pricetide.operators import quality as checks
from pricetide.operators.cleaning import clean_prices
from pricetide.plans import (
    behaviour,
    indices,
    loading,
    loading_sql,
    monthly,
    panel,
    quality,
    saved_series,
    taxonomy,
)
from pricetide.session import temporary_settings
from pricetide.sources.tables import scan_table
from tests.comparing import assert_matches_sql, get_query_plan
from tests.datasets import (
    ARRIVAL_TIME,
    END,
    START,
    generate_edge_case_tables,
    write_tables,
)

PERIOD_JOBS = [
    indices.fixed_base_index_structural,
    indices.category_chained_index,
    indices.normalized_index,
    indices.chain_drift,
    indices.stale_limited_index,
    monthly.core_inflation,
    panel.forward_fill,
    quality.daily_coverage,
]


def operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def count_executed_scans(df: DataFrame) -> int:
    """Count Parquet scans in an executed DataFrame's final plan. Reused exchanges add no scans."""
    return get_query_plan(df).partition("== Initial Plan ==")[0].count("Scan parquet")


@pytest.mark.parametrize("job", PERIOD_JOBS, ids=lambda job: job.__name__)
def test_index_plans_prune_scans_and_run_in_jvm(spark, small_dir, job):
    # Simulate cluster-scale data, where no table is small enough to be broadcast automatically.
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(job(spark, small_dir))
    assert (
        f"GreaterThanOrEqual(price_date,{START}), LessThanOrEqual(price_date,{END})"
        in plan
    )
    assert not re.search("product_name|sales_volume", plan)
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)


def test_quotes_are_partially_aggregated_before_first_shuffle(spark, small_dir):
    plan_nodes = operators(
        get_query_plan(indices.category_chained_index(spark, small_dir))
    )
    assert plan_nodes[plan_nodes.index("Exchange") - 1] == "HashAggregate"


def test_headline_index_scans_prices_once(spark, small_dir):
    plan = get_query_plan(indices.fixed_base_index_structural(spark, small_dir))
    assert plan.count("/prices.parquet") == 1
    assert (
        get_query_plan(indices.chain_drift(spark, small_dir)).count("/prices.parquet")
        == 1
    )


def test_dense_panel_is_not_shuffled(spark, small_dir):
    plan_nodes = operators(get_query_plan(panel.forward_fill(spark, small_dir)))
    assert "Exchange" not in plan_nodes[plan_nodes.index("Generate") :]


def test_top_movers_applies_window_group_limit_before_shuffle(spark, small_dir):
    plan_nodes = operators(get_query_plan(behaviour.top_price_movers(spark, small_dir)))
    assert plan_nodes[plan_nodes.index("WindowGroupLimit") + 1] == "Exchange"


def test_cleaning_avoids_shuffle_and_parses_each_field_once(spark, small_dir):
    plan = get_query_plan(clean_prices(scan_table(spark, small_dir, "price_drops")))
    assert "Exchange" not in plan
    assert plan.count("RLIKE(price") == 1


def test_screening_uses_skew_join_for_hot_product_day(spark, tmp_path):
    skewed_rows = [
        (n, "a", ARRIVAL_TIME, "7", "1", None, "5", str(START))
        for n in range(1000, 21_000)
    ]
    tables = generate_edge_case_tables(seed=7)
    data_dir = write_tables(
        tmp_path, **{**tables, "price_drops": tables["price_drops"] + skewed_rows}
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with temporary_settings(spark, skew_join_settings):
        screened_df = loading.screen_price_drops(spark, data_dir)
        assert_matches_sql(screened_df, data_dir, loading_sql.SCREEN_PRICE_DROPS)
    assert "SortMergeJoin(skew=true)" in get_query_plan(screened_df)


@pytest.mark.parametrize(
    "job", [taxonomy.extract_taxonomy, saved_series.chain_saved_links]
)
def test_text_tables_are_scanned_once(spark, tmp_path, job):
    text_tables = {
        "taxonomy_docs": [(1, 1, "食品  11000000\n" * 10_000)],
        "saved_links": [(1, "2026-01-01,1\n" * 10_000)],
    }
    result = job(spark, write_tables(tmp_path, **text_tables))
    result.collect()
    assert count_executed_scans(result) == 1


def test_key_validation_and_index_series_share_one_aggregate(
    spark, small_dir, monkeypatch
):
    plans = []
    for module, name in [(headline, "all_series"), (checks, "validate_inputs")]:

        def spy(*args, operator=getattr(module, name)):
            plans.append(get_query_plan(result := operator(*args)))
            return result

        monkeypatch.setattr(module, name, spy)
    indices.price_index(spark, small_dir)
    assert all("/product-days-" in plan for plan in plans)
    # Only the name and category check rescans the prices, as the aggregate lacks those columns.
    assert sorted(plan.count("/prices.parquet") for plan in plans) == [0, 1]


def test_document_lines_are_sorted_only_within_blocks(spark, small_dir):
    plan = get_query_plan(taxonomy.extract_taxonomy(spark, small_dir))
    sort_keys = re.findall(r"Arguments: \[(doc_id.*line_no.*FIRST)\], false", plan)
    assert sort_keys
    assert all("block" in keys for keys in sort_keys)
