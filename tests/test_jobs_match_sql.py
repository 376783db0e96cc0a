"""Test every job that can be expressed in SQL against its reference query."""

from __future__ import annotations

import pytest

from pricetide.plans import (
    behaviour,
    behaviour_sql,
    catalogue,
    catalogue_sql,
    indices,
    indices_sql,
    loading,
    loading_sql,
    monthly,
    monthly_sql,
    panel,
    panel_sql,
    quality,
    quality_sql,
    revisions,
    revisions_sql,
    saved_series,
    saved_series_sql,
    streams,
    streams_sql,
    taxonomy,
    taxonomy_sql,
    weights,
    weights_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    loading.clean_prices: loading_sql.CLEAN_PRICES,
    loading.quarantine_price_drops: loading_sql.QUARANTINE_PRICE_DROPS,
    loading.screen_price_drops: loading_sql.SCREEN_PRICE_DROPS,
    loading.upsert_prices: loading_sql.UPSERT_PRICES,
    taxonomy.extract_taxonomy: taxonomy_sql.EXTRACT_TAXONOMY,
    taxonomy.taxonomy_audit: taxonomy_sql.TAXONOMY_AUDIT,
    taxonomy.taxonomy_changes: taxonomy_sql.TAXONOMY_CHANGES,
    taxonomy.required_sample_check: taxonomy_sql.REQUIRED_SAMPLE_CHECK,
    indices.fixed_base_index: indices_sql.FIXED_BASE_INDEX,
    indices.fixed_base_index_structural: indices_sql.FIXED_BASE_INDEX_STRUCTURAL,
    indices.link_index: indices_sql.LINK_INDEX,
    indices.chained_index: indices_sql.CHAINED_INDEX,
    indices.two_period_index: indices_sql.TWO_PERIOD_INDEX,
    indices.category_chained_index: indices_sql.CATEGORY_CHAINED_INDEX,
    indices.price_index: indices_sql.PRICE_INDEX,
    indices.category_index: indices_sql.CATEGORY_INDEX,
    indices.normalized_index: indices_sql.NORMALIZED_INDEX,
    indices.category_chain: indices_sql.CATEGORY_CHAIN,
    indices.hierarchy_index: indices_sql.HIERARCHY_INDEX,
    indices.rebased_index: indices_sql.REBASED_INDEX,
    indices.link_contributors: indices_sql.LINK_CONTRIBUTORS,
    indices.chain_drift: indices_sql.CHAIN_DRIFT,
    indices.stale_limited_index: indices_sql.STALE_LIMITED_INDEX,
    indices.outlier_filtered_index: indices_sql.OUTLIER_FILTERED_INDEX,
    indices.replacement_linked_index: indices_sql.REPLACEMENT_LINKED_INDEX,
    indices.unit_price_index: indices_sql.UNIT_PRICE_INDEX,
    weights.reweighted_index: weights_sql.REWEIGHTED_INDEX,
    weights.expenditure_weights: weights_sql.EXPENDITURE_WEIGHTS,
    revisions.append_index_days: revisions_sql.APPEND_INDEX_DAYS,
    revisions.restate_index: revisions_sql.RESTATE_INDEX,
    saved_series.read_index_series: saved_series_sql.READ_INDEX_SERIES,
    saved_series.chain_saved_links: saved_series_sql.CHAIN_SAVED_LINKS,
    panel.first_daily_price: panel_sql.FIRST_DAILY_PRICE,
    panel.forward_fill: panel_sql.FORWARD_FILL,
    panel.consecutive_day_pairs: panel_sql.CONSECUTIVE_DAY_PAIRS,
    panel.price_matrix: panel_sql.PRICE_MATRIX,
    panel.price_spells: panel_sql.PRICE_SPELLS,
    panel.product_category_history: panel_sql.PRODUCT_CATEGORY_HISTORY,
    panel.two_period_prices: panel_sql.TWO_PERIOD_PRICES,
    panel.basket_products: panel_sql.BASKET_PRODUCTS,
    quality.preview_categories: quality_sql.PREVIEW_CATEGORIES,
    quality.table_counts: quality_sql.TABLE_COUNTS,
    quality.validate_inputs: quality_sql.VALIDATE_INPUTS,
    quality.leaf_weight_check: quality_sql.LEAF_WEIGHT_CHECK,
    quality.level_weight_check: quality_sql.LEVEL_WEIGHT_CHECK,
    quality.duplicate_price_keys: quality_sql.DUPLICATE_PRICE_KEYS,
    quality.daily_coverage: quality_sql.DAILY_COVERAGE,
    quality.price_outliers: quality_sql.PRICE_OUTLIERS,
    monthly.monthly_inflation: monthly_sql.MONTHLY_INFLATION,
    monthly.category_contributions: monthly_sql.CATEGORY_CONTRIBUTIONS,
    monthly.core_inflation: monthly_sql.CORE_INFLATION,
    monthly.seasonally_adjusted_index: monthly_sql.SEASONALLY_ADJUSTED_INDEX,
    monthly.elementary_formulas: monthly_sql.ELEMENTARY_FORMULAS,
    monthly.volume_weighted_index: monthly_sql.VOLUME_WEIGHTED_INDEX,
    monthly.imputed_monthly_prices: monthly_sql.IMPUTED_MONTHLY_PRICES,
    monthly.geks_index: monthly_sql.GEKS_INDEX,
    monthly.rolling_geks_index: monthly_sql.ROLLING_GEKS_INDEX,
    behaviour.top_price_movers: behaviour_sql.TOP_PRICE_MOVERS,
    behaviour.price_change_stats: behaviour_sql.PRICE_CHANGE_STATS,
    behaviour.temporary_discounts: behaviour_sql.TEMPORARY_DISCOUNTS,
    behaviour.product_churn: behaviour_sql.PRODUCT_CHURN,
    catalogue.category_ancestors: catalogue_sql.CATEGORY_ANCESTORS,
    catalogue.replacement_chains: catalogue_sql.REPLACEMENT_CHAINS,
    catalogue.relaunch_price_jumps: catalogue_sql.RELAUNCH_PRICE_JUMPS,
    streams.stream_clean_prices: streams_sql.STREAM_CLEAN_PRICES,
    streams.stream_first_daily_price: streams_sql.STREAM_FIRST_DAILY_PRICE,
    streams.stream_latest_price: streams_sql.STREAM_LATEST_PRICE,
    streams.stream_price_alerts: streams_sql.STREAM_PRICE_ALERTS,
    streams.stream_chained_index: streams_sql.STREAM_CHAINED_INDEX,
    streams.stream_feed_monitor: streams_sql.STREAM_FEED_MONITOR,
    streams.stream_quote_sessions: streams_sql.STREAM_QUOTE_SESSIONS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, on_all_tables, job):
    on_all_tables(
        lambda data_dir: assert_matches_sql(
            job(spark, data_dir), data_dir, SQL_BY_JOB[job]
        )
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.screen_price_drops,
        taxonomy.extract_taxonomy,
        indices.price_index,
        indices.unit_price_index,
        weights.reweighted_index,
        weights.expenditure_weights,
        quality.validate_inputs,
        streams.stream_price_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_on_dirty_data(spark, dirty_dir, job):
    assert_matches_sql(job(spark, dirty_dir), dirty_dir, SQL_BY_JOB[job])
