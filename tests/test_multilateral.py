"""Test multilateral indices that have no SQL equivalent against direct numerical solutions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from pricetide.plans import monthly, monthly_sql
from pricetide.session import temporary_settings
from tests.comparing import assert_matches_sql, assert_rows, run_sql


def get_connected_component(category_df: pd.DataFrame) -> pd.DataFrame:
    part = category_df[category_df.month == category_df.month.min()]
    for _ in category_df.month.unique():
        part = category_df[
            category_df.month.isin(
                category_df[category_df.product_id.isin(part.product_id)].month
            )
        ]
    return part


def expected_index_rows(
    data_dir: str, sql: str, solver: Callable[[pd.DataFrame], pd.Series]
) -> Iterator[tuple]:
    for category_id, category_df in (
        run_sql(data_dir, sql).to_pandas().groupby("category_id")
    ):
        levels = solver(get_connected_component(category_df))
        for month, product_count in category_df.groupby("month").size().items():
            yield category_id, month, product_count, levels.get(month)


def least_squares(part: pd.DataFrame) -> pd.Series:
    month_dummies = pd.get_dummies(part.month)
    design_matrix = np.hstack([month_dummies, pd.get_dummies(part.product_id)]).astype(
        float
    )
    month_effects = np.linalg.lstsq(design_matrix, np.log(part.price))[0][
        : month_dummies.shape[1]
    ]
    return pd.Series(np.exp(month_effects - month_effects[0]), month_dummies.columns)


def test_time_product_dummy_index_matches_least_squares_fit(spark, on_all_tables):
    def check(data_dir: str) -> None:
        expected = expected_index_rows(
            data_dir, monthly_sql.MONTHLY_PRICES, least_squares
        )
        assert_rows(monthly.time_product_dummy_index(spark, data_dir), expected)

    on_all_tables(check)


def test_geary_khamis_levels_satisfy_defining_equations(spark, on_all_tables):
    def check(data_dir: str) -> None:
        result = monthly.geary_khamis_index(spark, data_dir)
        actual_levels = result.toArrow().to_pandas()

        def compute_implied_levels(part: pd.DataFrame) -> pd.Series:
            part = part.merge(actual_levels).eval("spending = price * quantity")
            by_product = part.assign(deflated=part.spending / part.index_level).groupby(
                "product_id"
            )
            reference_price = by_product.deflated.transform(
                "sum"
            ) / by_product.quantity.transform("sum")
            by_month = part.assign(worth=reference_price * part.quantity).groupby(
                "month"
            )
            levels = by_month.spending.sum() / by_month.worth.sum()
            return levels / levels.iloc[0]

        assert_rows(
            result,
            expected_index_rows(
                data_dir, monthly_sql.MONTHLY_SALES, compute_implied_levels
            ),
        )

    on_all_tables(check)


def test_geks_index_matches_sql_with_small_arrow_batches(spark, odd_dir):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}
    ):
        assert_matches_sql(
            monthly.geks_index(spark, odd_dir), odd_dir, monthly_sql.GEKS_INDEX
        )
