"""Test the models against held-out data, injected errors and degenerate inputs."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from math import exp, pi, sin
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from pricetide.models import clusters, forecast
from pricetide.models.classifier import classify
from pricetide.models.clusters import FEATURE_COLUMNS
from pricetide.models.features import build_product_examples, with_tokens
from pricetide.models.hedonic import fit_price_model, predict_log_price
from pricetide.plans import models
from pricetide.plans.inputs import load_products_and_leaves
from pricetide.plans.shared_sql import LEAF_LEVELS, LEAF_PRODUCTS, POSITIVE_DAILY
from tests.comparing import assert_matches_sql, assert_rows, get_latest_version
from tests.datasets import START, write_tables

EXAMPLES_SQL = f"""
SELECT product_id, CASE WHEN category_id IS NULL THEN 'unlabelled'
                        WHEN product_id % 5 = 0 THEN 'test' ELSE 'train' END AS split, category_id
FROM (SELECT DISTINCT product_id FROM products WHERE product_name IS NOT NULL)
LEFT JOIN (
    SELECT product_id, min(category_id) AS category_id FROM ({LEAF_PRODUCTS}) GROUP BY product_id
) USING (product_id)
"""
PRICED_EXAMPLES_SQL = f"""
SELECT product_id, split, category_id, avg(ln(price::DOUBLE)) AS log_price
FROM ({EXAMPLES_SQL}) JOIN ({POSITIVE_DAILY}) USING (product_id)
WHERE category_id IS NOT NULL GROUP BY ALL
"""
REPRICING_SHARES_SQL = f"""
SELECT product_id, avg((price <> old)::INTEGER) AS change_share,
       avg((10 * price <= 9 * old)::INTEGER) AS deep_cut_share
FROM (
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY date) AS old FROM ({POSITIVE_DAILY})
)
GROUP BY product_id HAVING count(*) >= 10
"""
LEAVES = [
    (1, "steady", Decimal("0.5"), 3, None),
    (2, "on sale", Decimal("0.5"), 3, None),
]


def test_classifier_is_accurate_and_can_be_reloaded(spark, large_dir, tmp_path):
    result = models.classify_products(spark, large_dir, output=str(tmp_path)).toPandas()
    test = result[result.split == "test"]
    accuracy = (test.category_id == test.predicted_category_id).mean()
    model_version = get_latest_version(spark, tmp_path / "product_classifier")
    assert accuracy > 0.8
    assert model_version.notes["test_accuracy"] == pytest.approx(accuracy)

    unseen_df = spark.createDataFrame(
        [("Acme 箬沐衫 XL",), ("ａｃｍｅ 箬沐衫 ｘｌ",)], "name string"
    )
    predictions = classify(
        PipelineModel.load(f"{model_version.path}/model"), with_tokens(unseen_df)
    )
    assert_rows(predictions.select("predicted_category_id"), [(31020100,)] * 2)


def test_classifier_labels_every_named_product(spark, on_all_tables):
    def check(data_dir: str) -> None:
        result = models.classify_products(spark, data_dir)
        assert_matches_sql(result.drop("predicted_category_id"), data_dir, EXAMPLES_SQL)
        rows = result.toPandas()
        assert rows.predicted_category_id.isin(
            rows[rows.split == "train"].category_id
        ).all()

    on_all_tables(check)


def test_hedonic_model_beats_category_mean_baseline(spark, large_dir, tmp_path):
    rows = models.hedonic_price_model(spark, large_dir, output=str(tmp_path)).toPandas()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    category_means = test.category_id.map(train.groupby("category_id").log_price.mean())
    baseline_error = np.linalg.norm(
        test.log_price - category_means.fillna(train.log_price.mean())
    )
    model_error = np.linalg.norm(test.log_price - test.predicted_log_price)
    assert model_error < 0.65 * baseline_error

    model_version = get_latest_version(spark, tmp_path / "hedonic_model")
    assert model_version.notes["test_rmse"] == pytest.approx(
        model_error / len(test) ** 0.5
    )
    examples = build_product_examples(*load_products_and_leaves(spark, large_dir))
    sample_df = with_tokens(examples.where(f"product_id = {test.product_id.iloc[0]}"))
    predictions = predict_log_price(
        PipelineModel.load(f"{model_version.path}/model"), sample_df
    )
    assert_rows(
        predictions.select("predicted_log_price"), [(test.predicted_log_price.iloc[0],)]
    )


def test_token_seen_once_affects_predicted_price(spark):
    rows = [(["plain"], 1, 0.0)] * 2000 + [(["plain", "golden"], 1, 5.0)]
    examples = spark.createDataFrame(rows, ["tokens", "category_id", "log_price"])
    predictions = predict_log_price(fit_price_model(examples), examples.distinct())
    plain, golden = sorted(row.predicted_log_price for row in predictions.collect())
    assert golden - plain > 0.02


def test_hedonic_model_scores_every_priced_product(spark, on_all_tables):
    def check(data_dir: str) -> None:
        result = models.hedonic_price_model(spark, data_dir)
        assert_matches_sql(
            result.drop("predicted_log_price"), data_dir, PRICED_EXAMPLES_SQL
        )
        assert np.isfinite(result.toPandas().predicted_log_price).all()

    on_all_tables(check)


@pytest.mark.parametrize(
    ("first_id", "leaf", "log_price"), [(1, 1, 0.0), (10, None, None)]
)
def test_models_handle_zero_or_one_training_row(
    spark, tmp_path, first_id, leaf, log_price
):
    data_dir = write_tables(
        tmp_path,
        categories=LEAVES,
        products=[(first_id, 1, "", None), (5, 2, "unseen words", None)],
        prices=[(n, START, n, 1, None, Decimal(1), 1) for n in (first_id, 5)],
    )
    category_predictions = models.classify_products(spark, data_dir).select(
        "predicted_category_id"
    )
    assert_rows(category_predictions, [(leaf,)] * 2)
    price_predictions = models.hedonic_price_model(spark, data_dir).select(
        "predicted_log_price"
    )
    assert_rows(price_predictions, [(log_price,)] * 2)


def test_forecast_beats_naive_baseline(spark, large_dir, tmp_path):
    rows = models.forecast_category_index(
        spark, large_dir, output=str(tmp_path)
    ).toPandas()
    metrics = get_latest_version(spark, tmp_path / "forecast").notes
    assert metrics["error"] == pytest.approx(
        np.log(rows.forecast / rows.actual).abs().mean()
    )
    assert metrics["error"] < metrics["no_change_error"]


def test_every_leaf_has_positive_forecast_and_actual_level(spark, on_all_tables):
    actuals_sql = f"""
    SELECT category_id, date, index_level AS actual FROM ({LEAF_LEVELS}) WHERE date > '2028-02-15'
    """

    def check(data_dir: str) -> None:
        result = models.forecast_category_index(spark, data_dir)
        assert_matches_sql(result.drop("forecast"), data_dir, actuals_sql)
        assert np.isfinite(np.log(result.toPandas().forecast)).all()

    on_all_tables(check)


def test_forecast_extrapolates_trend_and_seasonality_without_leakage(spark):
    def true_level(leaf: int, step: int) -> float:
        return (
            2.5 if leaf == 1 else exp(0.0002 * step + 0.05 * sin(2 * pi * step / 365))
        )

    cutoff_step = 1000
    cutoff = START + timedelta(cutoff_step)
    rows = [
        (
            leaf,
            START + timedelta(step),
            true_level(leaf, step) if step <= cutoff_step else 99.0,
        )
        for leaf in (1, 2)
        for step in range(cutoff_step + 91)
    ]
    levels = spark.createDataFrame(
        rows, "category_id bigint, date date, index_level double"
    )
    histories = forecast.collect_log_histories(levels, cutoff)
    result = forecast.forecast_levels(
        histories, cutoff, forecast.fit_weights(histories)
    )
    forecast_keys = [(leaf, day) for leaf, day, _ in rows if day > cutoff]
    expected = [
        (leaf, day, true_level(leaf, (day - START).days)) for leaf, day in forecast_keys
    ]
    assert_rows(result.drop("last_level"), expected)


def min_cost_over_restarts(points: np.ndarray) -> float:
    rng = np.random.default_rng(0)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(100):
        centroids = rng.choice(unique_points, 3, replace=False)
        for _ in range(30):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_clusters_are_a_near_optimal_k_means_solution(spark, on_all_tables):
    def check(data_dir: str) -> None:
        result = models.pricing_behaviour_clusters(spark, data_dir)
        assert_matches_sql(
            result.select("product_id", *FEATURE_COLUMNS),
            data_dir,
            REPRICING_SHARES_SQL,
        )
        rows = result.toPandas()
        if rows.empty:
            return
        points = rows[FEATURE_COLUMNS].to_numpy()
        assigned_centroids = rows[["centre_change", "centre_cut"]].to_numpy()
        costs = ((points - assigned_centroids) ** 2).sum(axis=1)
        assert set(rows.cluster) == {0, 1, 2}
        distances = (
            (points[:, None] - np.unique(assigned_centroids, axis=0)) ** 2
        ).sum(axis=2)
        assert np.allclose(costs, distances.min(axis=1))
        cluster_means = (
            rows.groupby("cluster")[FEATURE_COLUMNS].transform("mean").to_numpy()
        )
        assert np.abs(cluster_means - assigned_centroids).max() < 0.005
        assert costs.sum() <= 1.25 * min_cost_over_restarts(points)

    on_all_tables(check)


def test_two_distinct_points_yield_two_centroids(spark):
    shares = spark.createDataFrame(
        pd.DataFrame([(0.5, 0.1), (0.0, 0.0)] * 3, columns=FEATURE_COLUMNS)
    )
    assert clusters.fit_centroids(shares) == [(0.0, 0.0), (0.5, 0.1)]


def test_anomaly_model_ranks_errors_above_promotions_and_level_shifts(spark, tmp_path):
    # Synthetic weekly prices. Leaf category 2 has recurring one-week 50% discounts in November.
    rng, quotes = Random(2), {}
    weeks = [START + timedelta(7 * week) for week in range(150)]
    for product_id in range(120):
        price = 100.0
        for week, day in enumerate(weeks):
            price *= rng.choice([1, 1, 1, 1.02, 0.98])
            on_sale = product_id % 2 and day.month == 11 and week % 3 == 0
            quotes[product_id, day] = price * (0.5 if on_sale else 1)

    november = next(day for day in weeks if day >= date(2026, 11, 10))
    errors = {
        (0, november): 0.5,
        (2, weeks[0]): 10,
        (3, weeks[60]): 0.1,
        (5, weeks[-1]): 10,
    }
    errors |= {(6, weeks[30]): 10, (6, weeks[31]): 10}
    level_shift = {(4, day): 3 for day in weeks[70:]}
    for key, factor in (errors | level_shift).items():
        quotes[key] *= factor
    conflicting_quote = (8, weeks[40]), 100 * quotes[8, weeks[40]]
    data_dir = write_tables(
        tmp_path,
        categories=LEAVES,
        products=[
            (product_id, 1 + product_id % 2, None, None) for product_id in range(120)
        ],
        prices=[
            (row_id, day, product_id, 0, None, Decimal(f"{price:.2f}"), 1)
            for row_id, ((product_id, day), price) in enumerate(
                [*quotes.items(), conflicting_quote]
            )
        ],
    )
    ranked = models.price_anomaly_model(spark, data_dir).collect()
    assert sorted(row.row_id for row in ranked) == list(range(len(quotes) + 1))
    likely_errors = [
        (row.product_id, row.date) for row in ranked if row.error_probability > 0.5
    ]
    assert sorted(likely_errors) == sorted([*errors, conflicting_quote[0]])
    assert ranked[0].row_id == len(quotes)
    assert ranked == sorted(ranked, key=lambda row: -row.log_odds)


def test_error_probabilities_are_defined_for_every_positive_quote(spark, on_all_tables):
    def check(data_dir: str) -> None:
        ranked = models.price_anomaly_model(spark, data_dir)
        assert ranked.toPandas().error_probability.between(0, 1).all()
        positive_quotes_sql = "SELECT row_id FROM prices WHERE price > 0"
        assert_matches_sql(ranked.select("row_id"), data_dir, positive_quotes_sql)

    on_all_tables(check)
