"""Jobs that fit and save a model, report its evaluation metrics and return its predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.models import anomalies, classifier, clusters, forecast, hedonic
from pricetide.models.features import build_product_examples, with_tokens
from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans.inputs import (
    load_leaf_levels,
    load_positive_daily_prices,
    load_products_and_leaves,
)
from pricetide.plans.outputs import (
    output_folder,
    report,
    save_table,
    write_with_metrics,
)
from pricetide.session import run_concurrently
from pricetide.sources.storage import materialize
from pricetide.sources.tables import scan_prices
from pricetide.sources.versions import VersionedFolder


def _save_model_and_predictions(
    folder: VersionedFolder,
    model: PipelineModel | None,
    predictions: DataFrame,
    **metrics: Column,
) -> DataFrame:
    """Save a model and its predictions, and report ``metrics`` computed on the predictions."""
    with folder.new_version() as version:
        saved, _ = run_concurrently(
            folder.spark,
            lambda: write_with_metrics(predictions, version, "predictions", **metrics),
            lambda: model and model.save(f"{version.path}/model"),
        )
    return saved


def classify_products(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = classifier.TOKEN_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Predict leaf categories from product names, so uncategorized products can enter the basket.

    Tokens are hashed into ``buckets`` features. The model has that many parameters per leaf.
    """
    product_examples = build_product_examples(
        *load_products_and_leaves(spark, data_dir)
    )
    examples = materialize(with_tokens(product_examples), "examples")
    model = classifier.fit_classifier(examples.filter("split = 'train'"), buckets)
    predictions = classifier.classify(model, examples).select(
        "product_id", "split", "category_id", "predicted_category_id"
    )
    accuracy = F.expr(
        "avg(IF(split = 'test', int(predicted_category_id = category_id), NULL))"
    )
    folder = output_folder(spark, output, "product_classifier")
    return _save_model_and_predictions(
        folder, model, predictions, test_accuracy=accuracy
    )


def hedonic_price_model(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = hedonic.TOKEN_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Regress log price on name and category, to compare replacements of different quality.

    Tokens are hashed into ``buckets`` features, with one coefficient per bucket and one per leaf.
    """
    categorized = build_product_examples(
        *load_products_and_leaves(spark, data_dir)
    ).dropna(subset="category_id")
    log_prices = hedonic.compute_mean_log_prices(
        load_positive_daily_prices(spark, data_dir)
    )
    examples = materialize(
        with_tokens(categorized.join(log_prices, "product_id")), "examples"
    )
    model = hedonic.fit_price_model(examples.filter("split = 'train'"), buckets)
    predictions = hedonic.predict_log_price(model, examples).select(
        "product_id", "split", "category_id", "log_price", "predicted_log_price"
    )
    rmse = F.expr(
        "sqrt(avg(IF(split = 'test', pow(predicted_log_price - log_price, 2), NULL)))"
    )
    folder = output_folder(spark, output, "hedonic_model")
    return _save_model_and_predictions(folder, model, predictions, test_rmse=rmse)


def forecast_category_index(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = INDEX_PERIOD,
    horizon: int = forecast.HORIZON_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Backtest forecasts of each leaf's level, holding out the period's last ``horizon`` days.

    Reports the mean absolute log error of the model and of a naive last-value baseline.
    """
    cutoff = period.end - timedelta(horizon)
    if cutoff < period.start:
        raise ValueError("the period must be longer than the horizon")
    levels = materialize(load_leaf_levels(spark, data_dir, period), "leaf-levels")
    histories = forecast.collect_log_histories(levels, cutoff)
    weights = forecast.fit_weights(histories, horizon)
    backtest = (
        forecast.forecast_levels(histories, cutoff, weights, horizon)
        .join(levels.filter(F.col("date") > cutoff), ["category_id", "date"])
        .selectExpr(
            "category_id", "date", "index_level AS actual", "forecast", "last_level"
        )
    )
    with output_folder(spark, output, "forecast").new_version() as version:
        report(version, weights=weights)
        saved = write_with_metrics(
            backtest,
            version,
            error=F.expr("avg(abs(ln(forecast / actual)))"),
            no_change_error=F.expr("avg(abs(ln(last_level / actual)))"),
        )
    return saved.drop("last_level")


def pricing_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products by their repricing and deep-discount frequencies."""
    features = materialize(
        clusters.compute_repricing_features(
            load_positive_daily_prices(spark, data_dir)
        ),
        "shares",
    )
    return clusters.assign_clusters(features, clusters.fit_centroids(features))


def price_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    *,
    min_probability: float = 0,
    output: str | None = None,
) -> DataFrame:
    """Model typical repricing per leaf and season, and rank quotes by error probability.

    Every positive quote is scored. Results are filtered only if ``min_probability`` is set.
    """
    products, leaves = load_products_and_leaves(spark, data_dir)
    deviations = anomalies.compute_quote_deviations(
        scan_prices(spark, data_dir), products, leaves
    )
    deviations = materialize(deviations, "deviations")
    folder = output_folder(spark, output, "repricing_model")
    model = save_table(anomalies.fit_repricing_model(deviations), folder)
    return anomalies.rank_quotes(deviations, model, min_probability)
