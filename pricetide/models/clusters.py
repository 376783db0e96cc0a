"""Clustering of products by pricing behaviour, such as sticky, flexible or often discounted."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.panel import with_adjacent_observations
from pricetide.session import run_concurrently
from pricetide.sources.storage import materialize

FEATURE_COLUMNS = ["change_share", "deep_cut_share"]
MIN_DAILY_PRICES = 10
DEEP_CUT_RATIO = Decimal("0.9")
NUM_CLUSTERS = 3
NUM_RESTARTS = 4
CENTROID_TOLERANCE = 1e-3

Centroid = tuple[float, float]


def compute_repricing_features(
    daily: DataFrame, min_days: int = MIN_DAILY_PRICES
) -> DataFrame:
    """Compute each product's share of changes and of deep cuts among consecutive price pairs."""
    return (
        with_adjacent_observations(daily)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("days"),
            F.expr("avg(int(price <> previous_price)) AS change_share"),
            F.expr(
                f"avg(int(price <= {DEEP_CUT_RATIO} * previous_price)) AS deep_cut_share"
            ),
        )
        .filter(F.col("days") >= min_days)
        .drop("days")
    )


def fit_centroids(
    features: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_restarts: int = NUM_RESTARTS,
) -> list[Centroid]:
    """Return the centroids of the lowest-cost k-means run, sorted by ascending change share.

    The features are fractions with small denominators, so many products have identical values.
    K-means runs on the distinct points, weighted by product count.
    """
    points = materialize(features.groupBy(FEATURE_COLUMNS).count(), "points")
    if points.count() <= num_clusters:
        return sorted(map(tuple, points.select(FEATURE_COLUMNS).collect()))
    points = points.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    estimators = (
        KMeans(
            k=num_clusters,
            seed=seed,
            weightCol="count",
            tol=CENTROID_TOLERANCE,
            maxIter=100,
        )
        for seed in range(num_restarts)
    )
    models = run_concurrently(
        features.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(tuple(centroid.tolist()) for centroid in best_model.clusterCenters())


def assign_clusters(features: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the ``cluster`` index and coordinates of each product's nearest centroid."""
    change_share, cut_share = map(F.col, FEATURE_COLUMNS)
    candidates = [
        F.struct(
            F.hypot(change_share - centroid_change, cut_share - centroid_cut).alias(
                "distance"
            ),
            F.lit(cluster).alias("cluster"),
            F.lit(centroid_change).alias("centre_change"),
            F.lit(centroid_cut).alias("centre_cut"),
        )
        for cluster, (centroid_change, centroid_cut) in enumerate(
            centroids or [(0.0, 0.0)]
        )
    ]
    assignments = features.withColumn("nearest", F.array_min(F.array(*candidates)))
    return assignments.select(*features.columns, "nearest.*").drop("distance")
