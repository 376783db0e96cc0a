"""Hedonic regression of a product's log price on its category and name tokens."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TOKEN_BUCKETS = 2**17
# Each coefficient is shrunk towards 0 as if this many extra products showed no effect.
SHRINKAGE_PRODUCTS = 3.0
# The solver stops when the relative gradient or improvement falls to this value.
CONVERGENCE_TOLERANCE = 1e-3
# A warning is logged if the solver has not converged after this many iterations.
MAX_ITERATIONS = 1000


def compute_mean_log_prices(daily: DataFrame) -> DataFrame:
    return daily.groupBy("product_id").agg(F.avg(F.log("price")).alias("log_price"))


def _with_features(
    df: DataFrame, leaf_indexer: StringIndexerModel, num_buckets: int
) -> DataFrame:
    """Add a sparse vector of hashed tokens and the one-hot leaf, with a slot for unseen leaves.

    ``VectorAssembler`` would name every bucket in the schema metadata, which is sent with each task.
    """
    token_indices = f"array_sort(array_distinct(transform(tokens, token -> pmod(hash(token), {num_buckets}))))"
    vector_json = f"""to_json(named_struct('vector', named_struct(
        'type', 0, 'size', {num_buckets + len(leaf_indexer.labels) + 1},
        'indices', places, 'values', array_repeat(1D, size(places)))))"""
    features = F.from_json(
        F.expr(vector_json), StructType().add("vector", VectorUDT())
    )["vector"]
    indices = F.expr(f"array_append({token_indices}, {num_buckets} + int(leaf))")
    return (
        leaf_indexer.transform(df)
        .withColumn("places", indices)
        .withColumn("features", features)
    )


def fit_price_model(
    examples: DataFrame, num_buckets: int = TOKEN_BUCKETS
) -> PipelineModel | None:
    """Fit a ridge regression of ``log_price`` on tokens and category; return ``None`` for empty input.

    Tokens are hashed, so the model's size does not grow with the number of products. Categories have
    dedicated features that cannot collide with tokens. Apply the model with :func:`predict_log_price`.
    """
    num_examples = examples.count()
    if not num_examples:
        return None
    indexer = StringIndexer(
        inputCol="category_id", outputCol="leaf", handleInvalid="keep"
    )
    leaf_indexer = indexer.fit(examples)
    ridge = LinearRegression(
        labelCol="log_price",
        regParam=SHRINKAGE_PRODUCTS / num_examples,
        standardization=False,
        solver="l-bfgs",
        tol=CONVERGENCE_TOLERANCE,
        maxIter=MAX_ITERATIONS,
    ).fit(_with_features(examples, leaf_indexer, num_buckets))
    if ridge.summary.totalIterations >= MAX_ITERATIONS:
        logging.getLogger("pricetide").warning("the price model has not converged")
    return PipelineModel([leaf_indexer, ridge])


def predict_log_price(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_log_price``; null if there is no model. An unseen leaf has no effect."""
    if model is None:
        return df.withColumn("predicted_log_price", F.lit(None).cast("double"))
    leaf_indexer, ridge = model.stages
    num_buckets = ridge.numFeatures - len(leaf_indexer.labels) - 1
    predictions = ridge.transform(_with_features(df, leaf_indexer, num_buckets))
    return predictions.select(
        *df.columns, F.col("prediction").alias("predicted_log_price")
    )
