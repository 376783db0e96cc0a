"""Classification of products into leaf categories using only the product name."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_BUCKETS = 2**14
SMOOTHING = 0.1


def fit_classifier(
    examples: DataFrame, num_buckets: int = TOKEN_BUCKETS
) -> PipelineModel | None:
    """Fit Naive Bayes to predict ``category_id`` from ``tokens``; return ``None`` for empty input.

    Training takes a single aggregation. Tokens are hashed, so the model's size does not grow with
    the number of products.
    """
    if examples.isEmpty():
        return None
    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(examples)
    hashing_tf = HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="tokens", outputCol="features"
    )
    naive_bayes = NaiveBayes(
        smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="leaf", labels=indexer.labels
    )
    model = naive_bayes.fit(hashing_tf.transform(indexer.transform(examples)))
    return PipelineModel([hashing_tf, model, label_decoder])


def classify(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_category_id`` to rows with ``tokens``; null if there is no model."""
    predictions = model.transform(df) if model else df.withColumn("leaf", F.lit(None))
    return predictions.selectExpr(*df.columns, "bigint(leaf) AS predicted_category_id")
