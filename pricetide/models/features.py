"""Feature preparation for product models: category labels, name tokens and train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.names import character_ngrams, fold_name, words
from pricetide.operators.categories import get_min_leaf_per_product
from pricetide.operators.frames import task_count
from pricetide.operators.similarity import product_names

# Products whose id is divisible by this are held out as the test set.
HOLDOUT_MODULUS = 5
NAMES_PER_TASK = 200_000


def tokenize_name(name: Column) -> Column:
    """Split a normalized name into words and character bigrams, which approximate Chinese words."""
    return F.array_union(words(name), character_ngrams(name, 2))


def with_tokens(df: DataFrame) -> DataFrame:
    """Replace ``name`` with its ``tokens``, normalized for case and character width."""
    num_partitions = task_count(df.sparkSession, df.count(), NAMES_PER_TASK)
    normalized = df.repartition(num_partitions).withColumn(
        "name", fold_name(F.col("name"))
    )
    return normalized.withColumn("tokens", tokenize_name(F.col("name"))).drop("name")


def build_product_examples(products: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return each named product with its smallest leaf id (if any), ``name`` and ``split``."""
    labels = get_min_leaf_per_product(products, leaves)
    split = (
        F.when(F.isnull("category_id"), "unlabelled")
        .when(F.col("product_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return (
        product_names(products)
        .join(labels, "product_id", "left")
        .withColumn("split", split)
    )
