"""Detect near-duplicate listings with an exact similarity join on product names.

Two names can only reach the threshold if they share one of their rarest n-grams. Joining on those
alone (prefix filtering) finds every qualifying pair without comparing all names in a category
(Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.names import character_ngrams, fold_name, remove_whitespace
from pricetide.operators.frames import task_count, with_costly_columns
from pricetide.sources.storage import materialize

GRAM_LENGTH = 3
MIN_SIMILARITY = Fraction(4, 5)
# Join keys with more rows than this are salted to spread their matches across tasks.
ROWS_PER_SHARD = 2000
PAIRS_PER_TASK = 200_000


def product_names(products: DataFrame) -> DataFrame:
    """Return ``(product_id, name)`` with each product's first non-null name in code point order."""
    named = products.filter("product_name IS NOT NULL")
    return named.groupBy("product_id").agg(F.min("product_name").alias("name"))


def _ceil_fraction_sql(ratio: Fraction, count_sql: str) -> str:
    """Build SQL for ``ceil(ratio * count_sql)`` in integer arithmetic to keep thresholds exact."""
    return f"(({count_sql}) * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"


def _hash_shard(column: str) -> Column:
    return F.pmod(F.xxhash64(column), "shards").alias("shard")


def _explode_shards() -> Column:
    return F.expr("explode(sequence(0, shards - 1)) AS shard")


def _ngrams(column: str) -> Column:
    return character_ngrams(F.col(column), GRAM_LENGTH)


def _build_prefix_index(
    texts: DataFrame, threshold: Fraction, shard_size: int
) -> DataFrame:
    """Index enough of each text's rarest n-grams in its category that any match must share one.

    ``rest`` counts the n-grams from the current one onwards, and ``bits`` is a 64-bit signature
    of all the text's n-grams.
    """
    ngrams = texts.select(
        "category_id", "text", F.explode(_ngrams("text")).alias("gram")
    )
    counts = materialize(
        ngrams.groupBy("category_id", "gram").count().filter("count > 1"), "grams"
    )
    # Pack each n-gram's frequency (high bits) and hash (low bits) into an integer, which sorts
    # and joins faster than a string. Hash collisions only add candidates.
    packed_key = "shiftleft(least(coalesce(count, 1), 2147483647), 32) + (hash(gram) & 4294967295)"
    sorted_ngrams = (
        ngrams.join(counts, ["category_id", "gram"], "left")
        .selectExpr("category_id", "text", f"{packed_key} AS gram")
        .groupBy("category_id", "text")
        .agg(
            F.expr("sort_array(collect_list(gram)) AS grams"),
            F.expr("bit_xor(shiftleft(1L, int(gram % 64))) AS bits"),
            F.count("*").alias("size"),
        )
    )
    prefix_length = f"int(size - {_ceil_fraction_sql(threshold, 'size')} + 1)"
    return (
        sorted_ngrams.selectExpr(
            "*", f"posexplode(slice(grams, 1, {prefix_length})) AS (place, gram)"
        )
        .withColumn("count", F.shiftright("gram", 32))
        .filter("count > 1")
        .selectExpr(
            "category_id",
            "gram",
            f"ceil(count / {shard_size}) AS shards",
            "text",
            "size",
            "size - place AS rest",
            "bits",
        )
    )


def _find_similar_text_pairs(
    texts: DataFrame, threshold: Fraction, shard_size: int
) -> DataFrame:
    """Return ``(category_id, text_a, text_b, similarity)`` for similar but non-identical texts."""
    prefix_index = materialize(
        _build_prefix_index(texts, threshold, shard_size), "rarest-grams"
    )
    overlap_ratio = threshold / (1 + threshold)
    shorter = prefix_index.filter(
        f"rest >= {_ceil_fraction_sql(overlap_ratio, '2 * size')}"
    )
    shorter = shorter.select("*", _hash_shard("text")).alias("a")
    longer = prefix_index.select("*", _explode_shards()).alias("b")

    min_overlap = _ceil_fraction_sql(overlap_ratio, "a.size + b.size")
    # Each n-gram unique to one text adds at most 1 to the Hamming distance between the signatures.
    join_condition = F.expr(
        f"""a.category_id = b.category_id AND a.gram = b.gram AND a.shard = b.shard
            AND bit_count(a.bits ^ b.bits) <= a.size + b.size - 2 * ({min_overlap})
            AND least(a.rest, b.rest) >= {min_overlap}
            AND (a.size < b.size OR a.size = b.size AND a.text < b.text)"""
    )
    candidates = longer.join(shorter, join_condition).selectExpr(
        "a.category_id",
        "a.text AS text_a",
        "b.text AS text_b",
        "a.size + b.size AS sizes",
    )
    candidates = materialize(candidates.distinct(), "candidate-pairs")
    num_partitions = task_count(texts.sparkSession, candidates.count(), PAIRS_PER_TASK)
    intersection_size = F.size(F.array_intersect(_ngrams("text_a"), _ngrams("text_b")))
    return (
        with_costly_columns(
            candidates.repartition(num_partitions), shared=intersection_size
        )
        .filter(f"shared >= {_ceil_fraction_sql(overlap_ratio, 'sizes')}")
        .selectExpr(
            "category_id", "text_a", "text_b", "shared / (sizes - shared) AS similarity"
        )
    )


def _expand_to_products(
    pairs: DataFrame, texts: DataFrame, listings: DataFrame, side: str
) -> DataFrame:
    """Expand ``text_<side>`` to the ids of all products with that text, using a salted join."""
    join_keys = ["category_id", "text"]
    return (
        pairs.withColumnRenamed(f"text_{side}", "text")
        .join(texts, join_keys)
        .select("*", _explode_shards())
        .join(
            listings.withColumnRenamed("product_id", f"id_{side}"),
            [*join_keys, "shard"],
        )
        .drop("text", "shards", "shard")
    )


def similar_listings(
    products: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    shard_size: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return all same-category product pairs whose name n-gram sets meet the Jaccard threshold.

    Names are deduplicated before the similarity join, and only matches are expanded to products.
    """
    normalized_names = product_names(products).select(
        "product_id", remove_whitespace(fold_name(F.col("name"))).alias("text")
    )
    product_categories = (
        products.select("product_id", "category_id").dropna().distinct()
    )
    listings = materialize(
        product_categories.join(normalized_names, "product_id"), "listing-names"
    )
    listings = listings.filter(F.length("text") >= GRAM_LENGTH)

    keys = ["category_id", "text"]
    texts = listings.groupBy(keys).agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    duplicates = listings.groupBy(keys).count().filter("count > 1")
    pairs = _find_similar_text_pairs(texts, threshold, shard_size).union(
        duplicates.selectExpr(
            "category_id", "text AS text_a", "text AS text_b", "1D AS similarity"
        )
    )
    listings = listings.join(texts, keys).select(
        *keys, "product_id", _hash_shard("product_id")
    )
    for side in "ab":
        pairs = _expand_to_products(pairs, texts, listings, side)
    return (
        pairs.filter("id_a <> id_b")
        .selectExpr(
            "least(id_a, id_b) AS product_a",
            "greatest(id_a, id_b) AS product_b",
            "similarity",
        )
        .distinct()
    )
