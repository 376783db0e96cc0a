"""Operations on the weighted category tree and the basket of products under its leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.operators.frames import union_all
from pricetide.sources.storage import materialize, observe_metrics

LEAF_LEVEL = 3
NO_PARENT_ID = -1


def leaves_by_level(categories: DataFrame, level: int = LEAF_LEVEL) -> DataFrame:
    """Return ``(category_id, weight)`` for the categories at the given hierarchy level."""
    return categories.filter(F.col("hierarchy") == level).select(
        "category_id", "weight"
    )


def leaves_by_structure(categories: DataFrame) -> DataFrame:
    """Return ``(category_id, weight)`` for childless categories. Supports ragged hierarchies."""
    parents = categories.select(F.col("parent").alias("category_id"))
    return categories.join(parents, "category_id", "left_anti").select(
        "category_id", "weight"
    )


LEAF_RULES = {"level": leaves_by_level, "structure": leaves_by_structure}


def _count_listings(products: DataFrame) -> DataFrame:
    return products.groupBy("product_id", "category_id").agg(
        F.count("*").alias("listings")
    )


def build_basket(products: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return one row per product and leaf that lists it, with the number of ``listings``.

    Duplicate listings are aggregated into a count, so they never fan out price rows in a join.
    """
    return _count_listings(products.join(leaves, "category_id", "left_semi"))


def join_leaf_categories(
    df: DataFrame, products: DataFrame, leaves: DataFrame
) -> DataFrame:
    """Join each row to every distinct leaf that lists its product, dropping unmatched rows."""
    return df.join(build_basket(products, leaves).drop("listings"), "product_id")


def get_min_leaf_per_product(products: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the smallest leaf ``category_id`` per product, for jobs that count a product once."""
    leaf_listings = products.join(leaves, "category_id", "left_semi")
    return leaf_listings.groupBy("product_id").agg(
        F.min("category_id").alias("category_id")
    )


def join_leaf_weights(df: DataFrame, leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``weight``, filling null weights with 0."""
    return df.join(leaves.fillna(0, ["weight"]), "category_id")


def build_basket_products(
    products: DataFrame, categories: DataFrame, base_quotes: DataFrame
) -> DataFrame:
    """Build the basket for each leaf rule, with leaf weights and base-date prices."""
    leaves_by_rule = union_all(
        select_leaves(categories).withColumn("leaf_rule", F.lit(rule))
        for rule, select_leaves in LEAF_RULES.items()
    )
    base_prices = base_quotes.select("product_id", F.col("price").alias("base_price"))
    return (
        _count_listings(products)
        .join(base_prices, "product_id", "left")
        .join(leaves_by_rule, "category_id")
        .select(
            "leaf_rule", "product_id", "category_id", "listings", "weight", "base_price"
        )
    )


def build_category_closure(categories: DataFrame) -> DataFrame:
    """Build a closure table that pairs each category with itself and all of its ancestors.

    Each iteration joins the longest known paths to all known paths, which doubles the search
    depth, so a tree of depth d takes about log2(d) iterations. Keeping only the shortest distance
    per pair guarantees termination even if there are cycles.
    """
    category_ids = categories.select(F.col("category_id").alias("known_parent"))
    nodes = categories.join(
        category_ids, F.col("parent") == F.col("known_parent"), "left"
    )
    self_and_parent = F.posexplode(F.array("category_id", "known_parent"))
    paths = nodes.select(
        "category_id", self_and_parent.alias("distance", "ancestor_id")
    ).dropna()

    search_depth = max_distance = 1
    while max_distance == search_depth:
        frontier = paths.filter(F.col("distance") == search_depth).selectExpr(
            "category_id", "ancestor_id AS via"
        )
        extensions = paths.selectExpr(
            "category_id AS via",
            "ancestor_id",
            f"distance + {search_depth} AS distance",
        )
        shortest_paths = (
            paths.unionByName(frontier.join(extensions, "via").drop("via"))
            .groupBy("category_id", "ancestor_id")
            .agg(F.min("distance").alias("distance"))
        )
        shortest_paths, observation = observe_metrics(
            shortest_paths, longest=F.max("distance")
        )
        paths = materialize(shortest_paths, "ancestors")
        search_depth = 2 * search_depth
        max_distance = observation.get["longest"]

    ancestors = nodes.selectExpr(
        "category_id AS ancestor_id",
        "category_name AS ancestor_name",
        "known_parent IS NULL AS is_root",
    )
    return paths.join(ancestors, "ancestor_id").select(
        "category_id", "ancestor_id", "distance", "ancestor_name", "is_root"
    )
