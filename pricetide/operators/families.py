"""Product families: listings that replace one another, directly or transitively."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.arithmetic import weighted_mean
from pricetide.operators.elementary import filter_to_basket, leaf_indices
from pricetide.operators.panel import (
    attach_base_price,
    daily_prices,
    first_daily_price,
    filter_positive_prices,
)
from pricetide.operators.series import align_to_calendar
from pricetide.period import Period
from pricetide.session import pickle_module_by_value
from pricetide.sources.storage import materialize, observe_metrics

pickle_module_by_value(__name__)

EDGES_PER_TASK = 1_000_000


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on a partition's edges, mapping each node to its lowest-ranked connected node."""
    batches = list(batches)
    if not batches:
        return
    edges = pd.concat(batches)
    ranks, first_indices, endpoint_indices = np.unique(
        edges[["rank_a", "rank_b"]].to_numpy().ravel(),
        return_index=True,
        return_inverse=True,
    )
    nodes = edges[["a", "b"]].to_numpy().ravel()[first_indices]
    parent = np.arange(len(nodes))
    while np.ptp(root_pairs := parent[endpoint_indices].reshape(-1, 2), axis=1).any():
        np.minimum.at(parent, root_pairs.max(axis=1), root_pairs.min(axis=1))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    yield pd.DataFrame({"node": nodes, "leader": nodes[parent], "rank": ranks[parent]})


def _materialize_edges(links: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    edges = (
        links.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges, observation = observe_metrics(edges, links=F.count("*"))
    return materialize(edges, "links"), observation.get["links"]


def find_connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each integer ``node`` of the ``(a, b)`` edges to its component's root, ``leader``.

    Each iteration ranks the nodes randomly, finds the components within each partition, and
    contracts each node into the lowest-ranked node it is connected to in any partition. Each
    iteration removes a constant fraction of the nodes, so even a long path needs a logarithmic
    number of iterations. Edges are partitioned evenly, so high-degree nodes cause no skew.
    """
    links, edge_count = _materialize_edges(links)
    root_mappings = []
    while edge_count:
        salt = F.lit(len(root_mappings))
        roots = (
            links.repartition(ceil(edge_count / links_per_task))
            .withColumns(
                {"rank_a": F.xxhash64(salt, "a"), "rank_b": F.xxhash64(salt, "b")}
            )
            .mapInPandas(_find_local_roots, "node bigint, leader bigint, rank bigint")
            .groupBy("node")
            .agg(F.min_by("leader", "rank").alias("leader"))
        )
        roots = materialize(roots, "leaders")
        root_mappings.append(roots)
        links, edge_count = _materialize_edges(
            links.join(roots.toDF("a", "leader_a"), "a")
            .join(roots.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )

    components = root_mappings.pop() if root_mappings else links.toDF("node", "leader")
    for mapping in reversed(root_mappings):
        components = mapping.join(
            components.toDF("leader", "last_leader"), "leader", "left"
        ).selectExpr("node", "coalesce(last_leader, leader) AS leader")
    return components


def _distinct_product_ids(products: DataFrame) -> DataFrame:
    # Materialize because AQE splits a skewed join only if neither side ends in an aggregate.
    return materialize(products.select("product_id").distinct(), "product-ids")


def _replacement_edges(products: DataFrame) -> DataFrame:
    edges = products.where("product_id <> replaces_id")
    return edges.select("product_id", "replaces_id").distinct()


def _replacement_components(
    products: DataFrame, product_ids: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(product_id, leader)`` for listed products that replace or are replaced by another."""
    edges = _replacement_edges(products).toDF("a", "b").join(product_ids.toDF("b"), "b")
    return find_connected_components(edges, links_per_task).toDF("product_id", "leader")


def find_family_roots(products: DataFrame) -> DataFrame:
    """Map each ``product_id`` in a multi-product family to the family's root, ``leader``."""
    return _replacement_components(products, _distinct_product_ids(products))


def replacement_chains(
    products: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return every product with its ``family_id`` (the family's lowest id) and ``family_size``."""
    product_ids = _distinct_product_ids(products)
    components = _replacement_components(products, product_ids, links_per_task)
    families = components.groupBy("leader").agg(
        F.min("product_id").alias("family_id"), F.count("*").alias("family_size")
    )
    singletons = product_ids.join(components, "product_id", "left_anti").selectExpr(
        "product_id", "product_id AS family_id", "1L AS family_size"
    )
    members = components.join(materialize(families, "families"), "leader").drop(
        "leader"
    )
    return singletons.unionByName(members)


def relaunch_price_jumps(daily: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each replacement listing's first price with its predecessor's last price."""
    lifespans = daily.groupBy("product_id").agg(
        F.min("date").alias("first_date"),
        F.min_by("price", "date").alias("first_price"),
        F.max("date").alias("last_date"),
        F.max_by("price", "date").alias("last_price"),
    )
    lifespans = materialize(lifespans, "product-lives")
    predecessors = lifespans.selectExpr(
        "product_id AS replaces_id", "last_date", "last_price AS old_price"
    )
    successors = lifespans.selectExpr(
        "product_id", "first_date AS launch_date", "first_price AS new_price"
    )
    return (
        _replacement_edges(products)
        .join(successors, "product_id")
        .join(predecessors, "replaces_id")
        .selectExpr(
            "product_id",
            "replaces_id",
            "launch_date",
            "datediff(launch_date, last_date) AS gap_days",
            "old_price",
            "new_price",
            "double(new_price) / double(old_price) AS ratio",
        )
    )


def replacement_linked_index(
    prices: DataFrame, products: DataFrame, leaves: DataFrame, period: Period
) -> DataFrame:
    """Return ``(date, cpi)`` for a fixed-base index that treats each family as one product."""
    family_roots = find_family_roots(products)

    def map_to_family_root(df: DataFrame) -> DataFrame:
        root_id = F.coalesce("leader", "product_id")
        joined = df.join(family_roots, "product_id", "left")
        return joined.withColumn("product_id", root_id).drop("leader")

    product_days = first_daily_price(
        filter_positive_prices(prices.where(period.contains()))
    )
    family_days = daily_prices(map_to_family_root(product_days), order=["position"])
    listings = map_to_family_root(
        products.select("product_id", "category_id").distinct()
    ).distinct()
    indices = leaf_indices(
        attach_base_price(family_days, period.start),
        listings,
        leaves.where("weight > 0"),
        period,
    )
    cpi = weighted_mean(F.col("price_index"), F.col("weight"))
    return align_to_calendar(filter_to_basket(indices), period, cpi.alias("cpi"))
