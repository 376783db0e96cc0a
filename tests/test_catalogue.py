"""Tests for deep category hierarchies, long replacement chains and product name similarity."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from pricetide.operators.families import replacement_chains
from pricetide.operators.similarity import MIN_SIMILARITY, similar_listings
from pricetide.plans import catalogue, catalogue_sql
from pricetide.sources.tables import scan_products
from tests.comparing import assert_matches_sql, assert_rows
from tests.datasets import read_rows, write_tables


@pytest.mark.parametrize("top_parent", [None, 30], ids=["root", "cycle"])
def test_finds_ancestors_at_any_depth(spark, tmp_path, top_parent):
    chain = [(n, f"level {n}", None, 1, n - 1 if n else top_parent) for n in range(130)]
    data_dir = write_tables(tmp_path, categories=chain)
    ancestors_df = catalogue.category_ancestors(spark, data_dir)
    assert_matches_sql(ancestors_df, data_dir, catalogue_sql.CATEGORY_ANCESTORS)


def test_product_families_are_complete_when_edges_span_many_tasks(spark, tmp_path):
    ids = Random(3).sample(range(-(2**62), 2**62, 2**40), 700)
    chain_edges = list(zip(ids[1:400], ids, strict=False))
    star_edges = [(product_id, ids[400]) for product_id in ids[400:600]]
    cycle_edges = list(zip(ids[600:690], [*ids[601:690], ids[600]], strict=True))
    dangling_edges = [(product_id, 12345) for product_id in [ids[0], *ids[690:]]]
    products = [
        (src, None, None, dst)
        for src, dst in chain_edges + star_edges + cycle_edges + dangling_edges
    ]
    data_dir = write_tables(tmp_path, products=products)
    families_df = replacement_chains(scan_products(spark, data_dir), links_per_task=80)
    assert_matches_sql(families_df, data_dir, catalogue_sql.REPLACEMENT_CHAINS)


def expected_similar_pairs(
    data_dir: str, threshold: Fraction = MIN_SIMILARITY
) -> set[tuple]:
    names_by_product = defaultdict(list)
    products_by_category = defaultdict(set)
    for product_id, category_id, name, _ in read_rows(data_dir, "products"):
        if name is not None:
            names_by_product[product_id].append(name)
        if category_id is not None:
            products_by_category[category_id].add(product_id)

    trigrams = defaultdict(set)
    for product_id, names in names_by_product.items():
        text = "".join(unicodedata.normalize("NFKC", min(names)).lower().split())
        trigrams[product_id] = {
            text[start : start + 3] for start in range(len(text) - 2)
        }
    return {
        (a, b, overlap / len(trigrams[a] | trigrams[b]))
        for product_ids in products_by_category.values()
        for a, b in combinations(sorted(product_ids), 2)
        if (overlap := len(trigrams[a] & trigrams[b]))
        and overlap >= threshold * len(trigrams[a] | trigrams[b])
    }


def test_similar_listings_match_brute_force(spark, on_all_tables):
    on_all_tables(
        lambda data_dir: assert_rows(
            catalogue.similar_listings(spark, data_dir),
            expected_similar_pairs(data_dir),
        )
    )


@pytest.mark.parametrize("threshold", [MIN_SIMILARITY, Fraction(1, 2)])
def test_sharding_skewed_names_preserves_all_pairs(spark, tmp_path, threshold):
    rng = Random(5)
    stems = [
        "".join(rng.choices("甲乙ab😀", k=rng.randrange(3, 90))) for _ in range(25)
    ]
    names = [
        rng.choice(stems)[rng.randrange(3) :]
        + "".join(rng.choices("ab", k=rng.randrange(4)))
        for _ in range(600)
    ]
    names += ["同名商品"] * 40
    products = [
        (product_id, rng.choice([1, 1, 2]), name, None)
        for product_id, name in enumerate(names)
    ]
    data_dir = write_tables(tmp_path, products=products)
    pairs_df = similar_listings(scan_products(spark, data_dir), threshold, shard_size=7)
    assert_rows(pairs_df, expected_similar_pairs(data_dir, threshold))
