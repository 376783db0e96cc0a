"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricetide.llm import jaccard_join, queries, queries_sql
from pricetide.llm.jaccard_join import (
    drop_near_duplicates,
    compute_folded_sketches,
    find_near_duplicate_groups,
    find_similar_pairs,
    compute_sketch_join_keys,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    build_shingles,
    query_row_multiset,
)

# Small values concentrate in one sketch partition, a skew that real hashes rarely produce.
HASHES = st.lists(st.integers(0, 2**64 - 1), min_size=8, max_size=90, unique=True)


def brute_force_clusters(rows, percent=75):
    shingle_sets, labels = [build_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        ids = [
            row[0]
            for row, other_label in zip(rows, labels)
            if other_label == label and row[0] is not None
        ]
        yield doc_id, len(shingles), min(ids, default=None)


def generate_near_duplicates() -> list[tuple[int, str]]:
    """Generate star and chain clusters near the threshold, plus short texts with a shared prefix."""
    rng = Random(2)
    texts = ["one", "ONE", "one two", "É é", "é é", "a b c d e f g", "a b c d e f g h"]
    for length in (12, 30, 80, 200):
        original = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1 + length // 20))
            for _ in range(50)
        ]
        for _ in range(15):
            texts.append(apply_random_edits(rng, texts[-1], 1 + length // 60))
    prefix = generate_text(rng, 20)
    texts += [f"{prefix} {generate_text(rng, rng.randrange(9), 2)}" for _ in range(60)]
    return list(enumerate(rng.sample(texts, len(texts))))


@given(HASHES, st.randoms(use_true_random=False))
def test_similar_sets_share_join_key_and_have_bounded_hamming_distance(union, rng):
    num_differing = rng.randint(0, len(union) // 4)
    split_index = rng.randint(0, num_differing)
    levels = {
        value: rng.randint(n >= num_differing, 2) for n, value in enumerate(union)
    }
    hash_sets = [
        sorted(union[split_index:]),
        sorted(union[:split_index] + union[num_differing:]),
    ]
    left_keys, right_keys = (
        set(
            compute_sketch_join_keys(
                np.array(values, np.uint64), np.array([*map(levels.get, values)]), 75
            )
        )
        for values in hash_sets
    )
    assert left_keys & right_keys
    offsets = np.cumsum([0, *map(len, hash_sets)])
    sketches = compute_folded_sketches(np.array(sum(hash_sets, []), np.uint64), offsets)
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= num_differing


@pytest.mark.parametrize(
    "options", [{}, {"percent": 60, "task_bytes": 24_000}], ids=str
)
def test_clusters_match_brute_force(spark, options):
    rows = generate_near_duplicates()
    expected = brute_force_clusters(rows, options.get("percent", 75))
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows), **options)
    ) == to_multiset(expected)


def test_large_clusters_just_below_threshold_skip_pairwise_comparison(
    spark, monkeypatch
):
    rng = Random(6)
    tiled_row_counts = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(members_df, *args):
        tiled_row_counts.append(members_df.count())
        return original_tiles(members_df, *args)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    prefix = generate_text(rng, 160)
    originals = [f"{prefix} {generate_text(rng, 30)}" for _ in range(2)]
    rows = list(
        enumerate(
            f"{original} {generate_text(rng, 2, 10**12)}"
            for original in originals * 300
        )
    )
    clusters_df = find_near_duplicate_groups(documents(spark, rows))
    assert to_multiset(clusters_df.select("doc_id", "component_id")) == to_multiset(
        (n, n % 2) for n, _ in rows
    )
    assert tiled_row_counts == [0]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert to_multiset(
        find_near_duplicate_groups(documents(spark, rows))
    ) == to_multiset(brute_force_clusters(rows))


@pytest.mark.parametrize(
    "rows",
    [generate_near_duplicates() + make_edge_case_rows(), []],
    ids=["odd", "empty"],
)
def test_join_returns_each_similar_pair_of_representatives_once(spark, rows):
    representatives = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        representatives.setdefault(build_shingles(text), doc_id)
    expected_pairs = [
        (representatives[a], representatives[b], len(a & b) / len(a | b))
        for a, b in combinations(representatives, 2)
        if a & b and 4 * len(a & b) >= 3 * len(a | b)
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, rows), task_bytes=200_000
    )
    assert to_multiset(pairs_df) == to_multiset(expected_pairs)
    assert to_multiset(members_df) == to_multiset(
        (n, representatives[build_shingles(t)] if build_shingles(t) else n)
        for n, t in rows
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (n,) for n in (-5, 1, 2, 3, 4, 4, None, 5, 6, 7)
    )


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_row_multiset(medium_dir, queries_sql.JACCARD_JOIN_SQL)
    assert to_multiset(queries.jaccard_join(spark, medium_dir)) == expected
