"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricetide.llm import queries, queries_sql
from pricetide.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    golomb_decode,
    golomb_encode,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    query_row_multiset,
)


def expected_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


@given(
    st.sets(st.integers(0, 2**62), min_size=1) | st.sets(st.integers(0, 40), min_size=1)
)
def test_golomb_encoding_round_trips(values):
    assert golomb_decode(golomb_encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_overhead_is_under_two_bits_per_fingerprint():
    values = np.unique(np.random.default_rng(0).integers(10_000 << 12, size=10_000))
    assert 8 * len(golomb_encode(values)) / len(values) < 14


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_resolves_fingerprint_collisions_by_content(spark, spare_bits):
    rng = Random(1)
    texts = [generate_text(rng, 2, 25) for _ in range(400)] + [
        "a b",
        "a\t\n b",
        " a b",
        "A b",
    ] * 50
    rows = list(enumerate(rng.sample(texts, len(texts))))
    actual_df = find_exact_duplicates(
        documents(spark, rows, 5), spare_bits=spare_bits, docs_per_owner=30
    )
    assert to_multiset(actual_df) == to_multiset(expected_exact_duplicates(rows))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert to_multiset(find_exact_duplicates(documents(spark, rows))) == to_multiset(
        expected_exact_duplicates(rows)
    )


def test_deduplicated_rows_preserve_all_columns_and_values(spark):
    docs_df = documents(spark, [*make_edge_case_rows(), (8, "a \t b"), (9, "a b")])
    deduped_rows = drop_exact_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [
        -5,
        2,
        3,
        4,
        4,
        5,
        6,
        7,
        8,
        2**62,
    ]
    assert to_multiset(deduped_rows) < to_multiset(docs_df)
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_row_multiset(medium_dir, queries_sql.EXACT_DEDUP_SQL)
    assert to_multiset(queries.exact_dedup(spark, medium_dir)) == expected
