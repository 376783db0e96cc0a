"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

from random import Random

import pytest

from pricetide.llm import exchange, frames, queries, queries_sql
from pricetide.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    query_row_multiset,
    split_words,
)


def brute_force_substring_dedup(rows, window=20):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed_positions),
            deduplicated_text,
        )
    return [results[row] for row in rows]


def test_removes_repeats_of_at_least_window_length_at_any_offset(spark):
    rng = Random(3)
    texts = [generate_text(rng, 60) for _ in range(30)]
    for index, original in enumerate(list(texts)):
        start, length = index % 10, 19 + index // 10
        passage = " ".join(original.split()[start : start + length])
        texts.append(
            f"{generate_text(rng, rng.randrange(12))} {passage}\n{generate_text(rng, rng.randrange(3))}"
        )
    rows = list(enumerate(texts))
    deduplicated_df = remove_repeated_spans(documents(spark, rows))
    assert to_multiset(deduplicated_df.drop("spans")) == to_multiset(
        brute_force_substring_dedup(rows)
    )
    assert to_multiset(deduplicated_df.select("n_removed")) == {
        (0,): 40,
        (20,): 10,
        (21,): 10,
    }


@pytest.mark.parametrize("window", [1, 13, 20])
def test_finds_all_repeats_when_blocks_have_many_distinct_contexts(
    spark, monkeypatch, window
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(exchange, "MAX_OWNER_TASKS", 3)
    rng = Random(4)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(200), 2))
        for doc_id in rng.sample(range(80), 80)
    ]
    deduplicated_df = remove_repeated_spans(
        documents(spark, rows), window, task_bytes=1500
    )
    assert to_multiset(deduplicated_df.drop("spans")) == to_multiset(
        brute_force_substring_dedup(rows, window)
    )


def test_keeps_first_occurrence_of_repeat_within_document(spark):
    (row,) = remove_repeated_spans(
        documents(spark, [(1, "tick tock " * 30 + "end")])
    ).collect()
    assert (row.text, list(map(tuple, row.spans))) == ("tick tock end", [(2, 60)])


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert to_multiset(
        remove_repeated_spans(documents(spark, rows)).drop("spans")
    ) == to_multiset(brute_force_substring_dedup(rows))


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_row_multiset(medium_dir, queries_sql.SUBSTRING_DEDUP_SQL)
    assert to_multiset(queries.substring_dedup(spark, medium_dir)) == expected
