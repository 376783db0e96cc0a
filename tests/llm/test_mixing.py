"""Tests for source mixing against independently computed per-source word targets."""

from __future__ import annotations

import re
from collections import Counter
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from pricetide.llm import queries
from pricetide.llm.mixing import mix_sources, permute_index
from tests.comparing import get_query_plan
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_stored_rows,
    split_words,
)


def expected_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        words_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > 3 * source_sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                3 * source_sizes[source], weights.pop(source) * words_per_weight
            )
    return targets


def assert_meets_targets(report, rows) -> None:
    source_sizes, sampled_counts, report = Counter(), Counter(), report.collect()
    for _, text, _, source in rows:
        source_sizes[source] += len(split_words(text))
    targets = expected_targets(source_sizes)
    expected = (
        (doc_id, len(split_words(text)), source_sizes[source])
        for doc_id, text, _, source in rows
    )
    assert to_multiset(row[:3] for row in report) == to_multiset(expected)
    for row in report:
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[name] - target) <= 0.5001 for name, target in targets.items()
    )


def make_numbered_word_docs() -> list[tuple]:
    """Build rows whose words encode document ID and position. The tiny first source hits its cap."""
    rng = Random(6)
    sources = ["A", *rng.choices(["b", "c", "é", None], [1, 6, 1, 1], k=150)]
    return [
        (
            doc_id,
            "\n".join(f"{doc_id}.{position}" for position in range(rng.randrange(90))),
            "en",
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


def test_permute_index_is_a_permutation_for_any_size(spark):
    sizes_df = spark.createDataFrame([(1,), (2,), (7,), (64,), (1000,)], "size long")
    indices_df = sizes_df.selectExpr("size", "explode(sequence(0, size - 1)) AS index")
    permuted_df = indices_df.withColumn(
        "to", permute_index(F.col("index"), F.col("size"), F.lit(1))
    )
    assert to_multiset(permuted_df.select("size", "to")) == to_multiset(indices_df)
    assert abs(permuted_df.where("size = 1000").corr("index", "to")) < 0.1


def test_blocks_and_documents_match_reported_word_counts(spark):
    rows = make_numbered_word_docs()
    mix = mix_sources(
        documents(spark, rows), [5, 2, 1], block_words=32, shard_blocks=40
    )
    assert_meets_targets(mix.report(), rows)

    blocks = mix.blocks().collect()
    mixed_rows = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert word_counts == Counter(
        word for row in mixed_rows for word in row.text.split()
    )
    sampled_counts = Counter(
        int(word.partition(".")[0]) for word in word_counts.elements()
    )
    assert sampled_counts == Counter(
        {row.doc_id: row.taken for row in mix.report().collect()}
    )
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    for source in {row[3] for row in rows}:
        repeat_counts = {
            word_counts[word]
            for row in rows
            if row[3] == source
            for word in row[1].split()
        }
        assert max(repeat_counts) - min(repeat_counts) <= 1
        assert (
            sum(block.n_words != 32 for block in blocks if block.source == source) <= 3
        )
    assert len({(block.shard, block.slot) for block in blocks}) == len(blocks)
    assert len({block.source for block in blocks if block.shard == 1}) >= 3


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_report(rows, num_partitions, seed):
        docs_df = documents(spark, rows, num_partitions)
        return to_multiset(
            mix_sources(docs_df, [5, 2, 1], block_words=32, seed=seed).report()
        )

    rows = make_numbered_word_docs()
    assert (
        collect_report(rows, 1, 0)
        == collect_report(rows[::-1], 7, 0)
        != collect_report(rows, 1, 1)
    )


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (doc_id, "word " * 100, None, source)
        for doc_id, source in enumerate(["a", "b", None] * 2)
    ]
    report_df = mix_sources(
        documents(spark, rows), {"a": 2, None: 1}, share=0.5
    ).report()
    assert to_multiset(report_df.groupBy("source").sum("taken")) == to_multiset(
        [("a", 200), ("b", 0), (None, 100)]
    )


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_edge_case_rows()[:3], []],
    ids=["odd", "wordless", "empty"],
)
def test_handles_edge_cases_and_empty_input(spark, rows):
    sources = {1: "wordless", 3: "", 5: None}
    rows = [(doc_id, text, None, sources.get(doc_id, "s")) for doc_id, text in rows]
    docs_df = documents(spark, rows)
    mix = mix_sources(docs_df, [5, 2, 1])
    assert_meets_targets(mix.report(), rows)
    assert mix.documents().dtypes == docs_df.dtypes
    mixed_word_count = sum(
        len(split_words(row.text)) for row in mix.documents().collect()
    )
    assert mixed_word_count == sum(row.taken for row in mix.report().collect())


def test_job_meets_targets_without_python_udfs(spark, medium_dir):
    report_df = queries.source_mixing(spark, medium_dir)
    assert_meets_targets(
        report_df, [tuple(row.values())[:4] for row in read_stored_rows(medium_dir)]
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(report_df)
    )
