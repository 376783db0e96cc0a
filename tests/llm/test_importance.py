"""Test importance resampling against held-out labels and expected sampling probabilities."""

from __future__ import annotations

from math import isfinite, log

import pytest
from pyspark.sql import functions as F

from pricetide.llm import queries
from pricetide.llm.frames import read_table
from pricetide.llm.importance import (
    count_buckets,
    fit_importance_model,
    gumbel_top_k,
    filter_resampled,
    resample,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_stored_rows,
    split_words,
)


def test_counts_all_unigrams_and_bigrams(spark):
    counts = count_buckets(
        documents(spark, [(1, "to be, to be"), (2, None), (3, "to")])
    )
    # Counts: 3 for "to"; 2 each for "be", "to be" and a leading "to"; 1 each for "," and its bigrams.
    assert sorted(counts[counts > 0]) == [1, 1, 1, 2, 2, 2, 3]


def test_samples_documents_in_proportion_to_weight(spark):
    log_weight = F.when(F.col("id") % 2 == 0, log(4)).otherwise(0)
    df = spark.range(100_000).selectExpr("id", "id AS place", "0 AS version")
    df = df.withColumn("log_weight", log_weight)
    sampled_ids = [
        row.place for row in gumbel_top_k(df, 2000).where("selected").collect()
    ]
    assert len(sampled_ids) == 2000
    assert sum(row_id % 2 == 0 for row_id in sampled_ids) / 2000 == pytest.approx(
        0.8, abs=0.03
    )


def test_selection_agrees_with_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, table) for table in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.where("quality = 1 AND doc_id % 2 = 0"), "doc_id", "semi"
    )
    positive_rate = labels_df.where("doc_id % 2 = 0").agg(F.avg("quality")).first()[0]
    resampled_df = resample(
        docs_df,
        fit_importance_model(target_df, docs_df),
        round(positive_rate * docs_df.count()),
    )
    held_out = resampled_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").toPandas()
    selection_rates = held_out.groupby("quality").selected.mean()
    assert selection_rates[1] > 0.95
    assert selection_rates[0] < 0.25


@pytest.mark.parametrize(
    ("rows", "k"), [(make_edge_case_rows(), 4), (make_edge_case_rows(), 99), ([], 1)]
)
def test_handles_edge_cases_and_empty_input(spark, rows, k):
    docs_df = documents(spark, rows)
    actual = resample(
        docs_df, fit_importance_model(docs_df.where("doc_id = 3"), docs_df), k
    ).collect()
    assert to_multiset(row[:1] for row in actual) == to_multiset(
        row[:1] for row in rows
    )
    assert sorted(row.draw for row in actual) == list(range(1, len(rows) + 1))
    assert all(
        row.selected == (row.draw <= k) and isfinite(row.log_weight) for row in actual
    )
    assert sum(row.log_weight == 0 for row in actual) == sum(
        not split_words(row[1]) for row in rows
    )
    assert all(row.doc_id == 3 for row in actual if row.draw <= 2)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_filter_resampled_preserves_columns_and_duplicates(spark, rows):
    docs_df = documents(spark, rows)
    target_df = docs_df.where("doc_id = 3")
    assert to_multiset(
        filter_resampled(docs_df, fit_importance_model(target_df, docs_df), 1)
    ) == to_multiset(target_df)


def test_empty_target_gives_uniform_weights(spark):
    docs_df = documents(spark, [(1, "some text"), (2, "other text")])
    assert not fit_importance_model(docs_df.limit(0), docs_df).log_ratios.any()


def test_job_samples_at_positive_label_rate_and_is_deterministic(spark, small_dir):
    actual = to_multiset(queries.quality_resampling(spark, small_dir))
    labels = [row["quality"] for row in read_stored_rows(small_dir, "labels")]
    assert sum(row[1] for row in actual) == round(
        len(actual) * sum(labels) / len(labels)
    )
    assert actual == to_multiset(queries.quality_resampling(spark, small_dir))
