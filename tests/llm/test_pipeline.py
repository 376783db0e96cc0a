"""End-to-end tests for the five-stage pipeline on sample documents with injected test cases."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricetide.llm import language_id
from pricetide.llm.arrays import chunks, release_memory
from pricetide.llm.frames import store
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_stored_rows,
    split_words,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def collect_stage_results(spark, docs_df, data_dir) -> list[list]:
    results, expected_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = store(stage(spark, docs_df, data_dir), name)
        results.append(docs_df.collect())
    return results


def test_each_stage_consumes_previous_stage_output(spark, small_dir):
    rows = [tuple(row.values())[:4] for row in read_stored_rows(small_dir)]
    longest_text = max((row[1] for row in rows if row[2] == "en"), key=len)
    clean_text = " ".join(reversed(longest_text.split()))
    benchmark_text = read_stored_rows(small_dir, "benchmark")[0]["text"]
    injected_rows = [
        (1001, clean_text, None, None),
        (1001, clean_text, None, None),
        (1002, None, "en"),
        (1003, "12 34", "en"),
        (1004, f"{clean_text} with a tail"),
        (None, clean_text.upper()),
        (1005, f"{clean_text[:2000]} {benchmark_text}"),
    ]
    *filter_outputs, mixed_rows, token_rows = collect_stage_results(
        spark, documents(spark, rows + injected_rows), small_dir
    )

    injected_ids = {row[0] for row in injected_rows}
    retained_counts = [
        Counter(row.doc_id for row in output if row.doc_id in injected_ids)
        for output in filter_outputs
    ]
    assert retained_counts == [
        {1001: 2, 1004: 1, None: 1, 1005: 1},
        {1001: 1, 1005: 1},
        {1001: 1},
    ]
    assert len(filter_outputs[-1]) > 0.8 * len(rows)
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in output)
        for output in (filter_outputs[-1], mixed_rows)
    )
    assert words_after == pytest.approx(words_before, abs=11)
    assert {row.doc_id for row in mixed_rows} < {
        row.doc_id for row in filter_outputs[-1]
    }
    assert to_multiset(row[:1] for row in token_rows) == to_multiset(
        row[:1] for row in mixed_rows
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    labelled_rows = [(doc_id, text, f"language {doc_id}") for doc_id, text in rows]
    documents(spark, labelled_rows).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    doc_ids = [
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    ]
    assert sorted(doc_ids) == ([3, 4, 4, 5, 6, 7] if rows else [])


def test_language_id_limits_batch_size_in_every_pass(spark, monkeypatch):
    def check_batch_size(batch):
        if batch.nbytes > 1 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_chunks(batches, *args, **kwargs):
        return chunks(map(check_batch_size, batches), *args, **kwargs)

    def checked_over_texts(func, return_type, text_col, *_):
        def apply(texts: pa.Array) -> pa.Array:
            return func(check_batch_size(texts))

        return F.arrow_udf(apply, return_type)(text_col)

    monkeypatch.setattr(language_id, "chunks", checked_chunks)
    monkeypatch.setattr(language_id, "over_texts", checked_over_texts)
    text_expr = "concat(repeat('the weather is fine today ', 400), id) AS text"
    docs_df = spark.range(300, numPartitions=1).selectExpr(
        "id AS doc_id", text_expr, "'en' AS lang"
    )
    assert corpus_pipeline.identify_languages(spark, docs_df, "").count() == 300


def test_release_memory_switches_worker_to_system_allocator(spark):
    def report_allocator(batches):
        for _ in batches:
            release_memory()
            yield pa.record_batch({"name": [pa.default_memory_pool().backend_name]})

    rows = (
        spark.range(1, numPartitions=1)
        .mapInArrow(report_allocator, "name string")
        .collect()
    )
    assert [row.name for row in rows] == ["system"]
