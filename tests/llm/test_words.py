"""Tests for task-local word splitting, hashing and chunking, and for shared DataFrame helpers."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricetide.llm import frames
from pricetide.llm.arrays import chunks
from pricetide.llm.words import WordSpans
from pricetide.session import temporary_settings
from tests.comparing import get_query_plan
from tests.llm.corpora import to_multiset, split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "B", "é", "\0", " ", "abcdefgh" * 4, *" \t\n\v\f\r"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), min_size=1
)


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = WordSpans(pa.array(["left out", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(st.lists(TEXTS), st.integers(1, 300))
def test_chunks_preserve_rows_and_exceed_byte_limit_by_at_most_one_row(
    batches, byte_limit
):
    record_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    text_chunks = [
        chunk["text"].to_pylist() for chunk in chunks(record_batches, byte_limit)
    ]
    assert sum(text_chunks, []) == sum(batches, [])
    assert all(
        sum(len((text or "").encode()) for text in text_chunk[:-1]) < byte_limit
        for text_chunk in text_chunks
    )


def test_prefix_sums_match_running_total(spark):
    sort_order = [F.desc("id")]
    partitioned_df = frames.materialize_range_partitions(spark.range(500), sort_order)
    prefix_sums_df = frames.with_prefix_sums(
        partitioned_df, sort_order, before=F.col("id")
    )
    descending_ids = range(499, -1, -1)
    assert to_multiset(prefix_sums_df) == to_multiset(
        zip(descending_ids, accumulate(descending_ids, initial=0))
    )


def test_broadcasts_only_below_size_threshold(spark, monkeypatch):
    def get_join_plan(num_rows: int) -> str:
        return get_query_plan(
            spark.range(10).join(frames.broadcast_if_small(spark.range(num_rows)), "id")
        )

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(100)
