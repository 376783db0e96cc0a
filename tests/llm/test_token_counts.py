"""Tests for per-document token counts against a sequential scan for EOS tokens."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from pricetide.llm.token_counts import count_tokens
from tests.llm.corpora import to_multiset

EOS_TOKEN_ID = 9


def expected_document_spans(ids):
    start = doc_index = 0
    for position, token_id in enumerate(ids):
        if token_id == EOS_TOKEN_ID:
            yield doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(ids):
        yield doc_index, start, len(ids) - start, False


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u4", 7), ("<u2", 10**6)]
)
def test_counts_documents_spanning_blocks_and_files(
    spark, tmp_path, dtype, block_tokens
):
    rng = np.random.default_rng(7)
    # Two adjacent IDs can contain the EOS byte pattern at an offset that is not token-aligned.
    random_ids = rng.choice([EOS_TOKEN_ID << 8, 1 << 8, 5, EOS_TOKEN_ID], 300)
    ids = np.concatenate(
        [
            [EOS_TOKEN_ID, EOS_TOKEN_ID],
            random_ids,
            np.ones(500),
            [EOS_TOKEN_ID],
            random_ids,
            [4],
        ]
    )
    for file_index, part in enumerate(np.split(ids, [0, 100, 101, 400, 600])):
        part.astype(dtype).tofile(tmp_path / f"part {file_index}%.bin")
    counts_df = count_tokens(
        spark, str(tmp_path), EOS_TOKEN_ID, dtype=dtype, block_tokens=block_tokens
    )
    assert to_multiset(counts_df) == to_multiset(expected_document_spans(ids))


@pytest.mark.parametrize(
    "ids",
    [None, [], [EOS_TOKEN_ID], [1, 2, 3], [1, EOS_TOKEN_ID, 1, EOS_TOKEN_ID]],
    ids=str,
)
def test_handles_empty_unterminated_and_eos_terminated_streams(spark, tmp_path, ids):
    if ids is not None:
        np.array(ids, "<u2").tofile(tmp_path / "tokens.bin")
    counts_df = count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, block_tokens=2)
    assert to_multiset(counts_df) == to_multiset(expected_document_spans(ids or []))


def test_raises_on_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(bytes(3))
    with pytest.raises(SparkRuntimeException, match="whole number of ids"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)
