"""Exact round-trip tests for tokenization, range coding and shard files."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from pricetide.llm import queries, range_coder, tokenizing
from pricetide.llm.token_shards import read_token_shards, write_token_shards
from pricetide.llm.tokenizing import TextEncoder, Vocabulary
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_stored_rows,
)

TEXT_FRAGMENTS = [
    *"ab é1.,!'s\n\t\r\x1c\x85\xa0 　中😀",
    " ",
    "\n\n",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
)


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(
    scope="module",
    params=[("byte_bpe_50k", False), ("byte_bpe_50k", True), ("word_bpe_49k", False)],
    ids=str,
)
def encoder(request, tokenizer_dir) -> TextEncoder:
    name, special_as_text = request.param
    path = f"{tokenizer_dir}/{name}.json"
    return TextEncoder(Vocabulary.from_file(path, special_as_text=special_as_text))


def expected_token_ids(tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=300, deadline=None)
@given(TEXTS)
@example(["a\n\n", "b\n\nc \n", None, "d"])
def test_encoder_matches_whole_text_tokenization(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 0)
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [expected_token_ids(encoder.tokenizer, text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_PIECES", 10)
    encoder = TextEncoder(vocabulary)
    for start in range(0, 100, 10):
        text = " ".join(f"word{n}" for n in range(start // 2, start + 20))
        assert encoder.encode(pa.array([text]), 0)[0].tolist() == expected_token_ids(
            encoder.tokenizer, text
        )


@settings(deadline=None, max_examples=40)
@given(st.integers(1, 5000), st.sampled_from([1, 2, 300, 1 << 20]), st.integers(0, 99))
def test_range_coder_round_trips_arbitrary_ids(num_tokens, vocab_size, seed):
    ids = (np.random.default_rng(seed).zipf(1.2, num_tokens) % vocab_size).astype(
        np.int32
    )
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


@pytest.mark.parametrize(("order", "most_bits"), [(0, 1.2), (1, 1.3), (2, 1.5)])
def test_range_coder_learns_each_context_order(order, most_bits):
    # Each token has one bit of entropy, but costs up to five bits without the right context.
    rng, ids = np.random.default_rng(8), [0, 0]
    transitions = rng.integers(32, size=(32, 32, 2))
    for bit in rng.integers(2, size=200_000):
        ids.append(transitions[ids[-2] * (order > 1), ids[-1] * (order > 0), bit])
    encoded = range_coder.encode(np.array(ids))
    assert range_coder.decode(encoded).tolist() == ids
    assert 8 * len(encoded) / len(ids) < most_bits


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_cases_and_empty_input_round_trip_in_order(
    spark, tmp_path, vocabulary, rows
):
    shard_dir = str(tmp_path / "my shards")
    tokenizer = vocabulary.tokenizer()
    write_token_shards(documents(spark, rows), shard_dir, vocabulary, block_bytes=400)
    actual = sorted(
        read_token_shards(spark, shard_dir).collect(), key=lambda row: row.start
    )
    expected = (
        (doc_id, tuple(expected_token_ids(tokenizer, text))) for doc_id, text in rows
    )
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in actual) == to_multiset(
        expected
    )
    assert actual == sorted(
        actual, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )
    offsets = np.cumsum([0, *(row.n_tokens for row in actual)])
    assert [row.start for row in actual] == offsets[:-1].tolist()
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, rows), shard_dir, vocabulary)


def test_corrupted_block_raises_checksum_error(spark, tmp_path, vocabulary):
    write_token_shards(
        documents(spark, [(1, "a few words")]), str(tmp_path / "out"), vocabulary
    )
    (shard,) = tmp_path.glob("out/*.ptk")
    # Flip a bit in the last byte to simulate corruption.
    shard.write_bytes(shard.read_bytes()[:-1] + bytes([shard.read_bytes()[-1] ^ 1]))
    with pytest.raises(PythonException, match="checksum"):
        read_token_shards(spark, str(tmp_path / "out")).collect()


def test_job_report_matches_tokenizer_output(spark, medium_dir, vocabulary):
    tokenizer = vocabulary.tokenizer()
    expected = []
    offset = 0
    for row in sorted(read_stored_rows(medium_dir), key=lambda row: row["doc_id"]):
        ids = np.array(expected_token_ids(tokenizer, row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert to_multiset(queries.token_output(spark, medium_dir)) == to_multiset(expected)
