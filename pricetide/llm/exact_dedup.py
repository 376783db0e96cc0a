"""Exact deduplication using a distributed exchange of Golomb-coded fingerprints.

Most documents are unique, and a short fingerprint is enough to prove it. Each partition sends its
sorted fingerprints, at about two bytes each, to the owners of the fingerprint ranges, and receives
a bitmap of those that also occur in another partition. Only the resulting duplicate candidates
are compared by full text.
(Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems", 2013.)
"""

from __future__ import annotations

import struct
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import find_run_offsets, unpack_records
from pricetide.llm.exchange import Messages, ChunkState, run_exchange, build_key_state
from pricetide.llm.frames import (
    KEY,
    broadcast_if_small,
    apply_keep_flags,
    select_keyed_docs,
    compute_num_partitions,
    store,
)

DOCS_PER_PARTITION = 2_000_000
EXTRA_FINGERPRINT_BITS = 10
_SENDER_CHUNK_BYTES = 64 << 20
_HEADER_FORMAT = "<IB"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")


def golomb_encode(values: np.ndarray) -> bytes:
    """Golomb-encode the deltas between ascending integers.

    The divisor is the mean delta rounded down to a power of two. The output is a header, then all
    remainders in binary, then all quotients in unary.
    """
    deltas = np.diff(values, prepend=0)
    width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
    remainders = (deltas[:, None] >> np.arange(width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def golomb_decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)


def _build_fingerprint_requests(
    span: int, chunk: pa.RecordBatch, owners: int
) -> tuple[ChunkState, Messages]:
    """Encode the chunk's distinct fingerprints by owner. Each owner covers ``span`` values."""
    digest_prefixes = unpack_records(chunk["digest"], np.uint64)[0][::4]
    fingerprints = (digest_prefixes % (owners * span)).astype(np.int64)
    distinct, inverse, counts = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    owner_ids, values = np.divmod(distinct, span)
    bounds = find_run_offsets(owner_ids)
    codes = pa.array(
        [golomb_encode(values[start:stop]) for start, stop in pairwise(bounds)]
    )
    state = {
        **build_key_state(chunk),
        "slots": inverse,
        "repeated": counts > 1,
        "sent": np.diff(bounds),
    }
    return state, (owner_ids[bounds[:-1]], codes)


def _build_duplicate_bitmaps(codes: pa.Array) -> pa.Array:
    decoded = [golomb_decode(code) for code in codes.to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1, np.cumsum([len(values) for values in decoded])[:-1]
    )
    return pa.array([np.packbits(mask).tobytes() for mask in masks])


def _select_candidate_keys(note: ChunkState, bitmaps: pa.Array) -> pa.Table:
    in_other_chunks = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=count)
        for bitmap, count in zip(bitmaps.to_pylist(), note["sent"], strict=True)
    ]
    is_candidate = (note["repeated"] | np.concatenate(in_other_chunks).astype(bool))[
        note["slots"]
    ]
    return pa.table({name: note[name][is_candidate] for name in KEY})


def _classify_duplicates(
    docs: DataFrame, spare_bits: int, docs_per_owner: int
) -> tuple[DataFrame, DataFrame]:
    """Return results for rows with a unique fingerprint, and keyed results for the candidates."""
    normalized = select_keyed_docs(docs).withColumn(
        "text", normalize_whitespace(F.col("text"))
    )
    digest = F.sha2("text", 256)
    digests = store(
        normalized.select(*KEY, "doc_id", F.unhex(digest).alias("digest")), "digests"
    )
    num_docs = digests.count()
    num_owners = compute_num_partitions(docs, num_docs, docs_per_owner)
    build_requests = partial(
        _build_fingerprint_requests, (num_docs // num_owners + 1) << spare_bits
    )
    key_schema = "place long, version long"
    candidate_keys = run_exchange(
        digests,
        num_owners,
        build_requests,
        _build_duplicate_bitmaps,
        _select_candidate_keys,
        key_schema,
        _SENDER_CHUNK_BYTES,
        "digest",
    )
    candidate_keys = broadcast_if_small(
        store(candidate_keys.distinct(), "suspect-keys")
    )

    unique = digests.join(candidate_keys, KEY, "anti").selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "true AS kept",
        "lower(hex(digest)) AS text_sha256",
    )
    candidates = normalized.join(candidate_keys, KEY, "semi").withColumn(
        "row", F.monotonically_increasing_id()
    )
    candidates = store(candidates, "suspects")
    groups = candidates.groupBy("text").agg(
        F.min("doc_id").alias("keep_id"),
        F.min_by("row", "place").alias("keep_row"),
        F.count("*").alias("group_size"),
    )
    # Materialize both sides so that AQE can split a partition skewed by a large duplicate group.
    verified = candidates.join(store(groups, "equal-texts"), "text").select(
        *KEY,
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        digest.alias("text_sha256"),
    )
    return unique, verified


def find_exact_duplicates(
    docs: DataFrame,
    *,
    spare_bits: int = EXTRA_FINGERPRINT_BITS,
    docs_per_owner: int = DOCS_PER_PARTITION,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are duplicates if they are identical after :func:`normalize_whitespace`, so null and
    empty texts form one group. The row with the smallest id is kept, with null ids sorted last.
    Exactly one row per group is kept, even if rows or ids are duplicated.

    About one in ``2 ** spare_bits`` unique documents is a false-positive candidate, which costs
    time but never changes the result.
    """
    unique, verified = _classify_duplicates(docs, spare_bits, docs_per_owner)
    return unique.unionByName(verified.drop(*KEY))


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    spare_bits: int = EXTRA_FINGERPRINT_BITS,
    docs_per_owner: int = DOCS_PER_PARTITION,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    _, verified = _classify_duplicates(docs, spare_bits, docs_per_owner)
    return apply_keep_flags(docs, verified.withColumnRenamed("kept", "stays"))
