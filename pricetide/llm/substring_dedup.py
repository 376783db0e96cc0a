"""Substring deduplication using fixed-size blocks as anchors.

Each document is split into blocks of half a window, so every window contains a complete block.
The blocks are indexed as anchors and probed with the block-sized word n-gram at every position.
Any duplicate of a window therefore hits an anchor in its first occurrence.

Hits are then extended. A passage may have millions of occurrences, which rules out pairwise
extension. Instead, both sides of every hit are expanded to the full windows around them, identical
windows are shuffled to the same partition, and all but the earliest are marked as duplicates.
Overlapping duplicates are merged into maximal spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    sizes_to_offsets,
    chunks,
    sort_and_group_keys,
    to_list_array,
    pack_records,
    hash_to_partition,
    concat_ranges,
    find_run_offsets,
    offsets_to_segment_ids,
    segment_sums,
    flatten_list_array,
    unpack_records,
)
from pricetide.llm.exchange import (
    TASK_BYTES,
    Messages,
    ChunkState,
    pack_messages,
    run_exchange,
    build_key_state,
)
from pricetide.llm.frames import (
    KEY,
    broadcast_if_small,
    select_keyed_docs,
    compute_num_partitions,
    store,
    total_text_bytes,
)
from pricetide.llm.words import WordSpans, rolling_hashes

SPANS_SCHEMA = "place long, version long, starts array<long>, ends array<long>"
# The lowest bit of ``at`` flags whether the n-gram is also an anchor.
_PROBE_DTYPE = np.dtype([("key", "<u4"), ("at", "<u4")])
_WINDOW_DTYPE = np.dtype(
    [("key", "<u8"), ("place", "<i8"), ("version", "<i8"), ("at", "<u4")]
)


def _merge_spans(
    note: ChunkState, positions: np.ndarray, before: int, after: int, margin: int
) -> pa.Table:
    """Merge the intervals ``[position - before, position + after)`` within each document.

    ``positions`` are word offsets within the chunk. The returned spans are relative to their
    document, and exclude its last ``margin`` words.
    """
    positions = np.sort(positions.astype(np.int64))
    offsets = note["bounds"]
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    starts = np.maximum(positions - before, offsets[doc_indices]) - offsets[doc_indices]
    ends = (
        np.minimum(positions + after, offsets[doc_indices + 1] - margin)
        - offsets[doc_indices]
    )
    doc_indices, starts, ends = (
        values[starts < ends] for values in (doc_indices, starts, ends)
    )
    is_boundary = np.ones(len(doc_indices) + 1, bool)
    is_boundary[1:-1] = (doc_indices[1:] != doc_indices[:-1]) | (starts[1:] > ends[:-1])
    doc_indices, starts, ends = (
        doc_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )
    run_offsets = find_run_offsets(doc_indices)
    keys = {name: note[name][doc_indices[run_offsets[:-1]]] for name in KEY}
    return pa.table(
        {
            **keys,
            "starts": to_list_array(starts, run_offsets),
            "ends": to_list_array(ends, run_offsets),
        }
    )


def _pack_selected_positions(
    positions: np.ndarray, mask: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pack_records(positions[mask], sizes_to_offsets(segment_sums(mask, offsets)))


def _build_probe_requests(
    block: int, chunk: pa.RecordBatch, owners: int
) -> tuple[ChunkState, Messages]:
    """Build one probe per distinct n-gram, recording duplicates within the chunk as local hits."""
    words = WordSpans(chunk["text"])
    positions, counts = words.windows(block)
    is_anchor = (positions - np.repeat(words.bounds[:-1], counts)) % block == 0
    hashes = rolling_hashes(words.hashes(), block)[positions]
    order = np.argsort(hashes)
    hashes = hashes[order]
    positions = positions[order].astype(np.uint32)
    run_offsets = find_run_offsets(hashes)
    run_starts = run_offsets[:-1]
    run_lengths = np.diff(run_offsets)
    probes = np.empty(len(run_starts), _PROBE_DTYPE)
    probes["key"] = hashes[run_starts]
    probes["at"] = positions[run_starts] << 1 | (
        segment_sums(is_anchor[order], run_offsets) > 0
    )
    state = {
        **build_key_state(chunk),
        "bounds": words.bounds,
        "found": positions[np.repeat(run_lengths > 1, run_lengths)],
    }
    return state, pack_messages(probes, hash_to_partition(hashes[run_starts], owners))


def _match_probes_to_anchors(messages: pa.Array) -> pa.Array:
    """Return the positions of probes that match an anchor, and of the matched anchors."""
    probes, offsets = unpack_records(messages, _PROBE_DTYPE)
    order, run_offsets = sort_and_group_keys(probes["key"])
    run_lengths = np.diff(run_offsets)
    anchor_counts = segment_sums((probes["at"] & 1).astype(bool)[order], run_offsets)
    is_hit = np.zeros(len(probes), bool)
    is_hit[order[np.repeat((run_lengths > 1) & (anchor_counts > 0), run_lengths)]] = (
        True
    )
    return _pack_selected_positions(probes["at"] >> 1, is_hit, offsets)


def _build_extension_requests(
    window: int, chunk: pa.RecordBatch, owners: int
) -> tuple[ChunkState, Messages]:
    """Build one request per distinct candidate window in the chunk.

    Rows arrive in document order, so later occurrences in the chunk are known to be duplicates.
    One hash selects the partition and a second is compared within it, which keeps the collision
    probability near 1e-13 regardless of corpus size.
    """
    words = WordSpans(chunk["text"])
    (starts, offsets), (ends, _) = flatten_list_array(
        chunk["starts"]
    ), flatten_list_array(chunk["ends"])
    positions = concat_ranges(
        starts + words.bounds[offsets_to_segment_ids(offsets)], ends - starts
    )
    hashes, first_indices = np.unique(
        rolling_hashes(words.hashes(), window)[positions], return_index=True
    )
    partition_ids = hash_to_partition(
        rolling_hashes(words.hashes(seed=1), window)[positions[first_indices]], owners
    )
    state = {**build_key_state(chunk), "bounds": words.bounds}
    doc_indices = np.searchsorted(words.bounds, positions[first_indices], "right") - 1
    windows = np.empty(len(first_indices), _WINDOW_DTYPE)
    windows["key"], windows["at"] = hashes, positions[first_indices]
    windows["place"], windows["version"] = (
        state["place"][doc_indices],
        state["version"][doc_indices],
    )
    order = np.argsort(partition_ids, kind="stable")
    local_duplicates = np.delete(positions, first_indices).astype(np.uint32)
    return {**state, "found": local_duplicates}, pack_messages(
        windows[order], partition_ids[order]
    )


def _find_repeat_occurrences(messages: pa.Array) -> pa.Array:
    windows, offsets = unpack_records(messages, _WINDOW_DTYPE)
    order = np.lexsort((windows["version"], windows["place"], windows["key"]))
    is_duplicate = np.ones(len(windows), bool)
    is_duplicate[order[find_run_offsets(windows["key"][order])[:-1]]] = False
    return _pack_selected_positions(windows["at"], is_duplicate, offsets)


def _replies_to_spans(note: ChunkState, replies: pa.Array, **reach: int) -> pa.Table:
    positions = np.concatenate([note["found"], unpack_records(replies, np.uint32)[0]])
    return _merge_spans(note, positions, **reach)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = WordSpans(chunk["text"])
        (starts, offsets), (ends, _) = flatten_list_array(
            chunk["starts"]
        ), flatten_list_array(chunk["ends"])
        removed_positions = concat_ranges(
            starts + words.bounds[offsets_to_segment_ids(offsets)], ends - starts
        )
        n_removed = segment_sums(ends - starts, offsets)
        byte_offsets = np.concatenate(
            [[0], np.column_stack([words.starts, words.ends]).ravel()]
        )
        gaps_and_words = pack_records(
            np.frombuffer(words.data, np.uint8), byte_offsets
        ).view(pa.string())
        retained_words = gaps_and_words.take(
            np.delete(np.arange(len(words.starts)), removed_positions) * 2 + 1
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "starts": to_list_array(starts, offsets),
                "ends": to_list_array(ends, offsets),
                "text": pc.binary_join(
                    to_list_array(
                        retained_words, sizes_to_offsets(words.counts - n_removed)
                    ),
                    " ",
                ),
            }
        )


def find_repeated_spans(
    docs: DataFrame, window: int = 20, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return the key and span ``starts`` and ``ends`` (in words) per document with duplicates."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = select_keyed_docs(docs).drop("doc_id")
    block_size = (window + 1) // 2

    n_partitions = compute_num_partitions(docs, total_text_bytes(docs), task_bytes)
    build_probes = partial(_build_probe_requests, block_size)
    expand_hits = partial(
        _replies_to_spans, before=block_size - 1, after=1, margin=window - 1
    )
    hits = run_exchange(
        keyed_docs,
        n_partitions,
        build_probes,
        _match_probes_to_anchors,
        expand_hits,
        SPANS_SCHEMA,
        task_bytes,
    )
    # Duplicate rows may have different false positives, but each has all the true hits.
    hits = store(hits.dropDuplicates(KEY), "anchor-hits")

    window_count_expr = (
        "aggregate(zip_with(ends, starts, (a, b) -> a - b), 0L, (a, b) -> a + b)"
    )
    n_windows = hits.agg(F.sum(F.expr(window_count_expr))).first()[0] or 0
    candidate_docs = keyed_docs.join(
        broadcast_if_small(hits.select(*KEY)), KEY, "semi"
    ).dropDuplicates(KEY)
    repeated_spans = run_exchange(
        candidate_docs.join(hits, KEY),
        compute_num_partitions(
            docs, n_windows * _WINDOW_DTYPE.itemsize, 2 * task_bytes
        ),
        partial(_build_extension_requests, window),
        _find_repeat_occurrences,
        partial(_replies_to_spans, before=0, after=window, margin=0),
        SPANS_SCHEMA,
        task_bytes,
    )
    return store(repeated_spans, "repeats")


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Remove duplicate passages, returning ``(doc_id, n_words, n_removed, spans, text)`` per row.

    A word is removed if it is part of a sequence of ``window`` words that also starts earlier,
    either in a document with a smaller id or in the same document. Duplicates are detected on the
    original input. ``spans`` lists the removed words as zero-based, half-open ``(start, end)``
    ranges, and ``text`` contains the remaining words joined by single spaces.

    Null and empty texts have no words. Null ids sort last, and different texts with the same id
    are ordered by hash. Duplicate rows count as one document, and each gets the same result.
    ``task_bytes`` controls task size and does not affect the result.
    """
    repeated_spans = find_repeated_spans(docs, window, task_bytes)
    repeated_spans = broadcast_if_small(repeated_spans, F.size("starts") * 16 + 32)
    schema = (
        "doc_id long, n_words long, n_removed long, starts array<long>, ends array<long>,"
        " text string"
    )
    spans_expr = (
        "zip_with(starts, ends, (a, b) -> named_struct('start', a, 'end', b)) AS spans"
    )
    deduplicated = (
        select_keyed_docs(docs)
        .join(repeated_spans, KEY, "left")
        .mapInArrow(_remove_spans, schema)
    )
    return deduplicated.selectExpr("doc_id", "n_words", "n_removed", spans_expr, "text")
