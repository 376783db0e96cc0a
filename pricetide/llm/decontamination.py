"""Detect benchmark contamination using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is low between a short item and a long document that
contains it. Items are therefore partitioned by size, in powers of two, and for each partition every
document is split into segments of that size. An item and a segment that share any MinHash value
form a candidate pair, which is verified by counting exact shingle matches in the whole document.

If a document contains a fraction ``t`` of an item, contiguous or not, each hash function detects it
with probability at least ``t / 3``. With the defaults, the false negative rate is about one in a
million, and lower for items that are copied in full.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil, log
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    sizes_to_offsets,
    chunks,
    mix64,
    concat_ranges,
    find_run_offsets,
)
from pricetide.llm.frames import KEY, join_keys, select_keyed_docs, store
from pricetide.llm.words import WHITESPACE, WordSpans, build_shingle_sets, hash_shingles
from pricetide.operators.frames import union_all

BLOCK_BYTES = 16 << 20
FALSE_NEGATIVE_RATE = 1e-6
# Per-item index overhead for the signature and filter bits, in addition to the text.
_ITEM_BYTES = 1024
_MATCH_SCHEMA = "place long, version long, item_id long, containment double"
_SPACE, _MARK, _LETTER = range(3)


def _casefold(texts: pa.Array) -> pa.Array:
    """Apply Unicode case folding. Unlike lower-casing, this also equates ß and SS."""
    return pa.array(
        [(text or "").casefold() for text in texts.to_pylist()], pa.large_string()
    )


def _strip_edge_punctuation(texts: pa.Array) -> pa.Array:
    """Replace punctuation with spaces unless it is inside a word. Texts must be non-null."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").copy()
    class_lookup = np.full(
        len(counts := np.bincount(code_points, minlength=128)), _LETTER, np.uint8
    )
    class_lookup[list(WHITESPACE)] = _SPACE
    for character in map(chr, np.flatnonzero(counts)):
        if character in string.punctuation or unicodedata.category(character)[0] == "P":
            class_lookup[ord(character)] = _MARK
    run_offsets = find_run_offsets(char_classes := class_lookup.take(code_points))
    punctuation_runs = np.flatnonzero(char_classes[run_offsets[:-1]] == _MARK)
    starts = run_offsets[punctuation_runs]
    ends = run_offsets[punctuation_runs + 1]
    at_edge = (char_classes[starts - 1] == _SPACE) | (char_classes[ends] == _SPACE)
    code_points[concat_ranges(starts[at_edge], (ends - starts)[at_edge])] = ord(" ")
    joined = code_points.tobytes().decode("utf-32-le")
    offsets = sizes_to_offsets(list(map(len, padded)))
    return pa.array(
        [joined[start:end] for start, end in pairwise(offsets)], pa.large_string()
    )


def _exact_shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = text.encode().split()
    return set(zip(*(words[offset:] for offset in range(width)))) or {tuple(words)}


def _signature_keys(minhashes: np.ndarray, hash_fn_indices: np.ndarray) -> np.ndarray:
    return hash_fn_indices.astype(np.int64) << 32 | minhashes


@dataclass(frozen=True)
class _SizePartition:
    """Items with ``smallest`` to ``segment`` shingles, indexed by sorted signature keys.

    ``seen`` is a prefilter on the low bits of the MinHash values that avoids most key lookups.
    """

    smallest: int
    segment: int
    keys: np.ndarray
    items: np.ndarray
    seen: np.ndarray


class _ShingleIndex:
    """MinHash index of normalised item texts, each with at least ``width`` words."""

    def __init__(self, texts: pa.Array, width: int, percent: int):
        self.texts = texts
        self.width = width
        self.percent = percent
        num_hashes = ceil(log(FALSE_NEGATIVE_RATE) / log(1 - percent / 300))
        self.multipliers = (
            mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

        hashes, offsets = build_shingle_sets(self.texts, width)
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        hashes32 = hashes.astype(np.uint32)
        minhashes = np.stack(
            [np.minimum.reduceat(hashes32 * a, starts) for a in self.multipliers]
        )
        segment_sizes = 1 << np.frexp(sizes - 1)[1].astype(np.int64)
        self.partitions = []
        for segment_size in np.unique(segment_sizes):
            mask = segment_sizes == segment_size
            keys = _signature_keys(
                minhashes[:, mask], np.arange(num_hashes)[:, None]
            ).ravel()
            seen = np.zeros(1 << max(20, len(keys).bit_length() + 2), bool)
            seen[keys & len(seen) - 1] = True
            order = np.argsort(keys)
            item_indices = np.tile(np.flatnonzero(mask), num_hashes).astype(np.int32)[
                order
            ]
            partition = _SizePartition(
                sizes[mask].min(), segment_size, keys[order], item_indices, seen
            )
            self.partitions.append(partition)

    def _candidates(
        self, partition: _SizePartition, hashes32: np.ndarray, offsets: np.ndarray
    ) -> set:
        """Return candidate ``(text_idx, item_idx)`` pairs.

        The last segment of each text is padded with its last shingle.
        """
        sizes = np.diff(offsets)
        segment_counts = -(-sizes // partition.segment) * (
            100 * sizes >= self.percent * partition.smallest
        )
        text_indices = np.repeat(np.arange(len(sizes)), segment_counts)
        starts = offsets[text_indices] + partition.segment * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        positions = starts + np.arange(partition.segment)[:, None]
        segments = hashes32[np.minimum(positions, offsets[text_indices + 1] - 1)]
        # One hash function is guaranteed to find a single-shingle item.
        multipliers = (
            self.multipliers[:1] if partition.segment == 1 else self.multipliers
        )
        minhashes = np.stack([(segments * a).min(axis=0) for a in multipliers])
        hash_fn_indices, segment_indices = np.nonzero(
            partition.seen.take(minhashes & len(partition.seen) - 1)
        )
        keys = _signature_keys(
            minhashes[hash_fn_indices, segment_indices], hash_fn_indices
        )
        text_indices, keys = np.unique([text_indices[segment_indices], keys], axis=1)
        hit_starts = np.searchsorted(partition.keys, keys)
        hit_counts = np.searchsorted(partition.keys, keys, "right") - hit_starts
        return set(
            zip(
                np.repeat(text_indices, hit_counts).tolist(),
                partition.items[concat_ranges(hit_starts, hit_counts)].tolist(),
            )
        )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield ``(text_idx, item_idx, containment)`` for every verified match."""
        hashes, offsets = hash_shingles(texts, self.width)
        hashes32 = hashes.astype(np.uint32)
        pairs = set().union(
            *(
                self._candidates(partition, hashes32, offsets)
                for partition in self.partitions
            )
        )
        for text_idx, candidates in groupby(sorted(pairs), itemgetter(0)):
            doc_shingles = _exact_shingles(texts[text_idx].as_py(), self.width)
            for _, item_idx in candidates:
                item_shingles = _exact_shingles(
                    self.texts[item_idx].as_py(), self.width
                )
                if 100 * (
                    overlap := len(item_shingles & doc_shingles)
                ) >= self.percent * len(item_shingles):
                    yield text_idx, item_idx, overlap / len(item_shingles)


class BenchmarkIndex:
    """A size-bounded block of ``(item_id, text)`` rows, with one index per shingle width used."""

    def __init__(self, items: pa.Table, width: int, percent: int):
        self.ids = items["item_id"].combine_chunks()
        self.indexes = []
        stripped = _strip_edge_punctuation(casefolded := _casefold(items["text"]))
        punctuation_only = WordSpans(stripped).counts == 0
        for keep_punctuation, texts in ((False, stripped), (True, casefolded)):
            widths = np.minimum(WordSpans(texts).counts, width) * (
                punctuation_only == keep_punctuation
            )
            for shingle_width in np.unique(widths[widths > 0]).tolist():
                item_indices = np.flatnonzero(widths == shingle_width)
                index = _ShingleIndex(texts.take(item_indices), shingle_width, percent)
                self.indexes.append((keep_punctuation, item_indices, index))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield ``(text_idx, item_idx, containment)`` for every verified match."""
        stripped = _strip_edge_punctuation(casefolded := _casefold(texts))
        for keep_punctuation, item_indices, index in self.indexes:
            for text_idx, item_idx, containment in index.search(
                casefolded if keep_punctuation else stripped
            ):
                yield text_idx, int(item_indices[item_idx]), containment

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            if hits := list(self.search(chunk["text"])):
                text_indices, item_indices, containment = map(list, zip(*hits))
                keys = {name: chunk[name].take(text_indices) for name in KEY}
                yield pa.record_batch(
                    {
                        **keys,
                        "item_id": self.ids.take(item_indices),
                        "containment": containment,
                    }
                )


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    *,
    width: int = 5,
    percent: int = 75,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the document key, ``item_id`` and ``containment`` of every benchmark match.

    ``items`` has the columns ``(item_id, text)``. A document matches if it contains at least
    ``percent`` percent of an item's distinct ``width``-word shingles, after Unicode case folding
    and stripping punctuation at word boundaries. A shorter item is a single shingle, and matches
    wherever its words appear consecutively. Punctuation-only items keep their punctuation. Null
    and blank texts never match. Items with a null id are still searched.

    The items are split by total size into blocks of about ``block_bytes``. Each block is indexed
    and sent to the tasks for one pass over the documents, which are never shuffled.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    items = (
        items.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    num_blocks = ceil(total_bytes / block_bytes)
    block_col = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))

    def search_block(block_id: int) -> DataFrame:
        index = BenchmarkIndex(
            items.filter(block_col == block_id).toArrow(), width, percent
        )
        return store(
            select_keyed_docs(docs).mapInArrow(index.matches, _MATCH_SCHEMA),
            "item-matches",
        )

    return union_all(search_block(block_id) for block_id in range(num_blocks))


def build_contamination_report(
    docs: DataFrame, items: DataFrame, **options: int
) -> DataFrame:
    """Return ``(doc_id, contaminated, containment, item_ids)`` for every row of ``docs``.

    ``containment`` is the best match's score, or 0, and ``item_ids`` lists the distinct matching
    ids in ascending order. Rows are evaluated independently, even with null or duplicate ids.
    ``options`` are passed to :func:`find_benchmark_matches`.
    """
    matches = find_benchmark_matches(docs, items, **options)
    matches_by_doc = matches.groupBy(*KEY).agg(
        F.max("containment").alias("best"),
        F.sort_array(F.collect_set("item_id")).alias("ids"),
    )
    return (
        select_keyed_docs(docs)
        .join(matches_by_doc, KEY, "left")
        .selectExpr(
            "doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(best, 0) AS containment",
            "coalesce(ids, array()) AS item_ids",
        )
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """Drop the rows matched by :func:`find_benchmark_matches`, preserving all columns."""
    return join_keys(docs, find_benchmark_matches(docs, items, **options), "anti")
