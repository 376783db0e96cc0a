"""Split batches of texts into words and shingles, represented as offsets and 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from pricetide.llm.arrays import (
    sizes_to_offsets,
    deduplicate_segments,
    mix64,
    concat_ranges,
    flatten_bytes,
)

WHITESPACE = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte class lookup tables. A word is a run of bytes of one class, and class 0 marks delimiters.
NON_SPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORD_PUNCTUATION_TABLE = bytes(
    a + b for a, b in zip(NON_SPACE_TABLE, ALPHANUMERIC_TABLE)
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def hash_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each ``data[start:end]`` range in full, eight bytes at a time."""
    sizes = ends - starts
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = (sizes.astype(np.uint64) + (seed << 32)) * _HASH_MULTIPLIER
    hashes = mix64(
        hashes + (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        blocks = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + blocks)
        pending = pending[remaining_bytes > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : ends[index]], seed
        )
    return hashes


class WordSpans:
    """Byte spans of the words in a batch of texts. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]``
    up to but excluding ``bounds[t + 1]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, *, lower: bool = False, classes: bytes = NON_SPACE_TABLE
    ):
        data, self.text_bounds = flatten_bytes(texts)
        self.data = data.tobytes().lower() if lower else data.tobytes()
        byte_classes = np.frombuffer(self.data.translate(classes), np.uint8)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.text_bounds] = True
        in_word = byte_classes != 0
        self.starts = np.flatnonzero(is_boundary[:-1] & in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_byte_ranges(self.data, self.starts, self.ends, seed)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and per-text counts of ``width``-word windows within texts."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive word hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= _HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's lowercased shingles in order, with per-text offsets.

    A text with fewer than ``width`` words produces a single shingle of all its words, and a text
    with no words produces none.
    """
    words = WordSpans(texts, lower=True)
    padded_counts = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    padded_offsets = sizes_to_offsets(padded_counts)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(padded_counts - width + 1, 0)
    return rolling_hashes(padded_hashes, width)[
        concat_ranges(padded_offsets[:-1], counts)
    ], sizes_to_offsets(counts)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`hash_shingles`, but deduplicated and sorted within each text."""
    return deduplicate_segments(*hash_shingles(texts, width))
