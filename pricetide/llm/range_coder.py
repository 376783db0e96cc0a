"""An adaptive, context-mixing range coder for one block of token ids.

Order-0, order-1 and order-2 models predict each id from the successor counts of its context. Each
order is mixed with the next lower one by Witten-Bell interpolation,

    P(x | context) = (count(context, x) + T * P(x | shorter context)) / (count(context) + T)

where ``T`` is the number of distinct successors. A context therefore has more weight when it is
frequent and has few distinct successors. An id unseen in its context is encoded as an escape, which
takes the remaining probability mass, and then backs off to the shorter context. Each block starts
with empty models, which are rebuilt whenever the number of encoded ids grows fourfold. The decoder
repeats these updates, so no model is stored.

A block is split into lanes that each have their own range coder and share the models. All lanes
advance one id per step, which allows vectorization with NumPy. No result depends on floating-point
summation order, so decoding is deterministic across machines.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

from pricetide.llm.arrays import (
    merge_counts,
    sizes_to_offsets,
    find_run_offsets,
    segment_sums,
)

MAX_TOKEN_ID = (1 << 20) - 1
IDS_PER_LANE = 512
MAX_LANES = 8192

# Id count, lane count, CRC-32 of the ids, and the byte size of the tables that follow.
_HEADER_FORMAT = "<QIII"
_STAGE_GROWTH_FACTOR = 4
# Minimum occurrences per distinct successor for a bigram to become an order-2 context.
_CONTEXT_COUNT_THRESHOLD = 4
_SPARE_BITS = 4
_COUNT_BITS = 23
_WORD_RADIX = 1 << 32
# Fields that are read together are packed into one word, since each lookup is likely a cache miss.
_POINT_BITS, _SHIFT_BITS, _SYMBOL_BITS = 26, 6, 21
_POINT, _SHIFT, _SYMBOL = (
    (1 << bits) - 1 for bits in (_POINT_BITS, _SHIFT_BITS, _SYMBOL_BITS)
)


def _interpolate_probabilities(
    contexts: np.ndarray, counts: np.ndarray, backoff: np.ndarray | float
) -> np.ndarray:
    offsets = find_run_offsets(contexts)
    fanout = np.diff(offsets)
    return (counts + np.repeat(fanout, fanout) * backoff) / np.repeat(
        segment_sums(counts, offsets) + fanout, fanout
    )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 40-bit keys and their summed counts, using one packed sort."""
    packed = np.sort(keys << _COUNT_BITS | np.minimum(counts, (1 << _COUNT_BITS) - 1))
    run_starts = find_run_offsets(keys := packed >> _COUNT_BITS)[:-1]
    return keys[run_starts], np.add.reduceat(
        packed & (1 << _COUNT_BITS) - 1, run_starts
    )


def _find_key_indices(keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in the sorted ``keys``, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(lookup_keys), -1)
    indices = np.searchsorted(keys, lookup_keys)
    return np.where(keys.take(indices, mode="clip") == lookup_keys, indices, -1)


class _ContextModel:
    """Interpolated probabilities, stored as a table with one row of intervals per context.

    Row 0 is the empty context, followed by one row per symbol and one per order-2 context. Each row
    divides a total frequency of ``2 ** bits`` among its entries: one per known successor, then the
    escape, whose symbol is one past the end of the alphabet. Each entry points to the next row.
    """

    def __init__(self, num_symbols: int, trigrams: np.ndarray, counts: np.ndarray):
        self.symbols = num_symbols
        run_offsets = find_run_offsets(trigrams // num_symbols)
        fanout = np.diff(run_offsets)
        is_order2 = np.repeat(
            np.add.reduceat(counts, run_offsets[:-1])
            >= _CONTEXT_COUNT_THRESHOLD * fanout,
            fanout,
        )
        # An order-2 context backs off to order 1 only on a successor's first use, so count it once.
        bigrams, bigram_counts = _sum_counts_by_key(
            trigrams % num_symbols**2, np.where(is_order2, 1, counts)
        )
        first, second = np.divmod(bigrams, num_symbols)
        order0 = (np.bincount(second, minlength=num_symbols) + 1) / (
            len(bigrams) + num_symbols
        )
        order1 = _interpolate_probabilities(first, bigram_counts, order0[second])
        order2_keys = trigrams[is_order2]
        contexts = order2_keys // num_symbols
        bigram_idx = np.searchsorted(bigrams, order2_keys % num_symbols**2)
        order2 = _interpolate_probabilities(
            contexts, counts[is_order2], order1[bigram_idx]
        )
        last = second[bigram_idx]

        run_offsets = find_run_offsets(contexts)
        alphabet = np.arange(num_symbols)
        self.contexts = contexts[run_offsets[:-1]]
        fanout = np.concatenate(
            [
                [num_symbols],
                np.bincount(first, minlength=num_symbols),
                np.diff(run_offsets),
            ]
        )
        bits = np.frexp(fanout)[1].astype(np.int64) + _SPARE_BITS
        row_offsets = sizes_to_offsets(fanout)
        scale = np.repeat((1 << bits) - fanout - 1, fanout)
        frequencies = 1 + (np.concatenate([order0, order1, order2]) * scale).astype(
            np.int64
        )
        bigram_rows = self.rows_after(first, second)
        backoff_rows = np.concatenate(
            [np.zeros(num_symbols + 1, np.int64), 1 + self.contexts % num_symbols]
        )

        self.escapes = row_offsets[1:] + np.arange(len(fanout))
        self.row = np.repeat(np.arange(len(fanout)), fanout + 1)
        is_successor = np.ones(len(self.row), bool)
        is_successor[self.escapes] = False

        def build_entries(
            successors: list[np.ndarray], escapes: np.ndarray | int
        ) -> np.ndarray:
            values = np.empty(len(self.row), np.int64)
            values[is_successor], values[self.escapes] = (
                np.concatenate(successors),
                escapes,
            )
            return values

        self.bits = bits
        self.first_point = sizes_to_offsets(1 << bits)
        self.symbol = build_entries([alphabet, second, last], num_symbols)
        self.next_row = build_entries(
            [1 + alphabet, bigram_rows, bigram_rows[bigram_idx]], backoff_rows
        )
        self.size = build_entries(
            [frequencies], (1 << bits) - segment_sums(frequencies, row_offsets)
        )
        start = sizes_to_offsets(self.size)[:-1] - self.first_point[self.row]
        self.interval = (start << _POINT_BITS | self.size) << _SHIFT_BITS | bits[
            self.row
        ]

    def rows_after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the row of the longest known context for each pair of symbols."""
        indices = _find_key_indices(self.contexts, first * self.symbols + second)
        return np.where(indices < 0, 1 + second, 1 + self.symbols + indices)


def _allocate_symbol_buffer(
    num_ids: int, num_lanes: int, num_symbols: int
) -> np.ndarray:
    """Allocate one column per lane, with two leading rows of zeros as the initial context."""
    return np.zeros(
        (2 + (num_ids + num_lanes - 1) // num_lanes, num_lanes),
        np.min_scalar_type(num_symbols),
    )


def _iter_stages(
    steps: np.ndarray, num_symbols: int
) -> Iterator[tuple[_ContextModel, np.ndarray, np.ndarray]]:
    """Yield each stage's model, the initial row of each lane, and the steps to encode or decode.

    A decoder must fill in each stage before advancing the iterator.
    """
    trigrams = np.zeros(1, np.int64)
    counts = np.zeros(1, np.int64)
    start, stop = 2, 4
    while True:
        model = _ContextModel(num_symbols, trigrams, counts)
        yield model, model.rows_after(
            *steps[start - 2 : start].astype(np.int64)
        ), steps[start:stop]
        if stop >= len(steps):
            return
        stage_trigrams = steps[start - 2 : stop - 2].astype(np.int64)
        for next_symbols in (steps[start - 1 : stop - 1], steps[start:stop]):
            stage_trigrams *= num_symbols
            stage_trigrams += next_symbols
        stage_trigrams = stage_trigrams.ravel()
        stage_trigrams.sort()
        trigrams, counts = merge_counts(trigrams, counts, stage_trigrams)
        del stage_trigrams
        start = stop
        stop = 2 + (stop - 2) * _STAGE_GROWTH_FACTOR


class _RangeEncoder:
    """An encoder with a 64-bit range per lane, renormalized by one word when it fits in 32 bits.

    Additions to the lower bound are buffered per position, and carries are propagated at the end.
    """

    def __init__(self, num_lanes: int):
        self.low = np.zeros(num_lanes, np.uint64)
        self.width = np.full(num_lanes, 2**64 - 1, np.uint64)
        self.lanes = np.arange(num_lanes)
        self.slot = np.arange(num_lanes)
        self.added = []

    def use(self, model: _ContextModel) -> None:
        """Index the model's entries in a hash table, with binary search as the collision fallback.

        A slot with collisions stores its most probable entry as a negative index.
        """
        # A key's low bits select its slot, so a large odd stride spreads rows across the table.
        self.model, self.stride = model, (model.symbols + 162_012) | 1
        self.keys = model.row * self.stride + model.symbol
        self.entries = np.column_stack([self.keys, model.interval, model.next_row])
        self.shortcuts = np.zeros(4 << len(self.keys).bit_length(), np.int32)
        slots = self.keys & len(self.shortcuts) - 1
        entry_indices = np.arange(len(self.keys))
        self.shortcuts[slots] = entry_indices
        frequent_indices = np.flatnonzero(model.size >> _SPARE_BITS)
        self.shortcuts[slots[frequent_indices]] = frequent_indices
        self.shortcuts[slots[self.shortcuts[slots] != entry_indices]] -= len(
            entry_indices
        )

    def code(
        self, lanes: np.ndarray | slice, rows: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Encode one symbol per selected lane and return the next context rows."""
        lookup_keys = rows * self.stride + symbols
        candidates = self.shortcuts.take(lookup_keys & len(self.shortcuts) - 1)
        entries = self.entries.take(candidates, axis=0)
        misses = (entries[:, 0] != lookup_keys).nonzero()[0]
        fallback_indices = np.full(len(misses), -1)
        collisions = (candidates[misses] < 0).nonzero()[0]
        fallback_indices[collisions] = _find_key_indices(
            self.keys, lookup_keys[misses[collisions]]
        )
        escaped = misses[is_unseen := fallback_indices < 0]
        fallback_indices[is_unseen] = self.model.escapes[rows[escaped]]
        entries[misses] = self.entries.take(fallback_indices, axis=0)

        interval = entries[:, 1].astype(np.uint64)
        rows = entries[:, 2].copy()
        scale = self.width[lanes] >> (interval & _SHIFT)
        interval >>= _SHIFT_BITS
        self.low[lanes] += scale * (interval >> _POINT_BITS)
        self.width[lanes] = width = scale * (interval & _POINT)
        renorm_lanes = self.lanes[lanes][(width < _WORD_RADIX).nonzero()[0]]
        self.added.append((slot := self.slot[renorm_lanes], self.low[renorm_lanes]))
        self.slot[renorm_lanes], self.low[renorm_lanes] = slot + len(self.lanes), 0
        self.width[renorm_lanes] <<= 32
        if len(escaped):
            rows[escaped] = self.code(
                self.lanes[lanes][escaped], rows[escaped], symbols[escaped]
            )
        return rows

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the word count per lane and the concatenated words."""
        del self.model, self.keys, self.entries, self.shortcuts
        word_counts = self.slot // len(self.lanes) + 1
        increments = np.zeros((word_counts.max(), len(self.lanes)), np.uint64)
        # Each range spans at least one word, so round up to a value ending in a zero word and omit it.
        for slot, low in [
            *self.added,
            (self.slot, (self.low + (_WORD_RADIX - 1)) >> 32 << 32),
        ]:
            increments.ravel()[slot] = low
        words = increments >> 32
        words[1:] += increments[:-1] & (_WORD_RADIX - 1)
        for position in range(len(words) - 1, 0, -1):
            words[position - 1] += words[position] >> 32
        return (
            word_counts,
            words.astype("<u4").T[np.arange(len(words)) < word_counts[:, None]],
        )


class _RangeDecoder:
    def __init__(self, word_counts: np.ndarray, words: np.ndarray):
        self.words = np.insert(words, np.cumsum(word_counts), 0).astype(np.uint64)
        self.lanes = np.arange(len(word_counts))
        self.position = np.cumsum(word_counts + 1) - word_counts
        self.value = self.words[self.position - 1] << 32 | self.words[self.position]
        self.width = np.full(len(word_counts), 2**64 - 1, np.uint64)

    def use(self, model: _ContextModel) -> None:
        """Build the decoding tables. ``name`` packs each row's offset and bit width into an id."""
        self.name = model.first_point[:-1] << _SHIFT_BITS | model.bits
        transitions = self.name[model.next_row] << _SYMBOL_BITS | model.symbol
        self.entries = np.column_stack([model.interval, transitions])
        self.entry_at = np.repeat(
            np.arange(len(model.size), dtype=np.int32), model.size
        )
        self.escape = model.symbols

    def code(
        self, lanes: np.ndarray | slice, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode one symbol per selected lane and return the symbols and next packed row ids."""
        scale = self.width[lanes] >> (rows & _SHIFT).view(np.uint64)
        lookup_indices = (self.value[lanes] // scale).view(np.int64) + (
            rows >> _SHIFT_BITS
        )
        entries = self.entries.take(self.entry_at.take(lookup_indices), axis=0)
        interval = (entries[:, 0] >> _SHIFT_BITS).view(np.uint64)
        self.value[lanes] -= scale * (interval >> _POINT_BITS)
        self.width[lanes] = width = scale * (interval & _POINT)
        renorm_lanes = self.lanes[lanes][(width < _WORD_RADIX).nonzero()[0]]
        self.position[renorm_lanes] = position = self.position[renorm_lanes] + 1
        self.value[renorm_lanes] = self.value[renorm_lanes] << 32 | self.words[position]
        self.width[renorm_lanes] <<= 32

        symbols = entries[:, 1] & _SYMBOL
        rows = entries[:, 1] >> _SYMBOL_BITS
        if len(escaped := (symbols == self.escape).nonzero()[0]):
            symbols[escaped], rows[escaped] = self.code(
                self.lanes[lanes][escaped], rows[escaped]
            )
        return symbols, rows


def checksum(ids: np.ndarray) -> int:
    """Compute the CRC-32 of ``ids`` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of token ids from 0 to ``MAX_TOKEN_ID``.

    The output is a header, two zlib-compressed tables (the lane sizes and the delta-encoded
    distinct ids), and then the encoded lanes.
    """
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_TOKEN_ID:
        raise ValueError(
            f"a block holds at least one id, and only ids from 0 to {MAX_TOKEN_ID}"
        )
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    num_lanes = min((len(ids) + IDS_PER_LANE - 1) // IDS_PER_LANE, MAX_LANES)
    steps = _allocate_symbol_buffer(len(ids), num_lanes, is_present.sum())
    symbols = (np.cumsum(is_present) - is_present).astype(steps.dtype)[ids]
    steps[2:] = np.pad(symbols, (0, -len(ids) % num_lanes)).reshape(num_lanes, -1).T
    encoder = _RangeEncoder(num_lanes)
    for model, rows, stage in _iter_stages(steps, int(is_present.sum())):
        encoder.use(model)
        for step in stage:
            rows = encoder.code(slice(None), rows, step)
    word_counts, words = encoder.finish()
    id_deltas = np.diff(np.flatnonzero(is_present), prepend=0)
    tables = zlib.compress(np.concatenate([word_counts, id_deltas]).astype("<u4"))
    header = struct.pack(
        _HEADER_FORMAT, len(ids), num_lanes, checksum(ids), len(tables)
    )
    return header + tables + words.tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`encode`. Raises ``ValueError`` on a checksum mismatch."""
    num_ids, num_lanes, expected_checksum, table_bytes = struct.unpack_from(
        _HEADER_FORMAT, encoded
    )
    body = encoded[struct.calcsize(_HEADER_FORMAT) :]
    tables = np.frombuffer(zlib.decompress(body[:table_bytes]), "<u4").astype(np.int64)
    alphabet = np.cumsum(tables[num_lanes:]).astype(np.int32)
    decoder = _RangeDecoder(
        tables[:num_lanes], np.frombuffer(body[table_bytes:], "<u4")
    )
    steps = _allocate_symbol_buffer(num_ids, num_lanes, len(alphabet))
    for model, rows, stage in _iter_stages(steps, len(alphabet)):
        decoder.use(model)
        rows = decoder.name[rows]
        for step in stage:
            step[:], rows = decoder.code(slice(None), rows)
    ids = alphabet[steps[2:].T.ravel()[:num_ids]]
    if checksum(ids) != expected_checksum:
        raise ValueError("the decoded ids fail their checksum")
    return ids
