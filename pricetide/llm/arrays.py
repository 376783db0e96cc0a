"""Vectorised NumPy and Arrow helpers for processing many short sequences within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
ROW_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_partitions`` equal ranges by its upper 32 bits only."""
    return ((hashes >> 32) * num_partitions >> 32).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment in a flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort 32-bit keys, and the offsets of equal-key groups in that order.

    Sorting each key packed with its index is several times faster than an argsort.
    """
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    return packed.astype(np.uint32), find_run_offsets(packed >> 32)


def deduplicate_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sorted distinct values and their offsets. Sorts ``values`` in place."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values.take(unique_indices), np.searchsorted(unique_indices, offsets)


def merge_counts(
    values: np.ndarray, counts: np.ndarray, new_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and their counts after merging in the sorted ``new_values``."""
    offsets = find_run_offsets(new_values)
    values = np.append(values, new_values[offsets[:-1]])
    counts = np.append(counts, np.diff(offsets))
    order = np.argsort(values, kind="stable")
    offsets = find_run_offsets(values := values[order])
    return values[offsets[:-1]], segment_sums(counts[order], offsets)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string or binary array into bytes and offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary())
    values = values.fill_null(b"") if values.null_count else values
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of fixed-width records into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_records(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`pack_records` into records and offsets."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into elements and offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(values).fill_null(0).to_numpy()
    return values.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain it.

    Arrow's default allocator never releases all of it, so switch the worker to the system pool.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    for backend in pa.supported_memory_backends():
        getattr(pa, f"{backend}_memory_pool")().release_unused()


def chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
    row_bytes: int = ROW_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks with ``chunk_bytes`` of ``column`` data, plus at most one row.

    This bounds a task's memory by its longest text, regardless of Spark's input batch size.
    """
    pending, remaining_bytes = [], chunk_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_bytes
        )
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], chunk_bytes
    if pending:
        yield pa.concat_batches(pending)


def over_texts(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    row_bytes: int = ROW_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF over size-bounded chunks, without splitting any text."""

    def apply(texts: pa.Array) -> pa.Array:
        batches = chunks(
            [pa.record_batch({"text": texts})], chunk_bytes, row_bytes=row_bytes
        )
        return pa.concat_arrays([function(batch["text"]) for batch in batches])

    return F.arrow_udf(apply, return_type)(text)
