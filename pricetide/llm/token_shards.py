"""Read and write token ids as shard files of range-coded blocks, with a Parquet block index.

A shard is a sequence of independently readable blocks, each containing whole documents::

    "PTK1" | body size (u64) | document count (u32) | CRC-32 of the body (u32) | body
    body:  each document's id (i64), null-id flag (u8) and token count (u32),
           followed by all token ids, encoded with :mod:`pricetide.llm.range_coder`

Numbers are little-endian. Each task attempt writes a uniquely named file, and only files listed in
the index, which Spark commits, are read. This makes failed and retried tasks safe.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import range_coder
from pricetide.llm.arrays import sizes_to_offsets, chunks, to_list_array, release_memory
from pricetide.llm.binary_files import read_range
from pricetide.llm.frames import (
    KEY,
    select_keyed_docs,
    store,
    total_text_bytes,
    with_prefix_sums,
)
from pricetide.llm.tokenizing import TextEncoder, Vocabulary
from pricetide.operators.frames import task_count
from pricetide.sources.files import resolve_filesystem
from pricetide.sources.storage import exists, qualify_path

SHARD_TEXT_BYTES = 256 << 20
BLOCK_TEXT_BYTES = 8 << 20
BLOCKS_PER_TASK = 6

_MAGIC = b"PTK1"
_HEADER_FORMAT = "<4sQII"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])
_BLOCK_INDEX_SCHEMA = (
    "shard long, file string, offset long, size long, n_docs long, n_tokens long"
)


def pack_block(doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray) -> bytes:
    doc_metadata = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    doc_metadata["doc_id"], doc_metadata["no_id"] = (
        doc_ids.fill_null(0),
        doc_ids.is_null(),
    )
    doc_metadata["n_tokens"] = np.diff(offsets)
    body = doc_metadata.tobytes() + range_coder.encode(token_ids)
    return (
        struct.pack(
            _HEADER_FORMAT, _MAGIC, len(body), len(doc_metadata), zlib.crc32(body)
        )
        + body
    )


def unpack_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block written by :func:`pack_block`. Raises ``ValueError`` if it is corrupt."""
    magic, body_size, n_docs, expected_crc = struct.unpack_from(_HEADER_FORMAT, block)
    body = block[struct.calcsize(_HEADER_FORMAT) :]
    if (magic, body_size, expected_crc) != (_MAGIC, len(body), zlib.crc32(body)):
        raise ValueError("a token block fails its checksum")
    doc_metadata = np.frombuffer(body, _DOCUMENT_DTYPE, n_docs)
    doc_ids = pa.array(doc_metadata["doc_id"].copy(), mask=doc_metadata["no_id"].copy())
    return (
        doc_ids,
        range_coder.decode(body[doc_metadata.nbytes :]),
        sizes_to_offsets(doc_metadata["n_tokens"]),
    )


def _write_shard(
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    if (first_batch := next(batches, None)) is None:
        return
    release_memory()
    shard_id = TaskContext.get().partitionId()
    encoder = TextEncoder(vocabulary)
    file_name = f"shard-{shard_id:06d}-{uuid4().hex[:12]}.ptk"
    index_entries = []
    file_system, dir_path = resolve_filesystem(folder)
    file_system.create_dir(dir_path)
    with file_system.open_output_stream(f"{dir_path}/{file_name}") as file:
        for chunk in chunks(chain([first_batch], batches), block_bytes):
            token_ids, offsets = encoder.encode(chunk["text"], end_id)
            block = pack_block(chunk["doc_id"], token_ids, offsets)
            location = {
                "shard": shard_id,
                "file": file_name,
                "offset": file.tell(),
                "size": len(block),
            }
            index_entries.append(
                {**location, "n_docs": len(chunk), "n_tokens": len(token_ids)}
            )
            file.write(block)
            del chunk, token_ids, block
            pa.default_memory_pool().release_unused()
    del encoder
    release_memory()
    yield pa.RecordBatch.from_pylist(index_entries)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    *,
    end_id: int = 0,
    shard_bytes: int = SHARD_TEXT_BYTES,
    block_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Tokenize every row, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``folder`` must not exist yet. A null or empty text produces only ``end_id``. Null ids sort
    last, different texts with the same id are ordered by hash, and duplicate rows are preserved.
    Empty input produces an empty index. ``shard_bytes`` and ``block_bytes`` measure input text.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    n_shards = task_count(spark, total_text_bytes(docs), shard_bytes)
    # Use the input partition id as a tiebreaker so that duplicate rows can spread across shards.
    sorted_docs = (
        select_keyed_docs(docs)
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(n_shards, *KEY, "origin")
        .sortWithinPartitions(*KEY)
    )
    write_partition = partial(_write_shard, folder, vocabulary, end_id, block_bytes)
    blocks = store(
        sorted_docs.select("doc_id", "text").mapInArrow(
            write_partition, _BLOCK_INDEX_SCHEMA
        ),
        "token-blocks",
    )
    blocks = blocks.withColumn("stretch", F.col("shard"))
    with_prefix_sums(blocks, ["offset"], start=F.col("n_tokens")).write.parquet(
        f"{folder}/index"
    )


def _read_blocks(
    folder: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{entry['file']}"
        doc_ids, token_ids, offsets = unpack_block(
            read_range(path, entry["offset"], entry["size"])
        )
        columns = {
            "doc_id": doc_ids,
            "start": entry["start"] + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                range_coder.checksum(token_ids[start:end])
                for start, end in pairwise(offsets)
            ],
        }
        yield pa.record_batch(
            columns | ({"ids": to_list_array(token_ids, offsets)} if with_ids else {})
        )
    release_memory()


def read_token_shards(
    spark: SparkSession, folder: str, *, with_ids: bool = True
) -> DataFrame:
    """Decode the shards, returning ``(doc_id, start, n_tokens, ids_crc32, ids)`` per document.

    ``start`` is the document's global token offset. A corrupt block fails the job. If ``with_ids``
    is false, all blocks are still decoded and validated, but the ``ids`` column is omitted.
    """
    folder = qualify_path(spark, folder)
    index = spark.read.parquet(f"{folder}/index")
    n_partitions = task_count(spark, index.count(), BLOCKS_PER_TASK)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    read_partition = partial(_read_blocks, folder, with_ids)
    return index.repartition(n_partitions).mapInArrow(
        read_partition, schema + ", ids array<int>" * with_ids
    )
