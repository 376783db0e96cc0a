"""Compute document lengths in flat token files by scanning for the end-of-document id.

The files are raw arrays of token ids with no index. They are split into fixed-size blocks that are
scanned in parallel. Prefix sums over the per-block counts then give the number of tokens and
documents before each block, and the start of any document that continues into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.arrays import to_list_array
from pricetide.llm.binary_files import read_range
from pricetide.llm.frames import compute_num_partitions, store, with_prefix_sums

BLOCK_TOKENS = 1 << 21
BLOCKS_PER_TASK = 64
_BLOCK_KEY_COLUMNS = ["path", "offset"]


def _plan_blocks(
    spark: SparkSession, folder: str, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    """Return ``(path, offset, size)`` per block, in tokens. Reads only file names and lengths."""
    length_error = F.raise_error(
        F.concat("path", F.lit(" does not hold a whole number of ids"))
    )
    n_tokens = F.when(
        F.col("length") % bytes_per_token == 0, F.expr(f"length div {bytes_per_token}")
    ).otherwise(length_error)
    files = spark.read.format("binaryFile").load(folder).filter("length > 0")
    return (
        files.select("path", n_tokens.alias("tokens"))
        .withColumn(
            "offset", F.expr(f"explode(sequence(0L, tokens - 1, {block_tokens}))")
        )
        .selectExpr(
            *_BLOCK_KEY_COLUMNS, f"least({block_tokens}, tokens - offset) AS size"
        )
    )


def _find_separators(
    dtype: np.dtype, separator: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        offset, size = (block[name] * dtype.itemsize for name in ("offset", "size"))
        ids = np.frombuffer(read_range(block["path"], offset, size), dtype)
        ends = np.flatnonzero(ids == separator)
        yield pa.RecordBatch.from_pylist([block]).append_column(
            "ends", to_list_array(ends, [0, len(ends)])
        )


def count_tokens(
    spark: SparkSession,
    folder: str,
    separator: int,
    *,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(doc_no, start, n_tokens, terminated)`` per document in a folder of token files.

    Files are read as one stream in path order, so a document may span blocks and files. As usual
    in Spark, files whose names start with ``_`` or ``.`` are ignored. ``doc_no`` and ``start`` are
    the zero-based document index and token offset. ``n_tokens`` excludes the separator.

    Two consecutive separators produce an empty document. Tokens after the last separator form a
    document with ``terminated`` set to false. Empty files and folders produce no rows, and a file
    that ends partway through a token id raises an error.
    """
    dtype = np.dtype(dtype)
    blocks = store(
        _plan_blocks(spark, folder, dtype.itemsize, block_tokens), "token-file-blocks"
    )
    scanned_blocks = (
        blocks.repartitionByRange(
            compute_num_partitions(blocks, blocks.count(), BLOCKS_PER_TASK),
            *_BLOCK_KEY_COLUMNS,
        )
        .mapInArrow(
            partial(_find_separators, dtype, separator),
            "path string, offset long, size long, ends array<long>",
        )
        .withColumn("stretch", F.spark_partition_id())
    )
    scanned_blocks = store(scanned_blocks, "separators")

    block_stats = scanned_blocks.selectExpr(
        "stretch",
        *_BLOCK_KEY_COLUMNS,
        "size",
        "size(ends) AS n_ends",
        "array_max(ends) AS last_end",
    )
    block_offsets = with_prefix_sums(
        block_stats, _BLOCK_KEY_COLUMNS, base=F.col("size"), first_doc=F.col("n_ends")
    )
    block_offsets = store(block_offsets, "block-positions")
    # The document that starts after a block's last separator is the first to end in a later block.
    carryover_starts = block_offsets.filter("n_ends > 0").selectExpr(
        "first_doc + n_ends AS first_doc", "base + last_end + 1 AS first_start"
    )
    start_expr = "if(n = 0, coalesce(first_start, 0), base + ends[n - 1] + 1)"
    doc_expr = f"named_struct('doc_no', first_doc + n, 'start', {start_expr}, 'end', base + at)"
    terminated_docs = (
        scanned_blocks.join(
            block_offsets.filter("n_ends > 0").join(
                carryover_starts, "first_doc", "left"
            ),
            _BLOCK_KEY_COLUMNS,
        )
        .selectExpr(f"inline(transform(ends, (at, n) -> {doc_expr}))")
        .selectExpr("doc_no", "start", "end - start AS n_tokens", "true AS terminated")
    )
    trailing_doc = block_offsets.selectExpr(
        "sum(n_ends) AS doc_no",
        "coalesce(max(base + last_end + 1), 0) AS start",
        "sum(size) AS end",
    ).selectExpr("doc_no", "start", "end - start AS n_tokens", "false AS terminated")
    return terminated_docs.unionByName(trailing_doc.filter("n_tokens > 0"))
