"""Split CSV files of any size into chunks that tasks can parse independently.

A line break is not a safe split point: it may be inside a quoted field, which depends on the
preceding text. Each line-aligned split is therefore first scanned in parallel to find its ending
quote state for both possible starting states. A window over these few summary rows determines
which splits start on a record boundary, and the chunks between those boundaries are then read in
a second parallel pass. GBK never uses a quote, comma or line break as a trail byte, so this is
safe to do on raw bytes.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pricetide.functions.csv_text import BALANCED_QUOTES_PATTERN, RECORD_PATTERN
from pricetide.functions.gbk import ENCODING
from pricetide.operators.frames import unbounded_frame, running_frame
from pricetide.session import pickle_module_by_value
from pricetide.sources.files import with_file_columns

pickle_module_by_value(__name__)

_LOOKAHEAD_BYTES = 4096


def _read_through_match(file: pa.NativeFile, start: int, pattern: str) -> bytes:
    """Read from ``start`` through the first match of ``pattern``, or to EOF if there is none."""
    read_size = _LOOKAHEAD_BYTES
    while True:
        data = file.read_at(read_size, start)
        match = re.search(pattern.encode(), data)
        if match and match.end() < read_size:
            return data[: match.end()]
        if len(data) < read_size:
            return data
        read_size *= 4


def _read_header(file: pa.NativeFile, _: dict) -> dict:
    return {"header": _read_through_match(file, 0, rf"{RECORD_PATTERN}[\r\n]?")}


def _probe_split(file: pa.NativeFile, stretch: dict) -> dict:
    """Align a split's bounds to the next line starts, then check its encoding and quote state."""
    start, end = (
        pos - 1 + len(_read_through_match(file, pos - 1, r"[\r\n]"))
        for pos in stretch["bounds"]
    )
    data = file.read_at(end - start, start)
    has_balanced_quotes = re.compile(BALANCED_QUOTES_PATTERN.encode()).fullmatch
    return {
        "start": start,
        "end": end,
        "valid": "\ufffd" not in data.decode(ENCODING, "replace"),
        "opens": not has_balanced_quotes(data),
        "stays_open": not has_balanced_quotes(b'"' + data),
    }


def _read_chunk(file: pa.NativeFile, piece: dict) -> dict:
    body = file.read_at(piece["end"] - piece["start"], piece["start"])
    return {"file_bytes": piece["header"] + body}


def _compute_splits(files: DataFrame, split_bytes: int, num_tasks: int) -> DataFrame:
    """Divide each file's body into line-aligned ``[start, end)`` splits and probe each one."""
    starts_expr = (
        f"sequence(length(header), greatest(length - 1, length(header)), {split_bytes})"
    )
    bounds_expr = (
        f"transform({starts_expr}, at -> array(at, least(at + {split_bytes}, length)))"
    )
    with_header_df = with_file_columns(files, _read_header, "header binary", num_tasks)
    return with_file_columns(
        with_header_df.selectExpr("*", f"explode({bounds_expr}) AS bounds"),
        _probe_split,
        "start bigint, end bigint, valid boolean, opens boolean, stays_open boolean",
        num_tasks,
    )


def _file_order_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("bounds")


def _with_quote_state(splits: DataFrame) -> DataFrame:
    """Add a ``begins_open`` flag for splits that start inside a quoted field.

    Each split preserves the quote state, toggles it, or resets it to a fixed value. The state
    after a split is therefore the value at the last reset, with all later toggles applied.
    """
    running_window = running_frame(_file_order_window())
    toggle_count = F.count_if(F.expr("opens AND NOT stays_open"))
    last_reset = F.last(
        F.expr("IF(opens = stays_open, struct(opens, flips), NULL)"), True
    )
    ends_in_quotes = F.expr(
        "coalesce(int(last_set.opens) + flips - last_set.flips, flips) % 2 = 1"
    )
    return (
        splits.withColumn("flips", toggle_count.over(running_window))
        .withColumn("last_set", last_reset.over(running_window))
        .withColumn(
            "begins_open", F.lag(ends_in_quotes, 1, False).over(_file_order_window())
        )
    )


def read_csv_chunks(files: DataFrame, chunk_bytes: int, num_tasks: int) -> DataFrame:
    """Return ``(file_path, offset, file_bytes)`` for each chunk of the listed, non-empty ``files``.

    Each chunk is the file's header followed by complete records. ``offset`` is its byte offset
    from the end of the header. A file that is not valid GBK yields only its first invalid chunk.
    """
    first_invalid = F.expr("min(IF(valid, NULL, bounds))").over(
        unbounded_frame(_file_order_window())
    )
    chunks = (
        _with_quote_state(_compute_splits(files, chunk_bytes, num_tasks))
        .withColumn("first_invalid", first_invalid)
        .filter("coalesce(bounds = first_invalid, NOT begins_open)")
        .withColumn("next_start", F.lead("start").over(_file_order_window()))
        .selectExpr(
            "file_path",
            "location",
            "header",
            "start",
            "IF(valid, coalesce(next_start, length), end) AS end",
            "IF(valid, start - length(header), 0) AS offset",
        )
    )
    chunks = with_file_columns(chunks, _read_chunk, "file_bytes binary", num_tasks)
    return chunks.select("file_path", "offset", "file_bytes")
