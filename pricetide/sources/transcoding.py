"""Chunked GBK to UTF-8 transcoding for files of any size."""

from __future__ import annotations

import codecs
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.gbk import BYTE_ORDER_MARK, ENCODING
from pricetide.session import pickle_module_by_value
from pricetide.sources.files import (
    iter_chunks,
    get_listing_stats,
    build_file_location,
    new_file,
    with_file_columns,
)

pickle_module_by_value(__name__)

COPY_PREFIX = "utf8_"


def _transcode_file(file: pa.NativeFile, row: dict) -> dict:
    """Transcode one file to UTF-8, validating the entire input before writing any output."""
    try:
        char_count = sum(
            map(len, codecs.iterdecode(iter_chunks(file, row["length"]), ENCODING))
        )
    except UnicodeDecodeError:
        return {"status": "invalid"}
    decoded_chunks = codecs.iterdecode(iter_chunks(file, row["length"]), ENCODING)
    digest, size = sha256(), 0
    with new_file(row["copy"]) as output_file:
        for chunk in map(str.encode, chain([BYTE_ORDER_MARK], decoded_chunks)):
            digest.update(chunk)
            size += output_file.write(chunk)
    metadata = {
        "characters": char_count,
        "utf8_size": size,
        "utf8_sha256": digest.hexdigest(),
    }
    return {"status": "converted", **metadata}


def transcode_to_utf8(listing: DataFrame, output_dir: str) -> DataFrame:
    """Return a per-file report that transcodes valid files into ``output_dir`` when evaluated.

    Each output file keeps its subfolder, gets a filename prefix, and starts with a byte-order mark.
    """
    output_path = F.regexp_replace("file_path", r"(?s)\A(.*/)?", f"$1{COPY_PREFIX}")
    files = listing.withColumn(
        "copy", build_file_location(listing.sparkSession, output_dir, output_path)
    )
    result_schema = (
        "status string, characters bigint, utf8_size bigint, utf8_sha256 string"
    )
    return with_file_columns(
        files, _transcode_file, result_schema, get_listing_stats(listing).tasks
    ).selectExpr(
        "file_path",
        "status",
        "length AS source_size",
        "characters",
        "utf8_size",
        "utf8_sha256",
    )
