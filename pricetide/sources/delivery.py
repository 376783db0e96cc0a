"""Readers for a delivery: a folder of GBK CSV files with prices, products and categories.

Spark's CSV source matches columns across files by position and silently replaces malformed
bytes. Data collectors reorder columns, and a badly encoded file must be rejected entirely, so
files are read as binary and then decoded, validated and parsed with built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricetide.functions import csv_text, gbk
from pricetide.operators.frames import union_all, with_costly_columns
from pricetide.session import temporary_settings
from pricetide.sources.files import get_listing_stats, read_files
from pricetide.sources.large_csv import read_csv_chunks

LOADED = "loaded"
IGNORED = "ignored"
BAD_ENCODING = "bad_encoding"
BAD_HEADER = "bad_header"
REJECTED_STATUSES = (BAD_ENCODING, BAD_HEADER)

# Files above this threshold are read in chunks of roughly this size.
CHUNK_BYTES = 4 * 1024 * 1024

# The decoder depends on a session setting that other threads must not change during setup.
_DECODER_SETUP_LOCK = Lock()


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


@dataclass(frozen=True)
class FileKind:
    """Location and schema of one kind of delivery file.

    A file whose header is missing a column is rejected, unless ``partial_header`` allows
    missing columns to be read as null.
    """

    folder: str
    path_pattern: str
    schema: StructType
    partial_header: bool = False

    def owns(self) -> Column:
        return F.col("file_path").rlike(rf"\A{self.path_pattern}\z")


PRICE_FILES = FileKind(
    "daily_price",
    r"daily_price/[^/]*\.csv",
    _text_schema("product_id", "category_id", "name", "price", "change_date"),
)
PRODUCT_FILES = FileKind(
    "products",
    r"products/[^/]*\.csv",
    _text_schema("product_id", "category_id", "name"),
)
SINGLE_PRODUCT_FILE = FileKind(
    "", r"products\.csv", PRODUCT_FILES.schema, partial_header=True
)
PRODUCT_LAYOUTS = (PRODUCT_FILES, SINGLE_PRODUCT_FILE)
CATEGORY_FILE = FileKind(
    "",
    r"categories\.csv",
    _text_schema("category_id", "name", "weight", "hierarchy", "parent"),
    partial_header=True,
)


def decode_gbk_files(files: DataFrame) -> DataFrame:
    """Decode each file from GBK into ``text`` and add a ``valid`` flag for its encoding."""
    gbk.enable_charset(files.sparkSession)
    with _DECODER_SETUP_LOCK, temporary_settings(
        files.sparkSession, gbk.REPLACE_MALFORMED_BYTES_CONF
    ):
        decoded_df = with_costly_columns(files, text=gbk.decode(F.col("file_bytes")))
    return with_costly_columns(decoded_df, valid=gbk.is_valid_decoding(F.col("text")))


def _split_records(files: DataFrame, kind: FileKind) -> DataFrame:
    """Explode each file into one row per data ``record``, or a placeholder row if there are none.

    Rows include the file's ``status`` and ``places``, the header positions of the schema columns.
    """
    text = F.col("text")
    with_header_df = with_costly_columns(
        decode_gbk_files(files),
        header=csv_text.fields(csv_text.extract_first_record(text)),
    )
    positions = F.array(
        *(F.array_position("header", name).cast("int") for name in kind.schema.names)
    )
    position_to_check = (
        F.array_max(positions) if kind.partial_header else F.array_min(positions)
    )
    status = (
        F.when(~F.col("valid"), BAD_ENCODING)
        .when(position_to_check == 0, BAD_HEADER)
        .otherwise(LOADED)
    )
    validated_df = with_costly_columns(with_header_df, status=status, places=positions)
    body = F.when(F.col("status") == LOADED, csv_text.extract_remaining_records(text))
    records = validated_df.select(
        "*", F.posexplode_outer(body).alias("place", "record")
    )
    # For chunked files, only the first chunk may emit the file-level placeholder row.
    return records.filter("place IS NOT NULL OR offset = 0").selectExpr(
        "file_path", "status", "places", "offset + place AS record_no", "record"
    )


def _parse_record_columns(records: DataFrame, kind: FileKind) -> DataFrame:
    """Parse each record into the columns of ``kind.schema``. Missing and empty fields are null."""
    columns = {
        field.name: F.expr(f"nullif(get(fields, places[{i}] - 1), '')").cast(
            field.dataType
        )
        for i, field in enumerate(kind.schema)
    }
    fields_df = with_costly_columns(records, fields=csv_text.fields(F.col("record")))
    return fields_df.withColumns(columns).drop("record", "fields", "places")


def read_delivery_files(
    listing: DataFrame, kind: FileKind, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the listed files of the given kind, resolving columns by each file's own header.

    Large files are read in chunks. Records are always parsed in the task that reads them, without
    a shuffle. ``record_no`` orders the records within a file. A file that is rejected or has no
    data yields one placeholder row with its ``status`` and a null ``record_no``.
    """
    files = listing.filter(kind.owns())
    is_large = F.col("length") > chunk_bytes
    stats = get_listing_stats(files)
    content_dfs = [
        read_files(files.filter(~is_large), stats.tasks).withColumn(
            "offset", F.expr("0L")
        )
    ]
    if stats.largest > chunk_bytes:
        content_dfs.append(
            read_csv_chunks(files.filter(is_large), chunk_bytes, stats.tasks)
        )
    return _parse_record_columns(_split_records(union_all(content_dfs), kind), kind)


def detect_product_layout(listing: DataFrame) -> FileKind | None:
    """Return the product layout, if any, preferring ``products/*.csv`` over ``products.csv``."""
    matching_layouts = (
        kind for kind in PRODUCT_LAYOUTS if not listing.filter(kind.owns()).isEmpty()
    )
    return next(matching_layouts, None)


def read_products(listing: DataFrame) -> DataFrame:
    """Read the product files in either layout using :func:`read_delivery_files`."""
    return read_delivery_files(listing, detect_product_layout(listing) or PRODUCT_FILES)


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop the file-level placeholder rows and the ``status`` column."""
    return lines.filter("record_no IS NOT NULL").drop("status")


def rejected_files(lines: DataFrame) -> DataFrame:
    """Return ``(file_path, status)`` for files rejected for an invalid encoding or header."""
    return lines.filter(F.col("status").isin(*REJECTED_STATUSES)).select(
        "file_path", "status"
    )
