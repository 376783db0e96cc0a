"""Distributed listing, reading and writing of whole files on the executors.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and cannot open
names containing ``:``. A delivery file must never be skipped because of its name, so each folder
is listed once into a materialized table, and tasks open the listed files directly.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricetide.operators.frames import task_count, union_all
from pricetide.session import pickle_module_by_value
from pricetide.sources import storage

pickle_module_by_value(__name__)

CHUNK_BYTES = 4 * 1024 * 1024
BYTES_PER_TASK = 128 * 1024 * 1024
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 128 * 1024
FOLDERS_PER_TASK = 64
ROWS_PER_BATCH = 10_000

_LISTING_SCHEMA = "location string, length bigint, modified bigint, is_file boolean"
_TEMP_FILE_PATTERN = r"\.pricetide-draft-[0-9a-f]{32}"
# Archive paths may contain segments that are not valid file names: "", "." and "..". These are
# escaped with a "%" prefix, which also prevents path traversal outside the target folder.
_RESERVED_SEGMENT_PATTERN = r"(?<![^/])%s(%%*\.{0,2})(?![^/])"


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    base_uri, path = re.fullmatch(r"(?s)(\w+:(?://[^/]*)?)(.*)", uri).groups()
    file_system, base_path = fs.FileSystem.from_uri(
        f"{base_uri.replace('s3a:', 's3:', 1)}/"
    )
    return file_system, base_path.rstrip("/") + path


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_filesystem(root)
    for folder in (
        folder for batch in batches for folder in batch["location"].to_pylist()
    ):
        selector = fs.FileSelector(
            base_path + folder.removeprefix(root), allow_not_found=True
        )
        entries = file_system.get_file_info(selector)
        for start in range(0, len(entries), ROWS_PER_BATCH):
            batch_entries = entries[start : start + ROWS_PER_BATCH]
            yield pa.record_batch(
                {
                    "location": [
                        root + entry.path.removeprefix(base_path)
                        for entry in batch_entries
                    ],
                    "length": pa.array(
                        [entry.size for entry in batch_entries], pa.int64()
                    ),
                    "modified": pa.array(
                        [entry.mtime_ns for entry in batch_entries], pa.int64()
                    ),
                    "is_file": [entry.is_file for entry in batch_entries],
                }
            )


def list_files(
    spark: SparkSession,
    folder: str,
    subfolders: Sequence[str] | None = None,
    *,
    unpacked: bool = False,
) -> DataFrame:
    """Return a materialized ``(file_path, location, length, modified)`` listing of ``folder``.

    The listing is recursive, and folders at the same depth are listed in parallel. If given,
    ``subfolders`` limits it to the files directly in those folders, where an empty name means
    ``folder`` itself. Set ``unpacked`` to unescape paths written by :func:`unpack_files`. Only this
    library's own temporary files are filtered out.
    """
    root = storage.qualify_path(spark, folder)
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    start_paths = [f"{root}/{name}".removesuffix("/") for name in subfolders or [""]]
    folders = spark.range(0, len(start_paths), 1, len(start_paths))
    folders = folders.select(
        F.lit(start_paths)[F.col("id").cast("int")].alias("location")
    )
    listings_by_depth = []
    while True:
        entries = folders.mapInArrow(partial(_list_folders, root), _LISTING_SCHEMA)
        entries, observation = storage.observe_metrics(
            entries, folders=F.count_if(~F.col("is_file"))
        )
        listings_by_depth.append(storage.materialize(entries, "listing"))
        if subfolders or not (num_folders := observation.get["folders"]):
            break
        num_tasks = min(num_folders, task_count(spark, num_folders, FOLDERS_PER_TASK))
        folders = listings_by_depth[-1].where("NOT is_file").repartition(num_tasks)

    relative_path = F.substr("location", F.lit(len(root) + 2))
    relative_path = (
        F.regexp_replace(relative_path, _RESERVED_SEGMENT_PATTERN % "%", "$1")
        if unpacked
        else relative_path
    )
    files = union_all(listings_by_depth).where(
        F.col("is_file") & ~F.col("location").rlike(rf"/{_TEMP_FILE_PATTERN}\z")
    )
    return files.select(
        relative_path.alias("file_path"), "location", "length", "modified"
    )


@dataclass(frozen=True)
class ListingStats:
    """File count, largest file size in bytes and number of read tasks for a listing."""

    files: int
    largest: int
    tasks: int


def get_listing_stats(listing: DataFrame) -> ListingStats:
    num_files, max_file_bytes, cost_bytes = listing.selectExpr(
        "count(*)",
        "coalesce(max(length), 0)",
        f"coalesce(sum(length + {FILE_OPEN_COST_BYTES}), 0)",
    ).first()
    num_tasks = task_count(listing.sparkSession, cost_bytes, BYTES_PER_TASK)
    return ListingStats(
        num_files,
        max_file_bytes,
        min(num_tasks, cost_bytes // FILE_OPEN_COST_BYTES or 1),
    )


def compute_fingerprint(files: DataFrame, *columns: str) -> str:
    """Return a short hash of ``columns`` for change detection, independent of row order."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    return f"{int(files.agg(hash_sum).first()[0] or 0) % 2**64:016x}"


def with_file_columns(
    df: DataFrame,
    read_fn: Callable[[pa.NativeFile, dict], dict],
    columns_ddl: str,
    num_tasks: int,
) -> DataFrame:
    """Apply ``read_fn`` to the file at each row's ``location`` and add the columns it returns."""
    schema = StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            file_system, path = resolve_filesystem(row["location"])
            with file_system.open_input_file(path) as file:
                buffer.append(row | read_fn(file, row))
            buffered_bytes += sum(
                len(value) for value in buffer[-1].values() if isinstance(value, bytes)
            )
            if buffered_bytes >= CHUNK_BYTES or len(buffer) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.repartition(num_tasks).mapInArrow(read_partition, schema)


def _read_whole_file(file: pa.NativeFile, row: dict) -> dict:
    return {"file_bytes": file.read(row["length"])}


def read_files(listing: DataFrame, num_tasks: int) -> DataFrame:
    """Read the listed files as ``(file_path, file_bytes)``, each up to its listed length."""
    files = with_file_columns(listing, _read_whole_file, "file_bytes binary", num_tasks)
    return files.select("file_path", "file_bytes")


def iter_chunks(file: pa.NativeFile, length: int) -> Iterator[bytes]:
    for start in range(0, length, CHUNK_BYTES):
        yield file.read_at(min(CHUNK_BYTES, length - start), start)


def build_file_location(
    spark: SparkSession, folder: str, relative_path: Column
) -> Column:
    """Build the full location of ``relative_path`` under ``folder``, escaping reserved segments."""
    escaped_path = F.regexp_replace(
        relative_path, _RESERVED_SEGMENT_PATTERN % "", "%$1"
    )
    return F.concat(F.lit(f"{storage.qualify_path(spark, folder)}/"), escaped_path)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and then rename it, so readers never see a partial file."""
    file_system, path = resolve_filesystem(location)
    file_system.create_dir(posixpath.dirname(path))
    temp_path = f"{posixpath.dirname(path)}/.pricetide-draft-{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def _copy_file(file: pa.NativeFile, row: dict) -> dict:
    with new_file(row["copy"]) as target_file:
        return {"copied": sum(map(target_file.write, iter_chunks(file, row["length"])))}


def copy_files(listing: DataFrame, folder: str, num_tasks: int) -> DataFrame:
    """Return a DataFrame that copies the listed files into ``folder`` when evaluated.

    The ``copy`` column holds each file's destination.
    """
    target = build_file_location(listing.sparkSession, folder, F.col("file_path"))
    return with_file_columns(
        listing.withColumn("copy", target), _copy_file, "copied bigint", num_tasks
    )


def _write_file_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for location, data in zip(
            batch["location"].to_pylist(), batch["file_bytes"], strict=True
        ):
            with new_file(location) as file:
                file.write(data.as_buffer())
        yield batch.select(["location"])


def unpack_files(files: DataFrame, folder: str) -> None:
    """Extract an archive of ``(file_path, file_bytes)`` rows into ``folder``."""
    location = build_file_location(
        files.sparkSession, folder, F.col("file_path")
    ).alias("location")
    output_df = files.select(location, "file_bytes").dropna()
    output_df.mapInArrow(_write_file_batches, "location string").write.format(
        "noop"
    ).mode("append").save()
