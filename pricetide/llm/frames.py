"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.operators.frames import running_frame
from pricetide.session import temporary_settings
from pricetide.sources.storage import materialize
from pricetide.sources.tables import table_path

KEY = ["place", "version"]
NULL_ID_SORT_KEY = 2**63 - 1
BROADCAST_BYTES = 32 << 20

STAGE_SPARK_CONF = {
    # A stage's shuffle files are no longer needed once its output is in shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: each is copied several times into off-heap buffers that executors retain.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(1 << 19),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the cluster's checkpoint directory so they survive executor loss."""
    with temporary_settings(rows.sparkSession, STAGE_SPARK_CONF):
        return materialize(rows, label)


def key_columns(docs: DataFrame) -> list[Column]:
    """Return the key that identifies and orders documents, even with null or duplicate ids.

    ``place`` is the id, with nulls sorted last. ``version`` is a hash that distinguishes
    different texts with the same id.
    """
    return [
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NULL_ID_SORT_KEY)),
        F.xxhash64(docs["text"]),
    ]


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Select ``(place, version, doc_id, text)`` for each row."""
    key_cols = (column.alias(name) for column, name in zip(key_columns(docs), KEY))
    return docs.select(*key_cols, F.col("doc_id").cast("long"), "text")


def broadcast_if_small(df: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Broadcast a materialized DataFrame if its estimated size is at most ``BROADCAST_BYTES``.

    This avoids shuffling the texts joined to it. A larger DataFrame falls back to a shuffle join.
    ``extra_bytes`` is the size of a row's variable-width columns.
    """
    row_bytes = F.lit(32 + 8 * len(df.columns)) + extra_bytes
    estimated_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if estimated_bytes <= BROADCAST_BYTES else df


def join_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join documents to materialized keys, preserving all document columns."""
    keys = broadcast_if_small(keys.select(*KEY))
    join_condition = [
        column == keys[name] for column, name in zip(key_columns(docs), KEY)
    ]
    return docs.join(keys, join_condition, how)


def key_struct(docs: DataFrame, *extra_cols: str) -> Column:
    """Combine the document key and ``extra_cols`` into a struct for null-safe comparison."""
    return F.struct(
        *(column.alias(name) for column, name in zip(key_columns(docs), KEY)),
        *extra_cols,
    )


def deduplicate_by_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one ``(key, row)`` per :func:`key_struct`, choosing the row deterministically."""
    row = F.struct("*")
    selected_row = F.min_by(row, F.xxhash64(F.to_json(row.dropFields("text"))))
    return docs.groupBy(key_struct(docs, *extra_cols).alias("key")).agg(
        selected_row.alias("row")
    )


def apply_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by the ``stays`` column of ``keep_flags``, keeping rows that have no flag.

    For each key in ``keep_flags``, exactly one row is kept if any of its flags is true.
    """
    flags_by_key = keep_flags.groupBy(*KEY).agg(
        F.max("stays").alias("stays"), F.count("*").alias("count")
    )
    affected_keys = store(flags_by_key.filter("NOT stays OR count > 1"), "surplus-rows")
    deduplicated = deduplicate_by_key(
        join_keys(docs, affected_keys.filter("stays"), "semi")
    ).select("row.*")
    return join_keys(docs, affected_keys, "anti").union(deduplicated)


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def compute_num_partitions(rows: DataFrame, total: int, partition_size: int) -> int:
    """Return the number of partitions needed for ``total``, at least the shuffle partition count."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, ceil(total / partition_size))


def with_prefix_sums(
    rows: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    **values: Column,
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``values``, using a two-level scan.

    The rows must be split into bounded partitions, numbered by the ``stretch`` column, and
    ``order`` applies within each. Partitions are scanned in parallel, and only their totals are
    scanned sequentially. The sums restart for each value of ``group_cols``, which must be non-null.
    """
    partition_totals = rows.groupBy(*group_cols, "stretch").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    totals_window = running_frame(Window.partitionBy(*group_cols).orderBy("stretch"))
    offsets = partition_totals.withColumns(
        {name: F.sum(name).over(totals_window) - F.col(name) for name in values}
    )
    partition_window = running_frame(
        Window.partitionBy(*group_cols, "stretch").orderBy(*order)
    )
    prefix_sums = {
        name: F.col(name) + F.sum(value).over(partition_window) - value
        for name, value in values.items()
    }
    return (
        rows.join(offsets, [*group_cols, "stretch"])
        .withColumns(prefix_sums)
        .drop("stretch")
    )


def materialize_range_partitions(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition rows by ``order`` and materialize them for :func:`with_prefix_sums`."""
    partitioned = rows.repartitionByRange(*order).withColumn(
        "stretch", F.spark_partition_id()
    )
    return store(partitioned, "stretches")
