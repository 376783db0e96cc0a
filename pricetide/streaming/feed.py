"""Streaming sources and base job classes for the collector feed.

Lines can arrive up to a year late or be redelivered weeks later, and none may be dropped, so the
jobs set no watermark. State is kept in Spark's RocksDB state store, where the cost of a batch
depends only on the keys it touches. Output tables are versioned by batch ID and never
read back by key, which makes replaying a batch after a restart idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetide.session import temporary_settings
from pricetide.sources.storage import read_parquet, get_total_bytes
from pricetide.sources.stored_tables import UpsertTable
from pricetide.sources.tables import get_table_schema
from pricetide.sources.versions import Version, VersionedFolder

MAX_BATCH_BYTES = 4 * 1024**3
LINES_PER_REPLAY_FILE = 50_000
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, input_path: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_path`` in size-limited micro-batches."""
    reader = spark.readStream.schema(get_table_schema("price_drops"))
    # By default the file source skips files over a week older than the newest it has seen.
    return reader.options(
        maxFileAge="36500d", maxBytesPerTrigger=max_batch_bytes
    ).parquet(input_path)


def replay_feed(
    spark: SparkSession,
    archive_path: str,
    root: str,
    num_batches: int,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream an archive for a backfill in ``num_batches`` batches, or more if it is large.

    The source reads whole files, so an archive with too few files is first split under ``root``.
    """
    archive_df = read_parquet(spark, get_table_schema("price_drops"), [archive_path])

    def split_archive(version: Version) -> None:
        rows_per_batch = max(1, ceil(archive_df.count() / num_batches))
        rows_per_file = ceil(
            rows_per_batch / ceil(rows_per_batch / LINES_PER_REPLAY_FILE)
        )
        archive_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            version.path
        )

    input_path = archive_path
    if len(archive_df.inputFiles()) < num_batches:
        input_path = VersionedFolder(spark, root).write_once(split_archive).path
    return read_feed(
        spark,
        input_path,
        min(max_batch_bytes, get_total_bytes(spark, input_path) // num_batches + 1),
    )


def deduplicate_feed(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by ``drop_id`` with no time limit. Only the IDs are kept in state."""
    return lines.dropDuplicates(["drop_id"])


class FeedJob(ABC):
    """Base class for streaming jobs that update tables under ``root`` on each micro-batch.

    The state partition count is fixed by ``spark.sql.shuffle.partitions`` on the first run.
    ``feed_bytes`` is the expected total size of the feed's files, if known.
    """

    # SQL settings for the streaming query, in addition to the state store settings.
    SETTINGS: Mapping[str, str] = {}
    # The output folder in which each batch's rows produce one version.
    sink: VersionedFolder

    def __init__(self, spark: SparkSession, root: str, feed_bytes: int | None = None):
        self.spark = spark
        self.root = root
        self.feed_bytes = feed_bytes

    @abstractmethod
    def prepare(self, lines: DataFrame) -> DataFrame:
        """Transform the input lines into a stream of changes."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without ``interval``, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with temporary_settings(
            self.spark, {**ROCKSDB_STATE_STORE_CONF, **self.SETTINGS}
        ):
            return (
                self.prepare(lines)
                .writeStream.outputMode("update")
                .foreachBatch(self._take)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.root}/checkpoint")
            )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sink.has(batch_id):
            # A replayed batch must still be consumed, or Spark would not commit its state updates.
            batch_df.write.format("noop").mode("append").save()
        self.apply(batch_df, batch_id)


class UpsertJob(FeedJob):
    """Base class for jobs that upsert each micro-batch into the table ``NAME`` by ``KEY``."""

    NAME: str
    SCHEMA: str
    KEY: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str, feed_bytes: int | None = None):
        super().__init__(spark, root, feed_bytes)
        self.table = UpsertTable(spark, f"{root}/{self.NAME}", self.SCHEMA, self.KEY)
        self.sink = self.table.folder

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
