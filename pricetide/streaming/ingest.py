"""Incremental ingestion of delivered price files."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators.cleaning import validate_lines
from pricetide.operators.delivery import (
    DELIVERED_PRICES_SCHEMA,
    select_delivered_prices,
    build_load_audit,
)
from pricetide.operators.frames import union_all
from pricetide.sources.delivery import (
    IGNORED,
    CHUNK_BYTES,
    PRICE_FILES,
    read_delivery_files,
    rejected_files,
)
from pricetide.sources.files import copy_files, get_listing_stats
from pricetide.sources.storage import materialize, observe_metrics
from pricetide.sources.stored_tables import AppendOnlyTables

MAX_BATCH_BYTES = 256 * 1024**3


class FileIngestJob:
    """Appends the valid lines of each new price file to a table and records all files in a ledger.

    A batch's prices, ledger rows and rejects are committed atomically, and a file is new until it
    is in the ledger, so each file is loaded exactly once even if a run is interrupted. A file must
    be fully written before it appears under its final name.
    """

    SCHEMAS = {
        "prices": DELIVERED_PRICES_SCHEMA,
        "ledger": (
            "file_path string, status string, lines_read bigint, lines_kept bigint, "
            "first_date date, last_date date"
        ),
        "rejected": "file_path string, status string, copy string",
    }

    def __init__(self, spark: SparkSession, root: str, piece_bytes: int = CHUNK_BYTES):
        self.spark = spark
        self.root = root
        self.piece_bytes = piece_bytes
        self.tables = AppendOnlyTables(spark, f"{root}/batches", self.SCHEMAS)

    def run(self, listing: DataFrame, max_batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Ingest the listed files that have not been processed yet. The ledger is read once."""
        new_files = listing.join(self.ledger(), "file_path", "left_anti")
        new_files, observation = observe_metrics(
            new_files, size=F.sum(F.col("length") + 1)
        )
        new_files = materialize(new_files, "new-files")
        num_batches = ceil((observation.get["size"] or 0) / max_batch_bytes)
        for batch_index in range(num_batches):
            self._store(
                new_files.filter(
                    F.pmod(F.xxhash64("file_path"), F.lit(num_batches)) == batch_index
                )
            )

    def prices(self) -> DataFrame:
        return self.tables.read("prices")

    def ledger(self) -> DataFrame:
        return self.tables.read("ledger")

    def rejected(self) -> DataFrame:
        """Return the rejected files, each with its quarantine location in ``copy``."""
        return self.tables.read("rejected")

    def _store(self, files: DataFrame) -> None:
        lines = validate_lines(
            read_delivery_files(files, PRICE_FILES, self.piece_bytes)
        )
        ignored_df = files.filter(~PRICE_FILES.owns()).withColumn(
            "status", F.lit(IGNORED)
        )
        rejected_df = rejected_files(lines).join(files, "file_path")
        quarantined_df = copy_files(
            rejected_df, f"{self.root}/rejected", get_listing_stats(files).tasks
        )
        # The listing is materialized, so lost cache partitions are recomputed deterministically.
        lines.persist()
        try:
            self.tables.append(
                prices=select_delivered_prices(lines),
                ledger=build_load_audit(union_all([lines, ignored_df])),
                rejected=quarantined_df.select("file_path", "status", "copy"),
            )
        finally:
            lines.unpersist()
