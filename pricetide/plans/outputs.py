"""Helpers for writing job outputs and reporting metrics."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators.quality import leaf_weight_total
from pricetide.session import run_concurrently
from pricetide.sources.series_files import write_index_series
from pricetide.sources.storage import (
    generate_unique_path,
    observe_metrics,
    read_parquet,
)
from pricetide.sources.versions import Version, VersionedFolder

log = logging.getLogger("pricetide")


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output/name``, or a unique path on shared cluster storage if ``output`` is unset."""
    return f"{output}/{name}" if output else generate_unique_path(spark, name)


def output_folder(
    spark: SparkSession, output: str | None, name: str
) -> VersionedFolder:
    return VersionedFolder(spark, output_path(spark, output, name))


def log_metrics(version: Version, **metrics: object) -> None:
    log.info(
        "%s: %s",
        version.path,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )


def report(version: Version, **metrics: object) -> None:
    """Log metrics for an uncommitted version and add them to its commit metadata."""
    version.notes.update(metrics)
    log_metrics(version, **metrics)


def write_with_metrics(
    rows: DataFrame, version: Version, subdir: str = "", **metrics: Column
) -> DataFrame:
    """Write ``rows`` as Parquet, report the row count and ``metrics``, and read the rows back."""
    path = f"{version.path}/{subdir}"
    observed_df, observation = observe_metrics(rows, rows=F.count("*"), **metrics)
    observed_df.write.parquet(path)
    report(version, **observation.get)
    return read_parquet(rows.sparkSession, rows.schema, [path])


def save_table(
    rows: DataFrame, folder: VersionedFolder, **metrics: Column
) -> DataFrame:
    """Write ``rows`` as a new version of ``folder`` using :func:`write_with_metrics`."""
    with folder.new_version() as version:
        return write_with_metrics(rows, version, **metrics)


def save_series(series: DataFrame, version: Version, **columns: str) -> None:
    """Save columns of a computed series as CSV. Each keyword names a subfolder of ``version``."""
    write_tasks = (
        partial(write_index_series, series, f"{version.path}/{name}", column)
        for name, column in columns.items()
    )
    run_concurrently(series.sparkSession, *write_tasks)
    log.info("%s: saved %s", version.path, ", ".join(columns))


def warn_about_weights(leaves: DataFrame) -> None:
    """Log a warning unless the leaf category weights sum to approximately 1."""
    total = leaf_weight_total(leaves).first()
    if not total.ok:
        log.warning(
            "the weights of %d leaves sum to %s, not 1",
            total.leaves,
            total.total_weight,
        )
