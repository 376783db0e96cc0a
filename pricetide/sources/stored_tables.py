"""Versioned Parquet tables that support appends, overwrites by date, or upserts by key."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.dates import month_start
from pricetide.operators.frames import first_per_key, union_all
from pricetide.period import Period
from pricetide.session import run_concurrently
from pricetide.sources.storage import create_empty_df, read_parquet
from pricetide.sources.versions import Version, VersionedFolder

VERSIONS_PER_COMPACTION = 20


def write_by_month(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by month and sorted by ``date``, so date filters can skip data.

    The input should be range-partitioned by time, or each task writes a file to every month.
    """
    sorted_df = df.select("*", month_start()).sortWithinPartitions("month", "date")
    sorted_df.write.partitionBy("month").parquet(path, compression="zstd")


def read_by_month(
    spark: SparkSession, path: str, schema: str, period: Period | None = None
) -> DataFrame:
    """Read :func:`write_by_month` output, pruning partitions and files outside ``period``."""
    df = read_parquet(spark, f"{schema}, month date", [path])
    if period:
        df = df.filter(period.whole_months().contains("month") & period.contains())
    return df.drop("month")


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct dates in sorted order. The result size is bounded by the date range."""
    return sorted(row.date for row in df.select("date").distinct().collect())


def build_date_filter(days: Collection[date]) -> Column:
    """Build a ``date`` predicate that can be pushed down to the Parquet scan."""
    date_literals = ", ".join(f"DATE'{day}'" for day in sorted(days))
    return F.expr(f"date IN ({date_literals})" if days else "false")


def _compaction_span(version_number: int, factor: int) -> int:
    """Return how many versions this one covers, e.g. 20 for every 20th and 400 for every 400th."""
    span = 1
    while (version_number + 1) % (span * factor) == 0:
        span *= factor
    return span


def _iter_covering_versions(
    folder: VersionedFolder, factor: int, first: int, last: int
) -> Iterator[Version]:
    """Yield the minimal set of versions covering ``first`` through ``last``, newest first."""
    while last >= first:
        yield folder.get(last)
        last -= _compaction_span(last, factor)


def _get_superseded_versions(
    folder: VersionedFolder, factor: int, version_number: int
) -> list[Version]:
    """Return the earlier versions that are compacted into ``version_number``."""
    return list(
        _iter_covering_versions(
            folder,
            factor,
            version_number + 1 - _compaction_span(version_number, factor),
            version_number - 1,
        )
    )


class AppendOnlyTables:
    """A group of append-only tables. Each version commits to all of them atomically.

    Versions are numbered consecutively from 0. Some commit records also list the folders of earlier
    versions, so a read opens only a logarithmic number of commit records.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str],
        merge_every: int = VERSIONS_PER_COMPACTION,
    ):
        self.spark = spark
        self.schemas = schemas
        self.merge_every = merge_every
        self.folder = VersionedFolder(spark, root)

    def read(self, table: str) -> DataFrame:
        versions = _iter_covering_versions(
            self.folder, self.merge_every, 0, self.folder.count() - 1
        )
        folder_names = (
            name for version in versions for name in version.notes["folders"]
        )
        paths = (f"{self.folder.root}/{name}/{table}" for name in folder_names)
        return read_parquet(self.spark, self.schemas[table], paths)

    def append(self, version_number: int | None = None, **dfs: DataFrame) -> None:
        """Append to each table as ``version_number`` (default: next), unless already committed."""

        def write_version(version: Version) -> None:
            writes = (
                partial(dfs[t].write.parquet, f"{version.path}/{t}")
                for t in self.schemas
            )
            run_concurrently(self.spark, *writes)
            superseded = _get_superseded_versions(
                self.folder, self.merge_every, version.number
            )
            previous_folders = [
                name for prev in superseded for name in prev.notes["folders"]
            ]
            version.notes["folders"] = [
                version.path.rpartition("/")[2],
                *previous_folders,
            ]

        self.folder.write_once(
            write_version,
            self.folder.count() if version_number is None else version_number,
        )


class DailyTable:
    """A table that can be read and overwritten by individual values of its ``date`` column.

    A version stores only the days it overwrites. Each day is read from the latest version that
    wrote it. Use ``by_month`` partitioning for tables with many rows per day.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, *, by_month: bool = False
    ):
        self.spark = spark
        self.schema = schema
        self.by_month = by_month
        self.folder = VersionedFolder(spark, root)

    def days(self) -> set[date]:
        """Return the days written by any version."""
        return set().union(*self._holders().values())

    def read(
        self, days: Collection[date] | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read ``days`` (default: all) at version ``as_of`` (default: latest)."""
        dfs = []
        for version_number, active_days in self._holders(as_of).items():
            if selected_days := (
                active_days if days is None else active_days.intersection(days)
            ):
                version = self.folder.get(version_number)
                df = self._read_version(
                    version, Period(min(selected_days), max(selected_days))
                )
                is_full_read = len(selected_days) == len(version.notes["days"])
                dfs.append(
                    df if is_full_read else df.filter(build_date_filter(selected_days))
                )
        return union_all(dfs) if dfs else create_empty_df(self.spark, self.schema)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date] | None = None,
        version_number: int | None = None,
    ) -> Version:
        """Overwrite ``days`` with ``df``. Defaults to the days present in ``df``."""
        with self.folder.new_version(version_number) as version:
            if self.by_month:
                write_by_month(df, version.path)
            else:
                df.write.parquet(version.path)
            days = set(
                collect_distinct_days(self._read_version(version))
                if days is None
                else days
            )
            retained = {
                number: sorted(dates - days)
                for number, dates in self._holders().items()
            }
            version.notes["days"] = sorted(days)
            version.notes["earlier"] = {
                number: dates for number, dates in retained.items() if dates
            }
        return version

    def _holders(self, as_of: int | None = None) -> dict[int, set[date]]:
        """Map each version number to its active days, using only the latest commit record."""
        if not (latest := self.folder.latest(as_of)):
            return {}
        days_by_version = {
            **latest.notes["earlier"],
            latest.number: latest.notes["days"],
        }
        return {
            int(number): set(map(date.fromisoformat, days))
            for number, days in days_by_version.items()
        }

    def _read_version(
        self, version: Version, period: Period | None = None
    ) -> DataFrame:
        if self.by_month:
            return read_by_month(self.spark, version.path, self.schema, period)
        return read_parquet(self.spark, self.schema, [version.path])


class UpsertTable:
    """A merge-on-read output table that returns the latest row for each key.

    Versions are numbered consecutively from 0 and store only the changed keys. Some also store
    a compaction of earlier versions, so both the number of versions per read and the number of
    rewrites per row are logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        merge_every: int = VERSIONS_PER_COMPACTION,
    ):
        self.spark = spark
        self.key = key
        self.merge_every = merge_every
        self.stored_schema = f"{schema}, _version bigint"
        self.folder = VersionedFolder(spark, root)

    def read(self) -> DataFrame:
        versions = _iter_covering_versions(
            self.folder, self.merge_every, 0, self.folder.count() - 1
        )
        return self._newest_rows(versions).drop("_version")

    def upsert(self, df: DataFrame, version_number: int) -> None:
        """Upsert ``df`` (one row per key) as ``version_number``, unless already committed."""

        def write_version(version: Version) -> None:
            versioned_df = df.withColumn("_version", F.expr(f"{version_number}L"))
            versioned_df.write.parquet(f"{version.path}/changes")
            version.notes["part"] = "changes"
            if superseded := _get_superseded_versions(
                self.folder, self.merge_every, version_number
            ):
                self._newest_rows([version, *superseded]).write.parquet(
                    f"{version.path}/merged"
                )
                version.notes["part"] = "merged"

        self.folder.write_once(write_version, version_number)

    def _newest_rows(self, versions: Iterable[Version]) -> DataFrame:
        paths = (f"{version.path}/{version.notes['part']}" for version in versions)
        df = read_parquet(self.spark, self.stored_schema, paths)
        return first_per_key(df, self.key, F.desc("_version"))
