"""Test versioned folders, the tables built on them, and the shared checkpoint directory."""

from __future__ import annotations

from datetime import date
from types import SimpleNamespace

import pytest

from pricetide.session import temporary_settings
from pricetide.sources import storage
from pricetide.sources.stored_tables import AppendOnlyTables, DailyTable, UpsertTable
from pricetide.sources.versions import VersionedFolder
from tests.comparing import assert_rows

JANUARY_1 = date(2026, 1, 1)
JANUARY_2 = date(2026, 1, 2)
MARCH_1 = date(2026, 3, 1)


def test_failed_write_is_not_committed(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), folder.new_version() as version:
        spark.range(1).write.parquet(version.path)
        version.notes["share"] = 1 / 0
    assert folder.latest() is None


def test_write_once_skips_existing_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for attempt in ("first", "second"):
        folder.write_once(
            lambda version, attempt=attempt: version.notes.update(by=attempt), 3
        )
    assert (folder.numbers(), folder.latest().notes) == ([3], {"by": "first"})


def test_second_concurrent_commit_fails(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), folder.new_version(), folder.new_version() as first_committed:
        first_committed.notes["won"] = True
    assert folder.latest().notes == {"won": True}


@pytest.mark.parametrize("by_month", [False, True])
def test_replace_days_overwrites_only_specified_days(spark, tmp_path, by_month):
    schema = "date date, value int"
    table = DailyTable(spark, str(tmp_path), schema, by_month=by_month)
    initial_rows = [(JANUARY_1, 1), (JANUARY_1, 2), (JANUARY_2, 3), (MARCH_1, 4)]
    assert_rows(table.read(), [])
    table.replace_days(spark.createDataFrame(initial_rows, schema))
    table.replace_days(
        spark.createDataFrame([(JANUARY_1, 9)], schema), [JANUARY_1, MARCH_1]
    )

    assert_rows(table.read(), [(JANUARY_1, 9), (JANUARY_2, 3)])
    assert_rows(table.read([JANUARY_2]), [(JANUARY_2, 3)])
    assert_rows(table.read(as_of=0), initial_rows)


def test_upsert_replaces_rows_by_key_and_compacts_in_tiers(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id bigint, value int", ["id"], merge_every=2
    )
    for batch_id, value in [*enumerate(range(7)), (6, 99)]:
        updates_df = spark.range(batch_id, batch_id + 2, 1, 1).selectExpr(
            "id", f"{value} AS value"
        )
        table.upsert(updates_df, batch_id)

    assert_rows(table.read(), [(key, min(key, 6)) for key in range(8)])
    scanned_versions = {path.split("/")[-3][:7] for path in table.read().inputFiles()}
    assert scanned_versions == {"v000003", "v000005", "v000006"}
    assert spark.read.parquet(f"{table.folder.get(5).path}/merged").count() == 3


def test_append_only_read_requires_only_recent_commit_records(spark, tmp_path):
    def open_tables() -> AppendOnlyTables:
        return AppendOnlyTables(
            spark, str(tmp_path), {"ids": "id bigint"}, merge_every=2
        )

    for number in range(5):
        open_tables().append(ids=spark.range(number, number + 1, 1, 1))
    for number in range(3):
        (tmp_path / f"_commits/00000{number}.json").write_text(
            "made unreadable by the test"
        )
    assert_rows(open_tables().read("ids"), [(number,) for number in range(5)])


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_root = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or storage.get_checkpoint_root(spark)
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        checkpoint_root.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_settings_restores_original_values(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "2",
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    with temporary_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
    assert {key: spark.conf.get(key, None) for key in settings} == original_settings
