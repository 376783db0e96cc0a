"""Helpers for comparing Spark results with DuckDB queries and rows computed in Python."""

from __future__ import annotations

import io
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pricetide.sources.tables import TABLE_COLUMNS
from pricetide.sources.versions import Version, VersionedFolder

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-12


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_COLUMNS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_match(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and allowing a tolerance for floats."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            equal = np.isclose(
                actual_col, expected_col, RELATIVE_TOLERANCE, ABSOLUTE_TOLERANCE
            )
        else:
            equal = np.asarray(
                pc.equal(actual_col, expected_col).fill_null(False), dtype=bool
            )
        both_null = np.asarray(
            pc.and_(actual_col.is_null(), expected_col.is_null()), dtype=bool
        )
        mismatches = np.flatnonzero(~(equal | both_null))
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {field.name}: got {actual.take(mismatches[:3]).to_pylist()}, "
            f"wanted {expected.take(mismatches[:3]).to_pylist()}"
        )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    assert_tables_match(df.toArrow(), run_sql(data_dir, sql))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual = df.toArrow()
    rows = [dict(zip(actual.schema.names, row, strict=True)) for row in expected]
    assert_tables_match(actual, pa.Table.from_pylist(rows, actual.schema))


def column(df: DataFrame, name: str, order_by: str = "date") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def get_latest_version(spark: SparkSession, root: Path) -> Version:
    return VersionedFolder(spark, str(root)).latest()


def list_latest_files(spark: SparkSession, root: Path, pattern: str) -> list[Path]:
    """List the files matching ``pattern`` in the latest version under ``root``."""
    return sorted(
        Path(get_latest_version(spark, root).path.removeprefix("file:")).glob(pattern)
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
