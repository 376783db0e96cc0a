"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from pricetide import build_session
from pricetide.session import run_concurrently
from pricetide.sources import storage
from tests.datasets import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("session")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")


@pytest.fixture(scope="session")
def small_dir(data_root: str) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root: str) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def dirty_dir(data_root: str) -> str:
    """Return the directory of sample tables with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(data_dir := f"{data_root}/odd"):
        pytest.skip("the sample data have no folder odd")
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_all_tables(
    spark, small_dir, odd_dir, empty_dir
) -> Callable[[Callable[[str], None]], None]:
    """Run a check on the small, edge-case and empty datasets, concurrently to save time."""

    def run_check(check: Callable[[str], None], data_dir: str) -> None:
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    def run_all(check: Callable[[str], None]) -> None:
        run_concurrently(
            spark,
            *(partial(run_check, check, d) for d in (small_dir, odd_dir, empty_dir)),
        )

    return run_all


@pytest.fixture
def stop_before_commit(monkeypatch) -> Callable[[str], None]:
    """Inject a one-time failure after a job writes its data, just before it creates a commit record.

    The commit record is selected by a regex search on its path.
    """
    original_create_text = storage.create_text

    def inject_failure(pattern: str) -> None:
        def create_or_fail(spark: SparkSession, path: str, text: str) -> None:
            if re.search(pattern, path):
                monkeypatch.setattr(storage, "create_text", original_create_text)
                raise InterruptedError("stopped by the test")
            original_create_text(spark, path, text)

        monkeypatch.setattr(storage, "create_text", create_or_fail)

    return inject_failure
