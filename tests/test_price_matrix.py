"""Test that the wide rows of the price matrix are built in partitions of bounded size."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from pricetide.plans import panel, panel_sql
from tests.comparing import assert_matches_sql
from tests.datasets import START, write_tables


def test_partition_size_stays_bounded_for_large_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pricetide.operators.panel.MATRIX_CELLS_PER_TASK", 100)
    prices = [(n, START, n, 1, None, Decimal(n), 1) for n in range(4000)]
    data_dir = write_tables(tmp_path, prices=prices)
    matrix = panel.price_matrix(spark, data_dir)

    partition_sizes = matrix.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 150
    assert_matches_sql(matrix, data_dir, panel_sql.PRICE_MATRIX)
