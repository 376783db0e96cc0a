"""Tests for extracting and publishing taxonomy entries."""

from __future__ import annotations

import pytest

from pricetide.operators.taxonomy import ENTRY_COLUMNS, extract_taxonomy
from pricetide.plans import taxonomy
from pricetide.plans.taxonomy_sql import EXTRACT_TAXONOMY
from pricetide.sources.tables import scan_table
from tests.comparing import assert_matches_sql, assert_rows, run_sql, list_latest_files

# Synthetic test data, not a real classification.
DOCUMENT = """总指数  1100000000
食品  11010000
续表  11019900

粮食  1101010000
大米(3)\u3000\u3000千克\u3000\u300011010101
注：无代码
衣着  11020000
衬衫(٢)  件  11020101
长袖(１２)  件  1102010101"""


@pytest.mark.parametrize("block_size", [1, 1000])
def test_extracts_entry_fields_and_parent_codes(spark, block_size):
    docs_df = spark.createDataFrame([(1, DOCUMENT)], "doc_id bigint, doc_text string")
    assert_rows(
        extract_taxonomy(docs_df, block_size).drop("doc_id"),
        [
            (1, "1100000000", "总指数", "1100000000", 0, 1, None),
            (2, "1101000000", "食品", "11010000", 0, 2, "1100000000"),
            (5, "1101010000", "粮食", "1101010000", 0, 3, "1101000000"),
            (6, "1101010100", "大米", "千克", 3, 4, "1101010000"),
            (8, "1102000000", "衣着", "11020000", 0, 2, "1100000000"),
            # A level is skipped here, and the entry must not attach to the earlier branch.
            (9, "1102010100", "衬衫", "件", 2, 4, None),
            (10, "1102010101", "长袖", "件", 12, 5, "1102010100"),
        ],
    )


def test_splitting_documents_into_blocks_does_not_change_result(spark, odd_dir):
    docs_df = scan_table(spark, odd_dir, "taxonomy_docs").drop("scheme_id")
    assert_matches_sql(
        extract_taxonomy(docs_df, block_size=3), odd_dir, EXTRACT_TAXONOMY
    )


def in_gbk(value):
    return (
        value.encode("gbk", "replace").decode("gbk")
        if isinstance(value, str)
        else value
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_published_table_matches_extracted_entries(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    published_df = taxonomy.publish_taxonomy(spark, data_dir, output=str(tmp_path))
    entries = run_sql(data_dir, EXTRACT_TAXONOMY).select(ENTRY_COLUMNS).to_pylist()
    assert_rows(published_df, [tuple(map(in_gbk, entry.values())) for entry in entries])
    assert spark.table("taxonomy").count() == len(entries)

    for file in list_latest_files(spark, tmp_path / "taxonomy", "*.csv"):
        text = file.read_bytes().decode("gbk")
        assert text.startswith(
            "分类代码,分类名称,计量单位,必需规格数,层级,父级代码\r\n"
        )
        assert text.count("\n") == text.count("\r\n")
