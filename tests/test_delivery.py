"""Test the GBK file delivery jobs against a pure Python reference implementation.

All files written here are synthetic, and some are intentionally corrupted.
"""

from __future__ import annotations

import codecs
import csv
import re
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricetide.functions.fields import to_price
from pricetide.operators.delivery import PRICE_COLUMNS
from pricetide.plans import delivery, loading
from pricetide.plans.revisions_sql import APPEND_INDEX_DAYS
from pricetide.sources import csv_tables
from pricetide.sources.csv_tables import register_external_table
from pricetide.sources.delivery import (
    PRICE_FILES,
    PRODUCT_FILES,
    filter_data_lines,
    read_delivery_files,
)
from pricetide.sources.files import CHUNK_BYTES, list_files, unpack_files
from pricetide.sources.tables import scan_table
from pricetide.streaming.ingest import FileIngestJob
from tests import by_hand
from tests.by_hand import integer_id
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    list_latest_files,
    get_latest_version,
)
from tests.datasets import PRICE_HEADER, encode_gbk_csv, read_rows, write_tables


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_saved_csv(files: list[Path]) -> list[dict[str, str]]:
    rows = []
    for path in files:
        assert path.read_bytes().startswith(codecs.BOM_UTF8)
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def write_price_file(delivery_dir: Path, name: str, *product_ids: int) -> None:
    (delivery_dir / "daily_price").mkdir(parents=True, exist_ok=True)
    rows = [[product_id, 1, "苹果", 2.5, "2026/1/2"] for product_id in product_ids]
    (delivery_dir / "daily_price" / name).write_bytes(
        encode_gbk_csv([PRICE_HEADER, *rows])
    )


def assert_rejects_quarantined(ingest: FileIngestJob, data_dir: str) -> None:
    files = by_hand.load_delivery_files(data_dir)
    expected = [
        (*row[:2], files[row[0]]) for row in by_hand.ledger(data_dir) if "bad" in row[1]
    ]
    rejects = ingest.rejected().collect()
    actual = [
        (*row[:2], Path(row.copy.removeprefix("file:")).read_bytes()) for row in rejects
    ]
    assert sorted(actual) == expected


def test_price_files_are_cleaned_saved_and_reported(spark, on_all_tables, tmp_path):
    def check(data_dir: str) -> None:
        output = tmp_path / Path(data_dir).name
        expected = by_hand.prices(data_dir)
        assert_rows(
            delivery.clean_price_files(spark, data_dir, output=str(output)), expected
        )

        root = output / "clean_price_files"
        saved_rows = read_saved_csv(list_latest_files(spark, root, "prices/*.csv"))
        expected_csv_rows = [
            ["" if value is None else str(value) for value in row] for row in expected
        ]
        for row in saved_rows:
            row["price"] = str(float(row["price"]))
        assert sorted(list(row.values()) for row in saved_rows) == sorted(
            expected_csv_rows
        )

        expected_rejects = {
            row[:2] for row in by_hand.ledger(data_dir) if row[1].startswith("bad")
        }
        saved_rejects = read_saved_csv(
            list_latest_files(spark, root, "rejected_files/*.csv")
        )
        assert {tuple(row.values()) for row in saved_rejects} == expected_rejects
        expected_counts = {
            "rows": len(expected),
            "rejected_files": len(expected_rejects),
        }
        assert get_latest_version(spark, root).notes == expected_counts

    on_all_tables(check)


def test_missing_category_values_default_to_minus_one(spark, on_all_tables):
    def check(data_dir: str) -> None:
        assert_rows(
            delivery.clean_category_file(spark, data_dir),
            by_hand.load_categories(data_dir),
        )

    on_all_tables(check)


def test_missing_category_columns_default_to_minus_one(spark, tmp_path):
    (tmp_path / "categories.csv").write_bytes(
        encode_gbk_csv([["parent", "category_id"], ["11.0", "007"]])
    )
    output = tmp_path / "out"
    cleaned = delivery.clean_category_file(
        spark, "", delivery=str(tmp_path), output=str(output)
    )
    assert_rows(cleaned, [("007", "-1", -1, -1, 11)])
    (saved_row,) = read_saved_csv(
        list_latest_files(spark, output / "clean_categories", "*.csv")
    )
    assert list(saved_row.values()) == ["007", "-1", "-1.0000", "-1", "11"]


@pytest.mark.parametrize("piece_bytes", [7, 100])
def test_chunking_never_splits_quoted_fields(spark, tmp_path, piece_bytes):
    rng = Random(4)
    columns = PRODUCT_FILES.schema.names
    (tmp_path / "products").mkdir()
    expected = []
    for file_index in range(10):
        tokens = rng.choices(
            ['"', '"', ",", ",", "a", "乗", "\n", "\r\n", "\r"], k=40 * file_index**2
        )
        content = "".join([f'"two\nlines",{",".join(columns)}\n', *tokens]).encode(
            "gbk"
        )
        (tmp_path / f"products/{file_index}.csv").write_bytes(content)
        expected += by_hand.parse_csv_file(content, columns)[1]

    lines = filter_data_lines(
        read_delivery_files(
            list_files(spark, str(tmp_path)), PRODUCT_FILES, piece_bytes
        )
    )
    sorted_rows = sorted(
        lines.fillna("").collect(), key=lambda row: (row.file_path, row.record_no)
    )
    assert [[row[name] for name in columns] for row in sorted_rows] == expected
    assert f"LessThanOrEqual(length,{piece_bytes})" in get_query_plan(lines)


def test_small_files_are_read_in_one_pass_from_materialized_listing(spark, tmp_path):
    write_price_file(tmp_path, "a.csv", 1)
    lines = read_delivery_files(
        list_files(spark, str(tmp_path), ["daily_price"]), PRICE_FILES
    )
    write_price_file(tmp_path, "later.csv", 2)
    plan_nodes = re.findall(
        r"^\(\d+\) (Scan|Exchange|MapInArrow)", get_query_plan(lines), re.MULTILINE
    )
    assert plan_nodes == ["Scan", "Exchange", "MapInArrow"]
    assert_rows(lines.select("product_id"), [("1",)])


def test_files_with_special_names_are_not_skipped_or_renamed(spark, tmp_path):
    names = ["_a.csv", ".b.csv", "c:1.csv", "d%25.csv", "e 09:05 [*].csv"]
    for product_id, name in enumerate(names):
        write_price_file(tmp_path / "in", name, product_id)
    options = {"delivery": str(tmp_path / "in"), "output": str(tmp_path)}

    prices = delivery.clean_price_files(spark, "", **options)
    assert_rows(prices.select("product_id"), [(n,) for n in "01234"])
    for job, status in [
        (delivery.incremental_file_ingest, "loaded"),
        (delivery.transcode_files, "converted"),
    ]:
        file_statuses = job(spark, "", **options).select("file_path", "status")
        assert_rows(file_statuses, [(f"daily_price/{name}", status) for name in names])
    copies = list_latest_files(spark, tmp_path / "utf8_files", "files/daily_price/*")
    assert {copy.name for copy in copies} == {f"utf8_{name}" for name in names}


def test_csv_writer_uses_plain_decimals_and_limits_rows_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_tables, "ROWS_PER_FILE", 4)
    prices = [
        (value,)
        for value in (1.2e7, 5e-4, 1e7, 12345678.9, 1.25e-30, 1e300, 2.5, -3e-5)
    ]
    prices_df = spark.createDataFrame(prices, "price double").coalesce(1)
    csv_tables.write_clean_csv(prices_df, str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/*.csv"))) == 2
    saved_df = spark.read.csv(str(tmp_path / "out"), "price string", header=True)
    assert sorted(
        map(tuple, saved_df.select(to_price(F.col("price"))).collect())
    ) == sorted(prices)


def test_chunked_files_are_loaded_or_rejected_atomically(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    ingest = FileIngestJob(spark, str(tmp_path / "out"), piece_bytes=500)
    unpack_files(scan_table(spark, odd_dir, "source_files"), str(input_dir))
    ingest.run(list_files(spark, str(input_dir), unpacked=True), max_batch_bytes=50_000)
    assert len(ingest.tables.folder.numbers()) > 1
    assert_rows(ingest.ledger(), by_hand.ledger(odd_dir))
    assert_rows(ingest.prices().select(PRICE_COLUMNS), by_hand.prices(odd_dir))
    assert_rejects_quarantined(ingest, odd_dir)


def test_missing_delivery_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        delivery.clean_price_files(spark, "", delivery=str(tmp_path / "absent"))


def test_transcoding_is_lossless(spark, on_all_tables):
    def expected_manifest_row(path: str, content: bytes) -> tuple:
        try:
            text = content.decode("gbk")
        except UnicodeDecodeError:
            return path, "invalid", len(content), None, None, None
        utf8_bytes = text.encode("utf-8-sig")
        return (
            path,
            "converted",
            len(content),
            len(text),
            len(utf8_bytes),
            sha256(utf8_bytes).hexdigest(),
        )

    def check(data_dir: str) -> None:
        files = by_hand.load_delivery_files(data_dir).items()
        assert_rows(
            delivery.transcode_files(spark, data_dir),
            [expected_manifest_row(*file) for file in files],
        )

    on_all_tables(check)


def test_transcoding_writes_prefixed_copies_without_modifying_source(spark, tmp_path):
    write_price_file(tmp_path / "in", "a.csv", 1)
    (tmp_path / "in" / "broken.txt").write_bytes(b"\xff")
    (tmp_path / "in" / "empty.txt").touch()
    original = (tmp_path / "in/daily_price/a.csv").read_bytes()
    delivery.transcode_files(
        spark, "", delivery=str(tmp_path / "in"), output=str(tmp_path)
    )

    price_copy, empty_copy = list_latest_files(
        spark, tmp_path / "utf8_files", "files/**/*.*"
    )
    assert (empty_copy.name, empty_copy.read_bytes()) == (
        "utf8_empty.txt",
        codecs.BOM_UTF8,
    )
    assert price_copy.match("files/daily_price/utf8_a.csv")
    assert price_copy.read_bytes().decode("utf-8-sig").encode("gbk") == original
    assert (tmp_path / "in/daily_price/a.csv").read_bytes() == original


def test_chunked_files_are_transcoded_or_rejected_atomically(spark, tmp_path):
    # The single-byte prefix makes every chunk boundary split a two-byte character.
    text = "x" + "价" * CHUNK_BYTES
    (tmp_path / "long.txt").write_bytes(text.encode("gbk"))
    (tmp_path / "cut.txt").write_bytes(text.encode("gbk")[:-1])
    manifest = delivery.transcode_files(spark, "", delivery=str(tmp_path))
    digest = sha256(text.encode("utf-8-sig")).hexdigest()
    expected = [("long.txt", len(text), digest), ("cut.txt", None, None)]
    assert_rows(manifest.select("file_path", "characters", "utf8_sha256"), expected)


def expected_reconciliation(data_dir: str) -> list[tuple]:
    prices = by_hand.prices(data_dir)
    category_ids = [row[0] for row in by_hand.load_categories(data_dir)]
    product_category_ids = [row[1] for row in by_hand.load_products(data_dir)]
    rows = []
    for key in {*category_ids, *product_category_ids, *(row[1] for row in prices)}:
        amounts, dates = ([row[n] for row in prices if row[1] == key] for n in (3, 4))
        aggregates = (
            (sum(amounts), min(dates), max(dates)) if dates else (None, None, None)
        )
        rows.append(
            (
                key,
                category_ids.count(key),
                product_category_ids.count(key),
                len(dates),
                *aggregates,
            )
        )
    return rows


def test_published_tables_round_trip(spark, data_dir):
    assert_rows(
        delivery.publish_tables(spark, data_dir), expected_reconciliation(data_dir)
    )
    assert_rows(
        spark.table("published_prices").select(PRICE_COLUMNS), by_hand.prices(data_dir)
    )


def test_publish_replaces_tables_only_after_commit(spark, tmp_path, stop_before_commit):
    def publish() -> None:
        delivery.publish_tables(
            spark, "", delivery=str(tmp_path / "in"), output=str(tmp_path)
        )

    write_price_file(tmp_path / "in", "a.csv", 1)
    publish()
    write_price_file(tmp_path / "in", "b.csv", 2)
    stop_before_commit("published_tables")
    with pytest.raises(InterruptedError):
        publish()
    assert_rows(spark.sql("SELECT product_id FROM published_prices"), [("1",)])
    publish()
    assert_rows(spark.sql("SELECT product_id FROM published_prices"), [("1",), ("2",)])


def test_products_can_be_loaded_from_single_file(spark, empty_dir, tmp_path):
    (tmp_path / "products.csv").write_bytes(
        encode_gbk_csv([["category_id", "product_id"], [1, "007"]])
    )
    delivery.publish_tables(spark, "", delivery=str(tmp_path))
    assert_rows(spark.table("published_products"), [("007", "1", None)])
    merged = loading.upsert_products(spark, empty_dir, delivery=str(tmp_path))
    assert_rows(merged, [(7, 1, None, "inserted")])


def test_delivery_is_reconciled_per_product(spark, odd_dir, empty_dir, tmp_path):
    product_statuses = delivery.reconcile_delivery(spark, odd_dir, output=str(tmp_path))
    assert_rows(product_statuses, by_hand.expected_product_statuses(odd_dir))
    rows = by_hand.prices(odd_dir) + by_hand.load_products(odd_dir)
    metadata = get_latest_version(spark, tmp_path / "delivery_check").notes
    assert metadata["lines_without_id"] == sum(
        integer_id(row[0]) is None for row in rows
    )
    assert metadata["rejected_files"] == 6
    with pytest.raises(FileNotFoundError, match="products.csv"):
        delivery.reconcile_delivery(spark, empty_dir)


def test_managed_table_is_never_replaced(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, "precious", "id bigint", str(tmp_path))
    assert spark.table("precious").count() == 3


def write_delivery_as_tables(data_dir: str, output_dir: Path) -> str:
    """Write a delivery as the input tables for the index SQL, storing prices as doubles."""
    leaves = [
        (integer_id(row[0]), row[2])
        for row in by_hand.load_categories(data_dir)
        if row[3] == 3
    ]
    write_tables(
        output_dir,
        categories=[
            (key, "", None if weight == -1 else weight, 3, None)
            for key, weight in leaves
        ],
        products=[
            (*map(integer_id, row[:2]), None, None)
            for row in by_hand.load_products(data_dir)
        ],
    )
    prices = by_hand.prices(data_dir)
    columns = {
        "row_id": pa.array(range(len(prices)), pa.int64()),
        "product_id": pa.array([integer_id(row[0]) for row in prices], pa.int64()),
        "price": pa.array([row[3] for row in prices], pa.float64()),
        "sales_volume": pa.nulls(len(prices), pa.int32()),
        "price_date": pa.array([row[4] for row in prices], pa.date32()),
    }
    pq.write_table(pa.table(columns), output_dir / "prices.parquet")
    return str(output_dir)


def test_index_from_files_matches_index_from_tables(spark, data_dir, tmp_path):
    series = delivery.files_to_index(spark, data_dir)
    assert_matches_sql(
        series, write_delivery_as_tables(data_dir, tmp_path), APPEND_INDEX_DAYS
    )


def test_pipeline_resumes_after_completed_stages(
    spark, small_dir, tmp_path, stop_before_commit
):
    for stage in ("tables", "indices", "series"):
        stop_before_commit(f"/{stage}/_commits")
        with pytest.raises(InterruptedError):
            delivery.files_to_index(spark, small_dir, output=str(tmp_path))
    series = delivery.files_to_index(spark, small_dir, output=str(tmp_path))

    assert_matches_sql(
        series,
        write_delivery_as_tables(small_dir, tmp_path / "stored"),
        APPEND_INDEX_DAYS,
    )
    (stage_root,) = tmp_path.glob("files_to_index/*/*/series")
    assert len(list_latest_files(spark, stage_root, "*/*.csv")) == 3
    for stage in ("tables", "*/indices"):
        assert len(list(tmp_path.glob(f"files_to_index/*/{stage}/v*"))) == 2


def test_pipeline_requires_products_and_detects_input_changes(spark, tmp_path, caplog):
    def compute_fixed_cpi() -> list[float]:
        series = delivery.files_to_index(
            spark, "", delivery=str(input_dir), output=str(tmp_path)
        )
        return [
            row.fixed_cpi for row in sorted(series.dropna(subset="fixed_cpi").collect())
        ]

    def write_input_file(name: str, *rows: list) -> None:
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(encode_gbk_csv(rows))

    input_dir = tmp_path / "in"
    write_input_file(
        "categories.csv", ["category_id", "weight", "hierarchy"], [1, 0.5, 3]
    )
    write_input_file(
        "daily_price/first.csv", PRICE_HEADER, [7, 1, "", 10, "2025-05-17"]
    )
    with pytest.raises(ValueError, match="no product"):
        compute_fixed_cpi()
    write_input_file("products.csv", ["product_id", "category_id"], [7, 1])
    assert compute_fixed_cpi() == [0.5]
    assert "sum to 0.5000, not 1" in caplog.text
    write_input_file(
        "daily_price/second.csv", PRICE_HEADER, [7, 1, "", 12, "2025-05-18"]
    )
    assert compute_fixed_cpi() == [0.5, 0.6]


def test_ingest_writes_ledger_and_loads_all_valid_rows(spark, on_all_tables, tmp_path):
    def check(data_dir: str) -> None:
        output = tmp_path / Path(data_dir).name
        ledger = delivery.incremental_file_ingest(spark, data_dir, output=str(output))
        assert_rows(ledger, by_hand.ledger(data_dir))

        ingest = FileIngestJob(spark, f"{output}/file_ingest")
        assert_rows(ingest.prices().select(PRICE_COLUMNS), by_hand.prices(data_dir))
        assert_rejects_quarantined(ingest, data_dir)

    on_all_tables(check)


def test_ingest_loads_files_exactly_once_across_restarts(
    spark, tmp_path, stop_before_commit
):
    input_dir = tmp_path / "inbox"
    ingest = FileIngestJob(spark, str(tmp_path / "out"))
    write_price_file(input_dir, "a.csv", 1, 2)
    ingest.run(list_files(spark, str(input_dir)))
    write_price_file(input_dir, "b.csv", 3)
    stop_before_commit("batches")
    with pytest.raises(InterruptedError, match="stopped by the test"):
        ingest.run(list_files(spark, str(input_dir)))
    assert ingest.prices().count() == 2
    write_price_file(input_dir, "c.csv", 4)
    ingest.run(list_files(spark, str(input_dir)))
    ingest.run(list_files(spark, str(input_dir)))
    assert_rows(ingest.prices().select("product_id"), [(n,) for n in "1234"])


def expected_merged_products(data_dir: str) -> list[tuple]:
    existing = {}
    for product_id, category_id, name, _ in read_rows(data_dir, "products"):
        candidates = [existing.get(product_id, (None, None)), (category_id, name)]
        existing[product_id] = min(
            candidates, key=lambda row: [(v is None, v) for v in row]
        )
    updates = {
        integer_id(product_id): (integer_id(category_id), name or None)
        for product_id, category_id, name in by_hand.load_products(data_dir)
    }
    updates.pop(None, None)

    def get_upsert_action(key: int, values: tuple) -> str:
        if key not in existing:
            return "inserted"
        return "unchanged" if existing[key] == values else "updated"

    return [
        (key, *values, get_upsert_action(key, values))
        for key, values in (existing | updates).items()
    ]


def test_upsert_products_keeps_last_record_per_product(spark, on_all_tables):
    def check(data_dir: str) -> None:
        assert_rows(
            loading.upsert_products(spark, data_dir), expected_merged_products(data_dir)
        )

    on_all_tables(check)


def test_upsert_products_is_idempotent(spark, odd_dir, tmp_path):
    loading.upsert_products(spark, odd_dir, output=str(tmp_path))
    rerun_result = loading.upsert_products(spark, odd_dir, output=str(tmp_path))
    assert_rows(
        rerun_result,
        [(*row[:3], "unchanged") for row in expected_merged_products(odd_dir)],
    )
