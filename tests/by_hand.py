"""Slow, pure Python reference parsers for delivery files, used to verify the file ingestion jobs."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

from tests.datasets import PRICE_HEADER, START, read_rows


def load_delivery_files(data_dir: str, pattern: str = ".*") -> dict[str, bytes]:
    files = sorted(
        (path, content) for path, _, content in read_rows(data_dir, "source_files")
    )
    return {path: content for path, content in files if re.fullmatch(pattern, path)}


def parse_csv_file(content: bytes, columns: list[str]) -> tuple[str, list[list[str]]]:
    """Return a GBK CSV file's load status and its data rows, with fields in ``columns`` order."""
    try:
        text = content.decode("gbk")
    except UnicodeDecodeError:
        return "bad_encoding", []
    reader = csv.DictReader(io.StringIO(text, newline=""), restval="")
    if not set(columns) <= set(reader.fieldnames or []):
        return "bad_header", []
    return "loaded", [[record[name] for name in columns] for record in reader]


def iter_data_lines(
    data_dir: str, pattern: str, columns: list[str]
) -> Iterator[list[str]]:
    for content in load_delivery_files(data_dir, pattern).values():
        yield from parse_csv_file(content, columns)[1]


def normalize_null(text: str) -> str | None:
    return None if text in ("", "NA", "N/A", "NULL", "NaN") else text


def integer_id(text: str | None) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def parse_date(text: str) -> date | None:
    time_pattern = r"(?: (\d\d?):(\d\d?)(?::(\d\d?))?)?"
    delimited_patterns = [
        rf"(\d{{4}}){sep}(\d\d?){sep}(\d\d?){time_pattern}" for sep in "-/"
    ]
    for pattern in (r"(\d{4})(\d\d)(\d\d)", *delimited_patterns):
        if match := re.fullmatch(pattern, text.strip(" "), re.ASCII):
            try:
                return datetime(*map(int, match.groups("0"))).date()
            except ValueError:
                return None
    return None


def clean_price_lines(lines) -> list[tuple]:
    return [
        (
            product_id,
            category_id,
            normalize_null(name),
            float(price),
            parse_date(change_date),
        )
        for product_id, category_id, name, price, change_date in lines
        if normalize_null(product_id)
        and normalize_null(category_id)
        and parse_date(change_date)
        if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", price) and float(price) > 0
    ]


def prices(data_dir: str) -> list[tuple]:
    return clean_price_lines(
        iter_data_lines(data_dir, r"daily_price/[^/]*\.csv", PRICE_HEADER)
    )


def load_products(data_dir: str) -> list[list[str]]:
    return list(
        iter_data_lines(
            data_dir, r"products/[^/]*\.csv", ["product_id", "category_id", "name"]
        )
    )


def _parse_number(text: str, is_valid) -> Decimal:
    try:
        return Decimal(text) if is_valid(Decimal(text)) else Decimal(-1)
    except InvalidOperation:
        return Decimal(-1)


def load_categories(data_dir: str) -> list[tuple]:
    columns = ["category_id", "name", "weight", "hierarchy", "parent"]
    lines = iter_data_lines(data_dir, r"categories\.csv", columns)
    return [
        (
            normalize_null(category_id) or "-1",
            normalize_null(name) or "-1",
            _parse_number(weight, lambda value: abs(value) < 10_000),
            *(
                int(_parse_number(text, lambda value: value % 1 == 0))
                for text in integer_fields
            ),
        )
        for category_id, name, weight, *integer_fields in lines
    ]


def ledger(data_dir: str) -> Iterator[tuple]:
    for path, content in load_delivery_files(data_dir).items():
        is_price_file = re.fullmatch(r"daily_price/[^/]*\.csv", path)
        status, lines = (
            parse_csv_file(content, PRICE_HEADER) if is_price_file else ("ignored", [])
        )
        dates = [row[-1] for row in clean_price_lines(lines)]
        yield path, status, len(lines), len(dates), min(dates, default=None), max(
            dates, default=None
        )


def expected_product_statuses(data_dir: str) -> Iterator[tuple]:
    leaf_ids = {
        integer_id(row[0]) for row in load_categories(data_dir) if row[3] == 3
    } - {None}
    listings = [(*map(integer_id, row[:2]),) for row in load_products(data_dir)]
    quotes = [(*map(integer_id, row[:2]), row[-1]) for row in prices(data_dir)]
    for product_id in {row[0] for row in listings + quotes} - {None}:
        category_ids = [row[1] for row in listings if row[0] == product_id]
        product_quotes = [row for row in quotes if row[0] == product_id]
        checks = {
            "unlisted": not category_ids,
            "no_leaf": leaf_ids.isdisjoint(category_ids),
            "unpriced": not product_quotes,
            "no_base_price": all(row[2] != START for row in product_quotes),
            "ok": True,
        }
        mismatches = sum(
            row[1] is None or row[1] not in category_ids for row in product_quotes
        )
        yield product_id, len(category_ids), len(product_quotes), mismatches, next(
            filter(checks.get, checks)
        )
