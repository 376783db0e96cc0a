"""Test field parsers, index arithmetic and text helpers. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricetide.functions import csv_text, fields
from pricetide.functions.arithmetic import log_ratio, round_index
from pricetide.functions.names import character_ngrams, fold_name
from pricetide.session import temporary_settings
from pricetide.sources.delivery import decode_gbk_files


def apply(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_fn(F.col("value"))).toArrow()[0].to_pylist()


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def check_cases(column_fn, cases: dict) -> None:
        with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
            assert (
                dict(zip(cases, apply(spark, column_fn, list(cases)), strict=True))
                == cases
            )

    return check_cases


def test_to_day_parses_three_formats_and_rejects_invalid_dates(check):
    valid = [
        "2026-03-04",
        "2026-3-4",
        "2026/3/4 9:05",
        "20260304",
        " 2026-03-04 23:59:59 ",
    ]
    invalid = [
        "2026-02-29",
        "2026-3/4",
        "2026-03-04 25:10",
        "2026-03-04 9",
        "2026-03",
        "0000-01-01",
    ]
    invalid += ["03.06.2026", "2026-03-04\n", "２０２６0304", "", None]
    check(
        fields.to_day, dict.fromkeys(valid, date(2026, 3, 4)) | dict.fromkeys(invalid)
    )


def test_to_price_accepts_only_plain_decimals(check):
    invalid = [
        "1,299.00",
        "￥35.90",
        "1e3",
        "5.",
        ".5",
        "NaN",
        "Infinity",
        "5d",
        "１２",
        "\t5",
        "",
    ]
    check(
        fields.to_price,
        {" 35.90 ": 35.9, "+7": 7.0, "-0.5": -0.5} | dict.fromkeys(invalid),
    )


def test_to_number_accepts_only_finite_values(check):
    check(
        fields.to_number,
        {"1e-3": 0.001, ".5": 0.5, "1e999": None, "nan": None, "0x1p3": None},
    )


def test_to_whole_number_allows_zero_fractional_part(check):
    check(fields.to_whole_number, {"11.0": 11, "-1": -1, "11.5": None, "9" * 20: None})


def test_to_id_accepts_up_to_eighteen_digits(check):
    invalid = ["9" * 19, " 7", "+7", "6.00E+11", ""]
    check(fields.to_id, {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid))


def test_null_if_missing_requires_exact_token_match(check):
    check(fields.null_if_missing, {"NA": None, "": None, "na": "na", " NA": " NA"})


def test_log_ratio_requires_two_positive_prices(check):
    check(
        lambda price: log_ratio(price, F.lit(2.0)), {4.0: log(2), 0.0: None, -4.0: None}
    )
    check(lambda base: log_ratio(F.lit(-4.0), base), {0.0: None, -2.0: None})


def test_rounding_matches_numpy_on_ties(spark):
    ties = [float(f"1.{step:04d}5") for step in range(1000)]
    assert apply(spark, round_index, ties) == np.round(ties, 4).tolist()


def test_rounding_tolerates_floating_point_error(spark):
    assert set(
        apply(spark, round_index, [1.00025 - 4e-16, 1.00025, 1.00025 + 4e-16])
    ) == {1.0002}


def test_csv_parsing_matches_csv_module(spark):
    rng = Random(1)
    tokens = ['"', '""', ",", "a", "价", "\n", "\r\n", "\\"]
    texts = ["".join(rng.choices(tokens, k=30)) for _ in range(500)]
    texts = [f"header\n{text}" for text in texts] + ["h\n" + 'a,"b""",' * 50_000]

    def parse_records(text):
        return F.transform(csv_text.extract_remaining_records(text), csv_text.fields)

    for text, records in zip(texts, apply(spark, parse_records, texts), strict=True):
        assert (
            records
            == [row for row in csv.reader(io.StringIO(text, newline="")) if row][1:]
        )


def test_gbk_decoding_matches_python_for_all_codes(spark):
    byte_sequences = [bytes([byte]) for byte in range(256)]
    byte_sequences += [
        bytes([lead, trail]) for lead in range(128, 256) for trail in range(256)
    ]
    decoded = decode_gbk_files(
        spark.createDataFrame(pa.table({"file_bytes": byte_sequences}))
    )
    for row in decoded.toArrow().to_pylist():
        expected = row["file_bytes"].decode("gbk", errors="replace")
        assert row["valid"] == ("\ufffd" not in expected)
        assert not row["valid"] or row["text"] == expected


def test_fold_name_normalizes_width_and_case(spark):
    assert apply(spark, fold_name, ["ＡＢ Ｃ２代", "É", None]) == [
        "ab c2代",
        "é",
        None,
    ]


def test_character_ngrams_use_code_points(spark):
    ngrams = apply(
        spark, lambda text: character_ngrams(text, 3), ["a😀b😀", "😀😀", "aaaa"]
    )
    assert ngrams == [["a😀b", "😀b😀"], [], ["aaa"]]
