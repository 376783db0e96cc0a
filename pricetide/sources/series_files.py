"""Read and write index series as CSV files with a header and ``date,cpi`` rows sorted by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from pricetide.functions.fields import DATE_FORMAT, to_iso_day, to_number
from pricetide.operators.frames import split_lines_in_blocks, with_costly_columns
from pricetide.operators.series import drop_null_index, order_by_date

SERIES_SCHEMA = StructType(
    [StructField("date", DateType()), StructField("cpi", DoubleType())]
)
LINES_PER_BLOCK = 8192

_LINE_END = r"\r?\n|\r\z"
_PARSERS = {DateType(): to_iso_day, DoubleType(): to_number}


def write_index_series(series: DataFrame, path: str, column: str = "cpi") -> None:
    """Write one column of a daily series to a single CSV file, with nulls as empty fields."""
    sorted_df = order_by_date(series.select("date", F.col(column).alias("cpi")))
    sorted_df.write.csv(path, header=True, dateFormat=DATE_FORMAT)


def load_index_series(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved series in date order. Columns are matched by position, not by header name."""
    return order_by_date(
        spark.read.csv(path, SERIES_SCHEMA, header=True, dateFormat=DATE_FORMAT)
    )


def _parse_series_lines(lines: DataFrame) -> DataFrame:
    fields_df = lines.filter("line_no > 1").withColumn("fields", F.split("line", ","))
    typed_cols = {
        field.name: _PARSERS[field.dataType](F.get("fields", i))
        for i, field in enumerate(SERIES_SCHEMA)
    }
    parsed_df = with_costly_columns(fields_df, **typed_cols).select(
        "series_id", "line_no", *typed_cols
    )
    return drop_null_index(parsed_df)


def parse_index_series(
    files: DataFrame, block_size: int = LINES_PER_BLOCK
) -> DataFrame:
    """Parse ``(series_id, csv_text)`` files into typed rows, splitting large files across tasks.

    Skips the header and any line that lacks a valid date or a finite number.
    """
    return _parse_series_lines(
        split_lines_in_blocks(files, "series_id", "csv_text", block_size, _LINE_END)
    )
