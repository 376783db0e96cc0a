"""CSV exports for downstream tools and external tables over them. Values round-trip unchanged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricetide.functions import gbk
from pricetide.functions.fields import DATE_FORMAT, format_plain_decimal
from pricetide.sources.storage import observe_metrics

# Multiline CSV files are not splittable on read, so cap the size of each file.
ROWS_PER_FILE = 1_000_000

UTF8_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "multiLine": "true",
    "dateFormat": DATE_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
GBK_CSV = {**UTF8_CSV, "encoding": gbk.ENCODING, "lineSep": "\r\n"}

# Maps column names to the standard taxonomy CSV header, in output order.
TAXONOMY_HEADER = {
    "code": "分类代码",
    "name": "分类名称",
    "unit": "计量单位",
    "required": "必需规格数",
    "level": "层级",
    "parent_code": "父级代码",
}
TAXONOMY_SCHEMA = "code string, name string, unit string, required bigint, level int, parent_code string"


def write_clean_csv(rows: DataFrame, path: str) -> int:
    """Write UTF-8 CSV files with a byte-order mark and a header, and return the row count."""
    first_col = rows.columns[0]
    double_cols = {
        name: format_plain_decimal(F.col(name))
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    output_df = rows.withColumns(double_cols).withColumnRenamed(
        first_col, gbk.BYTE_ORDER_MARK + first_col
    )
    output_df, observation = observe_metrics(output_df, rows=F.count("*"))
    output_df.write.options(**UTF8_CSV, maxRecordsPerFile=ROWS_PER_FILE).csv(path)
    return observation.get["rows"]


def write_taxonomy_csv(entries: DataFrame, path: str) -> None:
    """Write taxonomy entries as GBK CSV files. Nulls and empty strings become empty fields."""
    gbk.enable_charset(entries.sparkSession)
    text_cols = {
        name: F.nullif(gbk.replace_unencodable(F.col(name)), F.lit(""))
        for name in ("name", "unit")
    }
    output_df = (
        entries.withColumns(text_cols)
        .select(*TAXONOMY_HEADER)
        .toDF(*TAXONOMY_HEADER.values())
    )
    output_df.write.options(**GBK_CSV, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: str,
    path: str,
    options: Mapping[str, str] = UTF8_CSV,
) -> DataFrame:
    """Create or replace the external table ``name`` over the CSV files at ``path``."""
    if spark.catalog.tableExists(name):
        # Only external tables are safe to drop: dropping a managed table deletes its data files.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    return spark.catalog.createTable(
        name, path, "csv", StructType.fromDDL(schema), **options
    )
