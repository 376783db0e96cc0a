"""Small corpora for tests. All texts are synthetic, and many rows are deliberate edge cases."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "place version key row first size count part stretch score spans found a.b".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(text: str | None) -> frozenset[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def generate_text(rng: Random, num_words: int, vocab_size: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(3)}"]
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    padded_rows = [(*row, *[None] * (4 - len(row)), len(row[1] or "")) for row in rows]
    df = spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, num_partitions), SCHEMA
    )
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, null and duplicate IDs, and duplicate rows."""
    rng = Random(0)
    text_a = generate_text(rng, 40)
    text_b = generate_text(rng, 40)
    long_text = generate_text(rng, 200_000)
    return [
        (-5, None),
        (1, ""),
        (2, " \t\r\n"),
        (3, text_a),
        (3, text_a),
        (4, text_b),
        (4, generate_text(rng, 40)),
        (None, text_b),
        (None, None),
        (5, long_text),
        (6, "x" * 300_000),
        (7, "Ünï çödé 😀　中文 \x00"),
        (2**62, f"{long_text} and a little more"),
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for an order-independent comparison that preserves duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_row_multiset(data_dir: str, sql: str) -> Counter:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return to_multiset(connection.sql(sql).fetchall())
