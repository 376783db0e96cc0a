"""Corpus jobs over a data directory. Each applies one operator to the full ``documents`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.decontamination import build_contamination_report
from pricetide.llm.exact_dedup import find_exact_duplicates
from pricetide.llm.frames import broadcast_if_small, read_table
from pricetide.llm.identifiers import IDENTIFIER_TYPES
from pricetide.llm.importance import fit_importance_model, resample
from pricetide.llm.jaccard_join import find_near_duplicate_groups
from pricetide.llm.language_id import fit_language_model
from pricetide.llm.mixing import mix_sources
from pricetide.llm.sanitization import sanitize
from pricetide.llm.substring_dedup import remove_repeated_spans
from pricetide.llm.token_shards import read_token_shards, write_token_shards
from pricetide.llm.tokenizing import Vocabulary
from pricetide.sources.storage import generate_unique_path

SOURCE_WEIGHTS = (5, 2, 1)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ``benchmark`` items each document contains."""
    docs, benchmark_df = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark_df)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin weights 5, 2 and 1, and count the words sampled per document."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).report()


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents resembling the positive examples in ``labels``, at the positive rate.

    A document is positive if all its non-null quality labels are 1. Without labels, all documents
    are selected.
    """
    docs, labels_df = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    quality_df = (
        labels_df.groupBy("doc_id").agg(F.min("quality").alias("quality")).dropna()
    )
    positive_rate = quality_df.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    positive_ids_df = broadcast_if_small(
        quality_df.filter("quality = 1").select("doc_id")
    )
    model = fit_importance_model(docs.join(positive_ids_df, "doc_id", "semi"), docs)
    return resample(docs, model, round(positive_rate * docs.count()))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of 20 or more words, and hash the remaining text."""
    cleaned_df = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def token_output(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents as range-coded token shards, then read back a summary of each."""
    output_dir = output or generate_unique_path(spark, "token-shards")
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(docs, output_dir, Vocabulary.from_file(tokenizer))
    return read_token_shards(spark, output_dir, with_ids=False)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with one of four folds held out, then predict the language of every document.

    Rows with a null id belong to neither the training set nor the holdout set.
    """
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    prediction = fit_language_model(docs.filter(fold != 2), calibrate=False).predict()
    return docs.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"], span["end"])

    return F.array_join(F.transform(spans, format_span), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's personal identifiers, and list terms that could reveal them."""
    sanitized_df = sanitize(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return sanitized_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_TYPES
        ),
        F.sha2(_format_spans(filter_spans(*IDENTIFIER_TYPES)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
    )
