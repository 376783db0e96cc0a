"""Five-stage pipeline that turns raw documents into token shards for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``, including extra ones. Empty input gives empty output.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from pricetide.llm.decontamination import drop_contaminated
from pricetide.llm.frames import read_table, store
from pricetide.llm.jaccard_join import drop_near_duplicates
from pricetide.llm.language_id import fit_language_model, filter_by_language
from pricetide.llm.mixing import mix_sources
from pricetide.llm.queries import SOURCE_WEIGHTS
from pricetide.llm.token_shards import read_token_shards, write_token_shards
from pricetide.llm.tokenizing import Vocabulary
from pricetide.sources.storage import generate_unique_path

log = logging.getLogger("pricetide")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows and keep documents in a known language.

    Texts that are null, empty or have no letters are dropped. Rows are classified by their text,
    even if ``lang`` is null.
    """
    # Materialise here so that Python receives small batches regardless of the caller's settings.
    return store(filter_by_language(docs, fit_language_model(docs)), "known-languages")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a ``benchmark`` item. Rows without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, treating null as a source.

    A document appears once per epoch that samples it, with its original id and its text truncated
    to the sampled words. Rows without words are dropped.
    """
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to token shards and read back a summary of each."""
    shard_dir = generate_unique_path(spark, "token-shards")
    write_token_shards(docs, shard_dir, Vocabulary.from_file())
    log.info("token shards are in %s", shard_dir)
    return read_token_shards(spark, shard_dir, with_ids=False)


PIPELINE_STAGES = [
    ("language_id", identify_languages),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
