"""Importance resampling to select documents that resemble a target corpus.

Two generative models over hashed unigrams and bigrams are fitted, one on target text and one on
the raw corpus. A document's importance weight is the ratio of its likelihoods under them. Adding
Gumbel noise to the log weights and taking the top k gives a weighted sample of k documents without
replacement. (Xie, Santurkar, Ma and Liang, "Data selection for language models via importance
resampling", 2023.)
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    chunks,
    mix64,
    over_texts,
    hash_to_partition,
    segment_sums,
)
from pricetide.llm.frames import (
    KEY,
    materialize_range_partitions,
    join_keys,
    select_keyed_docs,
    store,
    with_prefix_sums,
)
from pricetide.llm.words import WORD_PUNCTUATION_TABLE, WordSpans

NUM_BUCKETS = 1 << 14
# Log ratios are summed in fixed point at this scale, so a weight does not depend on other rows.
_UNIT = 2.0**-24


def _hash_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's unigram and bigram buckets, and the token offsets of each text.

    Tokens are runs of alphanumeric characters or runs of punctuation. Case is preserved, because
    all-caps text and strings of symbols are among the strongest signals of low quality.
    """
    words = WordSpans(texts, classes=WORD_PUNCTUATION_TABLE)
    unigrams = words.hashes()
    previous = np.roll(unigrams, 1)
    previous[words.bounds[:-1][words.counts > 0]] = 0
    bigrams = mix64(previous * 3 + unigrams)
    return (
        hash_to_partition(unigrams, buckets),
        hash_to_partition(bigrams, buckets),
        words.bounds,
    )


def count_buckets(texts: DataFrame, buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count bucket occurrences in the ``text`` column. A task emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for chunk in chunks(batches):
            for bucket_ids in _hash_features(chunk["text"], buckets)[:2]:
                totals += np.bincount(bucket_ids, minlength=buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    merged_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(buckets, np.int64)
    counts[merged_counts["bucket"].to_numpy()] = merged_counts["count"].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw probability."""

    log_ratios: np.ndarray

    def log_weight(self, text: Column | str = "text") -> Column:
        """Return the text's log-likelihood ratio, which is positive if it is more like the target."""
        scaled_ratios = np.rint(self.log_ratios / _UNIT).astype(np.int64)

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            unigrams, bigrams, bounds = _hash_features(texts, len(scaled_ratios))
            return pa.array(
                segment_sums(
                    scaled_ratios.take(unigrams) + scaled_ratios.take(bigrams), bounds
                )
                * _UNIT
            )

        return over_texts(compute_log_weights, "double", text)


def fit_importance_model(
    target: DataFrame, raw: DataFrame, buckets: int = NUM_BUCKETS
) -> ImportanceModel:
    """Fit both models on all rows. Null texts are ignored, and duplicate rows count each time.

    The target is smoothed towards the raw model, so without target text all weights are equal.
    """
    raw_counts = count_buckets(raw, buckets) + 1
    target_counts = count_buckets(target, buckets)
    raw_probs = raw_counts / raw_counts.sum()
    ratios = (target_counts / raw_probs + buckets) / (target_counts.sum() + buckets)
    return ImportanceModel(np.log(ratios))


def gumbel_top_k(weighted: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add a 1-based sampling rank ``draw`` and a ``selected`` flag for the top ``k`` rows.

    ``weighted`` must be materialized and have the key columns and ``log_weight``. The noise is
    derived from a hash of the key, so the sample is reproducible. Ranking uses a distributed
    prefix sum, so ``k`` can cover most of a corpus.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 12) + 0.5) / 2**52
    perturbed = weighted.withColumn(
        "noisy", F.col("log_weight") - F.log(-F.log(uniform))
    )
    order = [F.desc("noisy"), *KEY]
    ranked = with_prefix_sums(
        materialize_range_partitions(perturbed, order), order, earlier=F.lit(1)
    )
    sample_cols = {"draw": F.col("earlier") + 1, "selected": F.col("earlier") < k}
    return ranked.withColumns(sample_cols).drop("noisy", "earlier")


def _score_and_sample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int
) -> DataFrame:
    weighted = select_keyed_docs(docs).select(
        *KEY, "doc_id", model.log_weight().alias("log_weight")
    )
    return gumbel_top_k(store(weighted, "importance-weights"), k, seed)


def resample(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Return ``(doc_id, selected, log_weight, draw)`` for every row.

    ``k`` rows are selected, or all rows if there are fewer. A null or empty text has log weight 0.
    Duplicate texts with different ids have equal weights but independent noise. Each row is ranked
    individually, even if its id is null, and duplicate rows get consecutive ranks.
    """
    return _score_and_sample(docs, model, k, seed).select(
        "doc_id", "selected", "log_weight", "draw"
    )


def filter_resampled(
    docs: DataFrame, model: ImportanceModel, k: int, seed: int = 0
) -> DataFrame:
    """Return the rows that :func:`resample` selects, with all their columns.

    Rows with the same id and text are kept together, so the result can exceed ``k`` rows if the
    last selected row has duplicates.
    """
    selected_keys = (
        _score_and_sample(docs, model, k, seed).filter("selected").select(*KEY)
    )
    return join_keys(docs, store(selected_keys, "selected-keys"), "semi")
