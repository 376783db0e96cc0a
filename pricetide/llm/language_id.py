"""Language identification with hyperdimensional trigram profiles.

Each letter is assigned a random vector of +1 and -1. A trigram is encoded by rotating the first
letter's vector twice and the second once, then multiplying all three element-wise. A text's profile
is the sum of its trigram vectors, and a language's prototype is the sum of its texts' profiles.
Texts are classified by the prototype with the highest cosine similarity. (Joshi, Halseth and
Kanerva, "Language geometry using random indexing", 2016.)
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    sizes_to_offsets,
    chunks,
    mix64,
    over_texts,
    find_run_offsets,
    to_struct_array,
)
from pricetide.llm.frames import store

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000
# A text matches a language if its score is closer to the expected score for its size than to 0.
MIN_EXPECTED_SCORE_RATIO = 0.5

# Texts in the same batch share one matrix of trigram vectors. These limits bound its size.
_CHUNK_BYTES = 1 << 19
_ROW_BYTES = 1 << 12
_TRIGRAM_BATCH_SIZE = 512


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet's code points, each letter's alphabet index, and the text offsets.

    Index 0 is a space, which replaces each run of non-letters and pads both ends of a text.
    """
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [ord(" "), *(point for point in distinct_points if chr(point).isalpha())]
    )
    index_lookup = np.zeros(distinct_points[-1] + 1, np.uint32)
    index_lookup[alphabet] = np.arange(len(alphabet))
    letters = index_lookup.take(code_points)
    offsets = sizes_to_offsets([len(text) for text in padded])
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return alphabet, letters.take(keep_indices), np.searchsorted(keep_indices, offsets)


def build_letter_vectors(alphabet: np.ndarray, dimensions: int) -> list[np.ndarray]:
    """Build letter vectors for each trigram position, bit-packed so that XOR multiplies them."""
    seeds = alphabet.astype(np.uint64)[:, None] << 32 | np.arange(
        dimensions // 64, dtype=np.uint64
    )
    bits = np.unpackbits(mix64(seeds).astype("<u8").view(np.uint8), axis=1)
    return [np.packbits(np.roll(bits, shift, axis=1), axis=1) for shift in (2, 1, 0)]


def compute_trigram_profiles(
    texts: pa.Array, dimensions: int, group_ids: np.ndarray | None = None
) -> np.ndarray:
    """Compute one profile per text, or the sum for each group if ``group_ids`` is given.

    Trigrams are weighted by their log frequency in the text, so one repeated word cannot dominate.
    The weights are integers, which makes the result independent of summation order.
    """
    return _compute_profiles_and_sizes(texts, dimensions, group_ids)[0]


def _compute_profiles_and_sizes(
    texts: pa.Array, dimensions: int, group_ids: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return :func:`compute_trigram_profiles` output and each text's size in distinct trigrams."""
    alphabet, letters, offsets = _encode_letters(texts)
    radix, num_texts = len(alphabet), len(texts)
    group_ids = np.arange(num_texts) if group_ids is None else group_ids
    letters = letters.astype(
        np.uint32 if radix**3 * num_texts < 2**32 else np.uint64, copy=False
    )
    text_ids = np.repeat(np.arange(num_texts, dtype=letters.dtype), np.diff(offsets))
    keys = (
        (letters[:-2] * radix + letters[1:-1]) * radix + letters[2:]
    ) * num_texts + text_ids[2:]
    keys = np.sort(keys[text_ids[:-2] == text_ids[2:]])
    run_offsets = find_run_offsets(keys)
    trigrams, text_ids = np.divmod(keys[run_offsets[:-1]], num_texts)
    weights = np.frexp(np.diff(run_offsets))[1]

    first, second, third = build_letter_vectors(alphabet, dimensions)
    profiles = np.zeros((group_ids.max() + 1, dimensions))
    run_offsets = find_run_offsets(trigrams)
    for start in range(0, len(run_offsets) - 1, _TRIGRAM_BATCH_SIZE):
        batch_offsets = run_offsets[start : start + _TRIGRAM_BATCH_SIZE + 1]
        codes = trigrams[batch_offsets[:-1]]
        entries = slice(batch_offsets[0], batch_offsets[-1])
        trigram_vectors = (
            first[codes // radix**2]
            ^ second[codes // radix % radix]
            ^ third[codes % radix]
        )
        flat_idx = group_ids[text_ids[entries]] * len(codes) + np.repeat(
            np.arange(len(codes)), np.diff(batch_offsets)
        )
        weight_matrix = np.bincount(
            flat_idx, weights[entries], len(profiles) * len(codes)
        )
        weight_matrix = weight_matrix.astype(np.float32).reshape(len(profiles), -1)
        negative_weights = weight_matrix @ np.unpackbits(
            trigram_vectors, axis=1
        ).astype(np.float32)
        profiles += weight_matrix.sum(axis=1, keepdims=True) - 2 * negative_weights
    return profiles, np.bincount(text_ids.astype(np.intp), minlength=num_texts)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier holding the sorted language labels and their unit-length prototypes.

    ``usual`` holds the expected scores of labelled texts as ``(language, size, score)`` rows, in
    ascending order of size within each language.
    """

    languages: tuple[str, ...]
    prototypes: np.ndarray
    usual: np.ndarray = field(default_factory=lambda: np.zeros((0, 3)))

    def _nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's nearest language index (-1 if undetermined), score and size."""
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts))
        vectors, sizes = _compute_profiles_and_sizes(texts, self.prototypes.shape[1])
        norms = np.linalg.norm(vectors, axis=1)
        similarities = (
            vectors @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        ).round(9)
        predicted = np.where(norms > 0, similarities.argmax(axis=1), -1)
        return predicted, similarities.max(axis=1).clip(0, 1), sizes

    def classify(self, texts: pa.Array) -> pa.Array:
        predicted, scores, _ = self._nearest(texts)
        labels = [*self.languages, UNDETERMINED]
        return to_struct_array(
            lang=pa.array([labels[index] for index in predicted]), score=scores
        )

    def _floors(self, language: int, sizes: np.ndarray) -> np.ndarray:
        """Return the score threshold for each size. A short text's score grows as sqrt(size)."""
        _, calibrated_sizes, scores = self.usual[self.usual[:, 0] == language].T
        expected_scores = np.interp(
            np.sqrt(sizes), [0, *np.sqrt(calibrated_sizes)], [0, *scores]
        )
        noise = 2 / self.prototypes.shape[1] ** 0.5
        return np.maximum(MIN_EXPECTED_SCORE_RATIO * expected_scores - noise, noise)

    def accepts(
        self, allowed_languages: set[str], min_score: float | None, texts: pa.Array
    ) -> pa.Array:
        predicted, scores, sizes = self._nearest(texts)
        is_accepted = np.zeros(len(texts), bool)
        for language in np.unique(predicted[predicted >= 0]):
            if self.languages[language] in allowed_languages:
                thresholds = (
                    self._floors(language, sizes) if min_score is None else min_score
                )
                is_accepted |= (predicted == language) & (scores >= thresholds)
        return pa.array(is_accepted)

    def predict(self, text: Column | str = "text") -> Column:
        """Return ``(lang, score)``: a whole text's nearest language and cosine similarity (0 to 1).

        Ties resolve to the first language. Null texts and texts without letters return ``und``
        with score 0, as do all texts if the model has no languages.
        """
        return_type = "struct<lang: string, score: double>"
        return over_texts(self.classify, return_type, text, _CHUNK_BYTES, _ROW_BYTES)


def _calibrate_expected_scores(
    labelled_df: DataFrame, languages: tuple[str, ...], profile_sums: np.ndarray
) -> np.ndarray:
    """Compute the mean size and score per language and power-of-two size bucket.

    Scoring is leave-one-out: a row's own profile is subtracted from its language's prototype, so
    it scores as an unseen text would.
    """
    language_to_index = {lang: index for index, lang in enumerate(languages)}

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES, row_bytes=_ROW_BYTES):
            language_indices = [
                language_to_index[lang] for lang in chunk["lang"].to_pylist()
            ]
            vectors, sizes = _compute_profiles_and_sizes(
                chunk["text"], profile_sums.shape[1]
            )
            leave_one_out = profile_sums[language_indices] - vectors
            norm_products = np.sqrt(
                np.vecdot(vectors, vectors) * np.vecdot(leave_one_out, leave_one_out)
            )
            scores = np.vecdot(vectors, leave_one_out) / np.maximum(norm_products, 1)
            yield pa.record_batch(
                {"language": language_indices, "size": sizes, "score": scores}
            )

    means_df = (
        labelled_df.filter(F.col("lang").isin(*languages))
        .mapInArrow(score_batches, "language long, size long, score double")
        .filter("size > 0")
        .groupBy("language", F.length(F.bin("size")).alias("size_class"))
        .agg(F.avg("size"), F.avg(F.col("score").cast("decimal(10,9)")))
        .drop("size_class")
        .toDF("language", "size", "score")
    )
    return np.array(sorted(store(means_df, "usual-scores").collect()), float).reshape(
        -1, 3
    )


def fit_language_model(
    labelled_df: DataFrame, dimensions: int = DIMENSIONS, *, calibrate: bool = True
) -> LanguageModel:
    """Fit one prototype per language in a single pass over the ``(text, lang)`` rows.

    With ``calibrate``, a second pass computes the expected scores :func:`filter_by_language` needs.

    Rows with a null in either column or without letters are ignored, and duplicates count each
    time. Only the prototypes are collected; more than ``MAX_LANGUAGES`` raises ``ValueError``.
    """
    if dimensions < 64 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64")

    def sum_profiles_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for chunk in chunks(batches):
            labels = chunk["lang"].dictionary_encode()
            vectors = compute_trigram_profiles(
                chunk["text"], dimensions, labels.indices.to_numpy()
            )
            for lang, vector in zip(
                labels.dictionary.to_pylist(), vectors.astype(np.int64)
            ):
                totals[lang] = totals.get(lang, 0) + vector
        if totals:
            yield pa.record_batch(
                {"lang": list(totals), "vector": list(totals.values())}
            )

    labelled_df = labelled_df.select("text", F.col("lang").cast("string")).dropna()
    language_sums = (
        labelled_df.mapInArrow(
            sum_profiles_by_language, "lang string, vector array<long>"
        )
        .selectExpr("lang", "posexplode(vector) AS (dimension, value)")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .transform(store, "language-sums")
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_sums) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    nonzero_rows = [row for row in language_sums if any(row.vector)]
    vectors = np.array([row.vector for row in nonzero_rows], float).reshape(
        -1, dimensions
    )
    prototypes = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    languages = tuple(row.lang for row in nonzero_rows)
    if not (calibrate and languages):
        return LanguageModel(languages, prototypes)
    return LanguageModel(
        languages,
        prototypes,
        _calibrate_expected_scores(labelled_df, languages, vectors),
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Filter to rows whose text is in one of ``languages``, preserving all columns.

    ``languages`` defaults to all of the model's languages. ``min_score`` defaults to half the mean
    score of the language's labelled rows with the same number of distinct trigrams, which keeps
    short texts while dropping gibberish and unrelated languages. That threshold is reduced by a
    noise margin (twice the standard deviation of the cosine between unrelated vectors), which is
    also its lower bound. Languages spelt much like a trained one can produce false positives.
    """
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    predicate = partial(model.accepts, allowed_languages, min_score)
    return docs.filter(
        over_texts(predicate, "boolean", docs["text"], _CHUNK_BYTES, _ROW_BYTES)
    )
