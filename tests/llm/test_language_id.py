"""Tests for language identification using reference trigram profiles and held-out documents."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricetide.llm import queries
from pricetide.llm.frames import read_table
from pricetide.llm.language_id import (
    fit_language_model,
    filter_by_language,
    build_letter_vectors,
    compute_trigram_profiles,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_stored_rows,
)

TRAINING_ROWS = [
    (101, "the weather is nice and the children are playing in the garden", "en"),
    (102, "das Wetter ist schön und die Kinder spielen in dem Garten", "de"),
    (103, "погода хорошая и дети играют в саду", "ru"),
    (104, "12345", "digits"),
    (105, None, "none"),
]


def expected_profile(text: str, dimensions: int) -> np.ndarray:
    def encode_letter(letter: str) -> np.ndarray:
        bits = np.unpackbits(
            build_letter_vectors(np.array([ord(letter)]), dimensions)[-1][0]
        )
        return 1 - 2 * bits.astype(int)

    letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    profile = np.zeros(dimensions)
    for (a, b, c), count in Counter(zip(letters, letters[1:], letters[2:])).items():
        profile += (
            count.bit_length()
            * np.roll(encode_letter(a), 2)
            * np.roll(encode_letter(b), 1)
            * encode_letter(c)
        )
    return profile


def test_trigram_profiles_match_reference():
    large_alphabet = "".join(map(chr, range(0x4E00, 0x5600)))
    texts = ["Banana, bandana!", "", "42", "a", "Größe 中文", large_alphabet]
    expected = [expected_profile(text, 128) for text in texts]
    assert np.array_equal(compute_trigram_profiles(pa.array(texts), 128), expected)


def test_predicts_trained_language_or_undetermined_for_edge_cases(spark):
    docs_df = documents(
        spark, [*make_edge_case_rows(), *TRAINING_ROWS, (200, "die Kinder sind schön")]
    )
    model = fit_language_model(docs_df)
    assert model.languages == ("de", "en", "ru")
    for doc_id, text, (lang, score) in docs_df.select(
        "doc_id", "text", model.predict()
    ).collect():
        assert (lang in model.languages) == any(map(str.isalpha, text or ""))
        assert 0 <= score <= (lang != "und")
        assert doc_id != 200 or lang == "de"


def test_breaks_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "aa")])
    assert to_multiset(
        docs_df.select(fit_language_model(docs_df).predict()["lang"])
    ) == {("aa",): 2}


@pytest.mark.parametrize("rows", [[(1, "no label")], []], ids=["unlabelled", "empty"])
def test_predicts_undetermined_without_training_labels(spark, rows):
    docs_df = documents(spark, rows)
    model = fit_language_model(docs_df)
    predictions = [tuple(row[0]) for row in docs_df.select(model.predict()).collect()]
    assert predictions == [("und", 0)] * len(rows)
    assert filter_by_language(docs_df, model).count() == 0


def test_filter_rejects_unknown_scripts_and_unselected_languages(spark):
    docs_df = documents(
        spark, [*TRAINING_ROWS, (1, "天气很好孩子们在花园里玩"), (None, "the children")]
    )
    model = fit_language_model(docs_df)
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {101, 102, 103, None}
    assert {
        row.doc_id for row in filter_by_language(docs_df, model, ["ru"]).collect()
    } == {103}


def test_filter_rejects_unseen_languages_and_keeps_short_texts(spark, medium_dir):
    # The sentences and the random text are synthetic test data.
    rng = Random(1)
    unknown_lang_texts = [
        "Il tempo è bello e i bambini stanno giocando nel giardino della scuola con i loro amici",
        "Sää on kaunis ja lapset leikkivät puutarhassa ystäviensä kanssa koko päivän",
        " ".join(
            "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(200)
        ),
    ]
    known_lang_texts = [row["text"] for row in read_stored_rows(medium_dir)[:40]]
    known_lang_texts += [" ".join(text.split()[:8]) for text in known_lang_texts]
    model = fit_language_model(read_table(spark, medium_dir, "documents"))
    filtered_df = filter_by_language(
        documents(spark, enumerate(unknown_lang_texts + known_lang_texts)), model
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(known_lang_texts)


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, medium_dir, tmp_path
):
    predictions = queries.language_id(spark, medium_dir).collect()
    labels = {row["doc_id"]: row["lang"] for row in read_stored_rows(medium_dir)}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )

    is_held_out = F.col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    docs_df = read_table(spark, medium_dir, "documents")
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    relabelled_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.language_id(spark, str(tmp_path))) == to_multiset(
        predictions
    )
