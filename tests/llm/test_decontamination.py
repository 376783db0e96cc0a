"""Test the containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import string
import unicodedata
from random import Random

import pytest

from pricetide.llm import queries
from pricetide.llm.decontamination import build_contamination_report, drop_contaminated
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)

ITEM_SCHEMA = "item_id long, text string"


def normalize_words(text):
    text = (text or "").casefold()
    punctuation = string.punctuation + "".join(
        c for c in set(text) if unicodedata.category(c)[0] == "P"
    )
    return [
        stripped for word in split_words(text) if (stripped := word.strip(punctuation))
    ]


def build_shingles(words, n):
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def brute_force_contamination(rows, items):
    tokenized = [
        (item_id, w, min(len(w), 5))
        for item_id, text in items
        if (w := normalize_words(text))
    ]
    item_shingles = [
        (item_id, build_shingles(words, n), n) for item_id, words, n in tokenized
    ]
    for doc_id, text in rows:
        doc_shingles = {
            n: build_shingles(normalize_words(text), n)
            for n in {item[2] for item in item_shingles}
        }
        scores = [
            (item_id, len(shingles & doc_shingles[n]) / len(shingles))
            for item_id, shingles, n in item_shingles
        ]
        matches = [
            (item_id, containment)
            for item_id, containment in scores
            if containment >= 0.75
        ]
        item_ids = tuple(sorted({item_id for item_id, _ in matches} - {None}))
        yield doc_id, bool(matches), max(
            (containment for _, containment in matches), default=0
        ), item_ids


def report_to_multiset(report):
    return to_multiset((*row[:3], tuple(row.item_ids)) for row in report.collect())


@pytest.mark.parametrize("block_bytes", [10**9, 30_000])
def test_detects_full_partial_and_split_items_in_long_documents(spark, block_bytes):
    rng = Random(5)
    items = list(
        enumerate(
            generate_text(rng, length) for length in [5, 6, 9, 14, 24, 44, 104, 504] * 6
        )
    )
    texts = []
    for _, item in items:
        words = item.split()
        min_words = 4 + -(-3 * (len(words) - 4) // 4)
        midpoint = len(words) // 2
        split_item = [
            *words[: midpoint + 2],
            generate_text(rng, 300),
            *words[midpoint - 2 :],
        ]
        for injected in (
            item.upper().split(),
            words[:min_words],
            words[: min_words - 1],
            split_item,
        ):
            texts.append(
                " ".join(
                    [
                        generate_text(rng, rng.randrange(3000)),
                        *injected,
                        generate_text(rng, 7),
                    ]
                )
            )
    rows = list(enumerate(texts))
    items_df = spark.createDataFrame(items, ITEM_SCHEMA)
    actual = report_to_multiset(
        build_contamination_report(
            documents(spark, rows), items_df, block_bytes=block_bytes
        )
    )
    assert actual == to_multiset(brute_force_contamination(rows, items))
    assert sum(row[1] for row in actual) == 3 * len(items)


def test_matches_accented_items_case_insensitively(spark):
    # These benchmark items are synthetic.
    items = [
        (1, "él pidió café y azúcar después de la reunión número tres"),
        (2, "die große Straße führt über den Fluß zum weißen Schloß"),
        (3, "ΠΟΙΟΣ ΕΊΝΑΙ Ο ΔΡΌΜΟΣ ΠΡΟΣ ΤΟΥΣ ΛΌΦΟΥΣ"),
    ]
    rows = [(item_id, f"before {text.swapcase()} after") for item_id, text in items]
    docs_df = documents(spark, [*rows, (4, "CAFÉ")])
    items_df = spark.createDataFrame(items, ITEM_SCHEMA)
    expected = [*((n, True, 1, (n,)) for n in (1, 2, 3)), (4, False, 0, ())]
    assert report_to_multiset(
        build_contamination_report(docs_df, items_df)
    ) == to_multiset(expected)
    assert to_multiset(drop_contaminated(docs_df, items_df).select("doc_id")) == {
        (4,): 1
    }


def test_detects_short_items_ignoring_surrounding_punctuation(spark):
    rng = Random(6)
    items = [
        *enumerate(generate_text(rng, length) for length in range(1, 13)),
        (12, "où est-ce ?"),
    ]
    rows, expected = [], []
    for item_id, text in items:
        for left, right in [
            ("", ""),
            ('"', '",'),
            ("([", "])."),
            ("«", "»"),
            ("<", ">"),
        ]:
            expected.append((len(rows), True, 1, (item_id,)))
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, 30)} {left}{text}{right} {generate_text(rng, 30)}",
                )
            )
    rows += [(-1, "so ++ -- >> << == it is"), (-2, "où est ce"), (-3, items[3][1][:-1])]
    expected += [(-1, True, 1, (13,)), (-2, False, 0, ()), (-3, False, 0, ())]
    items_df = spark.createDataFrame([*items, (13, "++ -- >> << ==")], ITEM_SCHEMA)
    assert report_to_multiset(
        build_contamination_report(documents(spark, rows), items_df)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("rows", "item_count"),
    [(make_edge_case_rows(), 7), (make_edge_case_rows(), 2), ([], 0)],
)
def test_handles_edge_cases_and_empty_input(spark, rows, item_count):
    texts = dict(make_edge_case_rows())
    items = [(1, None), (2, " "), (3, texts[3]), (3, texts[3]), (None, texts[5][-300:])]
    items = [*items, (4, texts[7]), (5, "a little")][:item_count]
    docs_df = documents(spark, rows)
    items_df = spark.createDataFrame(items, ITEM_SCHEMA)
    expected = list(brute_force_contamination(rows, items))
    assert report_to_multiset(
        build_contamination_report(docs_df, items_df)
    ) == to_multiset(expected)
    clean_rows = [row for row, result in zip(rows, expected) if not result[1]]
    assert to_multiset(drop_contaminated(docs_df, items_df)) == to_multiset(
        documents(spark, clean_rows)
    )


def test_job_matches_brute_force_reference(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_stored_rows(medium_dir)]
    items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(medium_dir, "benchmark")
    ]
    actual = report_to_multiset(queries.benchmark_decontamination(spark, medium_dir))
    assert actual == to_multiset(brute_force_contamination(rows, items))
    assert any(row[1] for row in actual)
