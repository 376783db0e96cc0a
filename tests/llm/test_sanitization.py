"""Tests for PII redaction against reference regular expressions and co-occurrence counts.

All addresses, numbers and names here are synthetic test data.
"""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256
from math import log

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetide.llm import queries
from pricetide.llm.identifiers import IDENTIFIER_TYPES, find_identifiers
from pricetide.llm.sanitization import redact_spans, sanitize
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_stored_rows,
)

TEXT_FRAGMENTS = [
    *"a@.-+ (é1",
    "255",
    "256",
    "00",
    "1.2.3",
    "b@c.d",
    "4111 1111",
    "4111111111111111",
]


def expected_pii_spans(text: str) -> list[tuple]:
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        doubled = (d * 2 - 9 * (d > 4) for d in extract_digits(value)[-2::-2])
        return (sum(doubled) + sum(extract_digits(value)[::-2])) % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(IDENTIFIER_TYPES, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def expected_revealing_words(texts: list[str], threshold: float) -> list[set[str]]:
    """Return, for each text, the words that reveal one of its email addresses by co-occurrence."""
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index[word].add(doc_id)

    def reveals_entity(term: str, entity: str) -> bool:
        shared_docs = inverted_index[term] & inverted_index[entity]
        entity_prior = len(inverted_index[entity]) / len(texts)
        lift = len(shared_docs) / len(inverted_index[term]) / entity_prior
        return len(shared_docs) >= 3 and log(lift) >= -threshold * log(entity_prior)

    return [
        {
            term
            for term in words
            if "@" not in term
            and any("@" in entity and reveals_entity(term, entity) for entity in words)
        }
        for words in map(str.split, texts)
    ]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert find_identifiers(text) == expected_pii_spans(text)


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 500_000} @ {'1' * 500_000}.1.1.1 {'0' * 5000}.1.1.1"
    assert find_identifiers(text) == [("ip", len(text) - 5006, len(text))]


def test_redaction_merges_overlapping_spans():
    assert redact_spans("0123456789", [("ip", 3, 8), ("phone", 1, 5)]) == "0[PHONE]89"


def test_revealing_terms_are_generalised_or_removed(spark):
    pii_text = "é😀 the Zookeeper of Qwertown is Ann Lee, ann@example.org"
    texts = (
        [pii_text] * 3
        + ["the zoo of this town is open"] * 30
        + ["once: 10.0.0.1 unheard"]
    )
    sanitized_rows = sanitize(
        documents(spark, enumerate(texts)), names=["ann lee"]
    ).collect()
    assert to_multiset((row.text,) for row in sanitized_rows) == {
        ("[REMOVED] the Zoo* of [REMOVED] is [NAME], [EMAIL]",): 3,
        ("the zoo of this town is open",): 30,
        ("once: [IP] unheard",): 1,
    }
    spans = next(row.spans for row in sanitized_rows if row.doc_id == 0)
    assert [(kind, pii_text[start:end]) for kind, start, end in spans] == [
        ("email", "ann@example.org"),
        ("name", "Ann Lee"),
        ("generalised", "Zookeeper"),
        ("removed", "é😀"),
        ("removed", "Qwertown"),
    ]


def sanitize_with_filler_docs(spark, texts: list[str]) -> list[str]:
    filler_texts = ["the zoo of this town is open, ask at the gate"] * 60
    sanitized_rows = sorted(
        sanitize(documents(spark, enumerate(texts + filler_texts))).collect()
    )
    assert [row.text for row in sanitized_rows[len(texts) :]] == filler_texts
    return [row.text for row in sanitized_rows[: len(texts)]]


def test_redacts_shared_terms_but_not_singletons_for_two_document_entity(spark):
    texts = ["Qwertown, ann@example.org, unheard", "ask ann@example.org of Qwertown"]
    assert sanitize_with_filler_docs(spark, texts) == [
        "[REMOVED], [EMAIL], unheard",
        "ask [EMAIL] of [REMOVED]",
    ]


def test_redacts_rare_words_contained_in_single_document_entity(spark):
    texts = ["ask Vexbury at the zoo, vexbury@zoo.example, unheard"]
    assert sanitize_with_filler_docs(spark, texts) == [
        "ask [REMOVED] at the zoo, [EMAIL], unheard"
    ]


def test_groups_single_document_entities_by_domain_and_type(spark):
    texts = [f"Qwertown u{n}@clinic.example x{n}" for n in range(4)]
    texts += [f"the gate v{n}@other{n}.example" for n in range(100)]
    texts += [f"the jumphost 10.0.0.{n}" for n in range(4)]
    assert sanitize_with_filler_docs(spark, texts) == [
        *(f"[REMOVED] [EMAIL] x{n}" for n in range(4)),
        *["the gate [EMAIL]"] * 100,
        *["the [REMOVED] [IP]"] * 4,
    ]


@pytest.mark.parametrize("threshold", [0.45, 0.9])
def test_disclosure_risk_uses_corpus_wide_counts(spark, threshold):
    texts = [
        f"a{n % 12} b{n % 4} c{n % 5} d{n % 24} e{n}"
        + f" u{n % 12}@example.org" * (n % 12 < 5)
        for n in range(120)
    ]
    sanitized_rows = sorted(
        sanitize(documents(spark, enumerate(texts)), threshold=threshold).collect()
    )
    redacted_terms = [
        {texts[n][start:end] for kind, start, end in spans if kind != "email"}
        for n, spans, _ in sanitized_rows
    ]
    assert redacted_terms == expected_revealing_words(texts, threshold)
    assert any(redacted_terms)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_leaves_edge_cases_and_empty_input_unchanged(spark, rows):
    sanitized_rows = sanitize(documents(spark, rows)).collect()
    assert to_multiset((row.doc_id, row.text) for row in sanitized_rows) == to_multiset(
        rows
    )
    assert not any(row.spans for row in sanitized_rows)


def test_entity_in_every_document_is_redacted_and_has_no_revealing_terms(spark):
    sanitized_df = sanitize(documents(spark, [(None, "ask me@example.org")] * 4))
    assert to_multiset(sanitized_df.select("doc_id", "text")) == {
        (None, "ask [EMAIL]"): 4
    }


def test_job_reports_all_identifiers_and_no_spans_for_clean_documents(
    spark, medium_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_stored_rows(medium_dir)}
    report_rows = queries.personal_data(spark, medium_dir).collect()
    assert len(report_rows) == len(texts)
    for row in report_rows:
        spans = expected_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in IDENTIFIER_TYPES
        )
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(
            serialized_spans
        )
