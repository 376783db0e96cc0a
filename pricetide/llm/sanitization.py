"""Redact personally identifiable information (PII) and the quasi-identifiers that disclose it.

Protected entities are identifiers detected by pattern matching, plus any names supplied by the
caller. Redacting them is not enough if another word occurs almost exclusively alongside them. With
probabilities estimated from the fractions of documents that contain an entity ``c``, a term ``t``
and both, the term's disclosure risk is

    PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log(p(c)),

which is 1 if the term fully discloses the entity. In documents containing the entity, a term at or
above the threshold is generalised to its stem (a short prefix) if the stem is below the threshold,
and is otherwise removed. (Sánchez and Batet, "C-sanitized: a privacy model for document redaction
and sanitization", 2016.)

Most entities appear in one or two documents, where raw counts would flag every word that occurs
only once. So ``p(c | t)`` is a leave-one-out estimate, smoothed towards ``p(c)``. The current
document is still counted for a word that also appears inside one of its entities, since that
co-occurrence is not due to chance. Entities are also scored in groups, by kind and by email domain,
to pool the evidence for rare entities.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.arrays import (
    merge_counts,
    sizes_to_offsets,
    chunks,
    deduplicate_segments,
    to_list_array,
)
from pricetide.llm.frames import KEY, broadcast_if_small, select_keyed_docs, store
from pricetide.llm.identifiers import Span, find_identifiers
from pricetide.llm.words import ALPHANUMERIC_TABLE, WordSpans, hash_byte_ranges

STEM_LENGTH = 3
# Smoothing pseudocount, scaled by the log of an entity's document frequency: the more common an
# entity or group, the more words co-occur with it by chance.
PRIOR_PSEUDOCOUNT = 0.25
_COUNT_CHUNK_BYTES = 4 << 20
_MAX_BUFFERED_TERMS = 2_000_000
# Byte length of a UTF-8 character, indexed by its lead byte.
_UTF8_LENGTH_BY_LEAD_BYTE = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_HASH_LIST_TYPE = pa.list_(pa.int64())


def _hash_terms(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Return word spans and a (word, stem) hash pair per word. A short word is its own stem."""
    words = WordSpans(texts, lower=True, classes=ALPHANUMERIC_TABLE)
    data = np.frombuffer(words.data, np.uint8)
    stem_ends = words.starts
    for _ in range(STEM_LENGTH):
        stem_ends = stem_ends + _UTF8_LENGTH_BY_LEAD_BYTE.take(
            data.take(stem_ends, mode="clip")
        )
    stem_hashes = hash_byte_ranges(
        words.data, words.starts, np.minimum(stem_ends, words.ends)
    )
    return words, np.column_stack([words.hashes(), stem_hashes]).view(np.int64)


def _find_protected_spans(
    texts: pa.Array, names: str | None
) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield ``(row index, text, spans)`` for each text that contains a protected entity."""
    is_candidate = pc.match_substring_regex(
        texts, "." if names else "[@0-9]"
    ).fill_null(False)
    for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
        spans = find_identifiers(text := texts[row].as_py())
        if names:
            spans += [("name", *match.span()) for match in re.finditer(names, text)]
        if spans:
            yield row, text, spans


def _hash_entity_and_groups(kind: str, value: str) -> list[int]:
    """Return the hash of the normalised entity, plus one hash for each group it belongs to."""
    normalised = (
        re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value.lower()
    )
    labels = [f"{kind}:{normalised}", kind]
    if kind == "email":
        labels.append(f"domain:{normalised.partition('@')[2]}")
    return [xxhash.xxh3_64_intdigest(label.encode()) - 2**63 for label in labels]


def _build_term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word and stem hashes, with per-text offsets."""
    words, hashes = _hash_terms(texts)
    return deduplicate_segments(hashes.ravel(), words.bounds * 2)


def _holders(
    names: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract the distinct entity and term hashes of each document that contains an entity.

    ``entities`` includes entity groups, and ``inside`` lists the terms found within an entity.
    """
    for chunk in chunks(batches):
        row_indices = []
        entity_hashes = []
        entity_texts = []
        for row, text, spans in _find_protected_spans(chunk["text"], names):
            entities = [(kind, text[start:end]) for kind, start, end in spans]
            row_indices.append(row)
            entity_hashes.append(
                sorted(
                    {
                        key
                        for entity in entities
                        for key in _hash_entity_and_groups(*entity)
                    }
                )
            )
            entity_texts.append(" ".join(value for _, value in entities))
        if row_indices:
            entity_docs = chunk.take(row_indices)
            yield (
                entity_docs.select(KEY)
                .append_column("entities", pa.array(entity_hashes, _HASH_LIST_TYPE))
                .append_column(
                    "terms", to_list_array(*_build_term_sets(entity_docs["text"]))
                )
                .append_column(
                    "inside", to_list_array(*_build_term_sets(pa.array(entity_texts)))
                )
            )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies per term for one partition, using bounded memory."""
    terms = counts = empty = np.zeros(0, np.int64)
    for chunk in chunks(batches, _COUNT_CHUNK_BYTES):
        chunk_terms = np.sort(_build_term_sets(chunk["text"])[0])
        terms, counts = merge_counts(terms, counts, chunk_terms)
        if len(terms) > _MAX_BUFFERED_TERMS:
            yield pa.record_batch({"term": terms, "count": counts})
            terms = counts = empty
    yield pa.record_batch({"term": terms, "count": counts})


def _find_quasi_identifiers(
    docs: DataFrame, names: str | None, threshold: float
) -> DataFrame:
    """Return the key of each document with quasi-identifiers, and their hashes as ``revealing``."""
    entity_docs = select_keyed_docs(docs).mapInArrow(
        partial(_holders, names),
        "place long, version long, entities array<long>, terms array<long>, inside array<long>",
    )
    entity_docs = store(
        entity_docs.withColumn("row", F.monotonically_increasing_id()), "entity-holders"
    )
    mentions = entity_docs.select("row", F.explode("entities").alias("entity"))
    # Deduplicate entities that occur in exactly the same documents (e.g. an address list), since
    # their statistics are identical.
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("with_entity"),
            F.bit_xor(F.xxhash64("row")).alias("rows"),
        )
        .groupBy("with_entity", "rows")
        .agg(F.min("entity").alias("entity"))
    )
    entities = broadcast_if_small(store(entities, "entities"))
    mentions = broadcast_if_small(store(mentions.join(entities, "entity"), "mentions"))
    # A pair with a single chance co-occurrence has a disclosure risk of at most 0, so it need not
    # be counted. Single-document entities therefore only need the ``inside`` terms; the remaining
    # terms are still scored against the entity's groups.
    terms = F.when(F.col("with_entity") > 1, F.array_union("inside", "terms"))
    entity_term_pairs = entity_docs.join(mentions, "row").select(
        *KEY,
        "entity",
        "with_entity",
        F.size("inside").alias("inside"),
        F.posexplode(terms.otherwise(F.col("inside"))).alias("position", "term"),
    )
    cooccurrences = entity_term_pairs.groupBy("entity", "with_entity", "term").agg(
        F.count("*").alias("with_both"),
        F.every(F.col("position") >= F.col("inside")).cast("int").alias("left_out"),
    )
    cooccurrences = store(
        cooccurrences.filter("with_both > left_out"), "co-occurrences"
    )
    doc_frequencies = (
        docs.select("text")
        .mapInArrow(_count_document_frequencies, "term long, count long")
        .groupBy("term")
        .agg(F.sum("count").alias("with_term"))
    )
    p_entity = F.col("with_entity") / (docs.count() or 1)
    pseudocount = PRIOR_PSEUDOCOUNT * F.log1p("with_entity")
    pair_count, term_count = (
        F.col(name) - F.col("left_out") for name in ("with_both", "with_term")
    )
    information_content = -F.log(p_entity)
    pmi = information_content + F.log(
        (pair_count + pseudocount * p_entity) / (term_count + pseudocount)
    )
    risky_pairs = cooccurrences.join(doc_frequencies, "term").filter(
        (information_content > 0) & (pmi >= threshold * information_content)
    )
    risky_pairs = broadcast_if_small(
        store(risky_pairs.select("entity", "term"), "risky-terms")
    )
    quasi_identifiers = entity_term_pairs.join(risky_pairs, ["entity", "term"])
    return quasi_identifiers.groupBy(*KEY).agg(F.collect_set("term").alias("revealing"))


def _find_quasi_identifier_spans(
    text: str, protected_spans: list[Span], risky_hashes: np.ndarray
) -> list[Span]:
    """Return the quasi-identifier spans in a text that do not overlap a protected span."""
    words, hashes = _hash_terms(pa.array([text]))
    is_risky = np.isin(hashes, risky_hashes)
    char_offsets = sizes_to_offsets(np.frombuffer(words.data, np.uint8) & 0xC0 != 0x80)
    is_protected = np.zeros(len(text), bool)
    for _, start, end in protected_spans:
        is_protected[start:end] = True
    spans = []
    for word_index in np.flatnonzero(is_risky[:, 0]):
        start, end = char_offsets[
            [words.starts[word_index], words.ends[word_index]]
        ].tolist()
        if not is_protected[start:end].any():
            spans.append(
                ("removed" if is_risky[word_index, 1] else "generalised", start, end)
            )
    return sorted(spans)


def redact_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with ``[KIND]``, or ``stem*`` if generalised. Overlapping spans merge."""
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            stem = text[start : start + STEM_LENGTH]
            replacement = f"{stem}*" if kind == "generalised" else f"[{kind.upper()}]"
            parts += text[position:start], replacement
        position = max(position, end)
    return "".join(parts) + text[position:]


def _sanitize_batches(
    names: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        spans = [[] for _ in range(len(chunk))]
        redacted_texts = [None] * len(chunk)
        for row, text, row_spans in _find_protected_spans(chunk["text"], names):
            if (risky_hashes := chunk["revealing"][row]).is_valid:
                row_spans += _find_quasi_identifier_spans(
                    text, row_spans, risky_hashes.values.to_numpy()
                )
            spans[row], redacted_texts[row] = row_spans, redact_spans(text, row_spans)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
                "text": pc.coalesce(
                    pa.array(redacted_texts, chunk["text"].type), chunk["text"]
                ),
            }
        )


def sanitize(
    docs: DataFrame, *, names: Collection[str] = (), threshold: float = 0.9
) -> DataFrame:
    """Redact PII and quasi-identifiers, returning ``(doc_id, spans, text)`` for every row.

    ``spans`` lists ``(kind, start, end)`` in code points of the input, sorted by kind, then start.
    The kinds are ``email``, ``ip``, ``card``, ``phone``, ``name``, ``generalised`` and ``removed``.
    ``names`` are matched case-insensitively as whole words. Every entity is scored, however rare.
    An entity present in every row has zero information content, so it has no quasi-identifiers.

    Texts without an entity, including null and empty ones, are returned unchanged. Each row is
    counted and processed separately, including duplicates and rows with null ids.
    """
    longest_first = map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    pattern = rf"(?i)(?<!\w)(?:{'|'.join(longest_first)})(?!\w)" if any(names) else None
    quasi_identifiers = store(
        _find_quasi_identifiers(docs, pattern, threshold), "revealing-terms"
    )
    quasi_identifiers = broadcast_if_small(
        quasi_identifiers, F.size("revealing") * 8 + 16
    )
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>, text string"
    return (
        select_keyed_docs(docs)
        .join(quasi_identifiers, KEY, "left")
        .mapInArrow(partial(_sanitize_batches, pattern), schema)
    )
