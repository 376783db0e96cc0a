"""Pattern-based detection of personal identifiers (PII) in a single text, in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator

Span = tuple[str, int, int]

IDENTIFIER_TYPES = ("email", "ip", "card", "phone")

# Patterns for each identifier type. Email and IP are (prefix character class, suffix) pairs.
_EMAIL_PATTERNS = ("[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_IP_PATTERNS = ("[0-9]", r"\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"


def _find_prefixed_matches(
    char_class: str, suffix: str, text: str
) -> Iterator[re.Match]:
    """Yield the leftmost matches of a run of ``char_class`` characters followed by ``suffix``.

    A plain search would try every start position within a run, which is quadratic for long runs.
    If no match starts at the run's first unconsumed character, none starts later in the run.
    """
    match_re = re.compile(f"{char_class}++{suffix}")
    search_re = re.compile(f"(?<!{char_class}){char_class}++{suffix}")
    position = 0
    while match := match_re.match(text, position) or search_re.search(text, position):
        yield match
        position = match.end()


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_valid_ipv4(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_card_number(match: re.Match) -> bool:
    """Return whether the match has 16 to 19 digits and passes the Luhn check."""
    if not 16 <= len(digits := _extract_digits(match)) <= 19:
        return False
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def find_identifiers(text: str) -> list[Span]:
    """Return ``(kind, start, end)`` spans in ``IDENTIFIER_TYPES`` order, then by start offset.

    Offsets are in code points. Matches of the same kind do not overlap, and a match that fails
    validation is discarded entirely.
    """
    matches_by_kind = (
        _find_prefixed_matches(*_EMAIL_PATTERNS, text) if "@" in text else (),
        filter(_is_valid_ipv4, _find_prefixed_matches(*_IP_PATTERNS, text)),
        filter(_is_valid_card_number, re.finditer(_CARD_PATTERN, text)),
        (
            match
            for match in re.finditer(_PHONE_PATTERN, text)
            if 8 <= len(_extract_digits(match)) <= 15
        ),
    )
    return [
        (kind, *match.span())
        for kind, matches in zip(IDENTIFIER_TYPES, matches_by_kind)
        for match in matches
    ]
