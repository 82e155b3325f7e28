"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Prefilter that matches every text containing PII. Spark can evaluate it without a Python UDF.
PII_CANDIDATE_PATTERN = r"[@0-9](?:(?<=@)|[ ().0-9-]{6})"


class Span(NamedTuple):
    """A half-open text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


class _Detector(NamedTuple):
    """A regex ``pattern``, its leading repeated character class, and a validator for matches."""

    pattern: str
    leading_run: str | None
    is_valid: Callable[[str], bool]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    """Return whether ``text`` has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    weighted = (int(digit) << index % 2 for index, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19 and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


_DETECTORS = {
    "email": _Detector(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "[A-Za-z0-9._%+-]",
        lambda _: True,
    ),
    "ip": _Detector(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", "[0-9]", _is_ipv4_address),
    "card": _Detector(r"[0-9](?:[ -]?[0-9])+", None, _is_card_number),
    "phone": _Detector(
        r"\+[0-9][ ().0-9-]+[0-9]",
        None,
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
KINDS = tuple(_DETECTORS)
_LONG_NUMBER = re.compile("[0-9]{13,}")


def find_personal_data(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation.

    Spans are ordered by kind, then start. Spans of different kinds may overlap. Runs in time
    linear in the text length.
    """
    return [
        Span(kind, *match.span())
        for kind, detector in _DETECTORS.items()
        for match in _iter_matches(detector, text)
        if detector.is_valid(match[0])
    ]


def find_adjacent_personal_data(text: str, known_spans: list[Span]) -> list[Span]:
    """Find PII outside ``known_spans`` that failed validation only because of adjacent digits.

    In ``<card> <card>`` or ``<phone> <ip>``, a greedy match extends into the next value and is
    rejected. To catch these, validate each contiguous digit sequence separately, then rescan with
    all known PII masked, as a reader of the redacted text would see it.
    """
    numbers = _LONG_NUMBER.finditer(masked := _mask_spans(text, known_spans))
    cards = [
        Span("card", *number.span()) for number in numbers if _is_card_number(number[0])
    ]
    return (
        cards + find_personal_data(_mask_spans(masked, cards))
        if known_spans or cards
        else []
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Mask ``spans`` in ``text`` with a character that no pattern matches."""
    pieces, cursor = [], 0
    for start, end in sorted((span.start, span.end) for span in spans):
        pieces += [text[cursor:start], "#" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])


def _iter_matches(detector: _Detector, text: str) -> Iterator[re.Match]:
    """Yield matches like ``finditer``, without retrying a failed match inside its leading run."""
    lookbehind = f"(?<!{detector.leading_run})" if detector.leading_run else ""
    pattern = re.compile(detector.pattern)
    guarded_pattern = re.compile(lookbehind + detector.pattern)
    pos = 0
    while match := pattern.match(text, pos) or guarded_pattern.search(text, pos):
        yield match
        pos = match.end()
