"""Tests for detecting and redacting PII and the terms that disclose it.

All names, addresses and numbers are synthetic.
"""

import hashlib
import math
import random
import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.support import assert_rows_equal
from trendstream.llm import queries
from trendstream.llm.personal_data import (
    KINDS,
    PII_CANDIDATE_PATTERN,
    find_personal_data,
)
from trendstream.llm.sanitisation import redact, sanitise

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "256",
    "0255",
    "1.2.3",
    "4111 1111 1111 1111",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pii_detection_matches_leftmost_regex_reference(text):
    assert find_personal_data(text) == reference_spans(text)
    assert re.search(PII_CANDIDATE_PATTERN, text) or not reference_spans(text)


def test_pii_detection_takes_linear_time_on_repeated_characters():
    start_time = time.process_time()
    assert find_personal_data("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1") == []
    assert time.process_time() - start_time < 10


def test_redact_merges_overlapping_spans():
    text = "at 10.0.0.1@host.example now"
    assert redact(text, find_personal_data(text)) == "at [EMAIL] now"


def test_pii_report_lists_all_detected_spans_on_edge_cases(spark, corpus_dir):
    expected = []
    for document in EDGE_CASE_DOCUMENTS:
        spans = find_personal_data(document.text or "")
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = Counter(span.kind for span in spans)
        expected.append(
            (
                document.doc_id,
                *[counts[k] for k in KINDS],
                hashlib.sha256(serialised_spans.encode()).hexdigest(),
            )
        )
    report = queries.personal_data_report(spark, corpus_dir).collect()
    assert_rows_equal([row[:6] for row in report], expected)
    (serialised_spans,) = [row.spans for row in report if row.spans]
    assert serialised_spans.startswith("email:11:35,ip:62:72,phone:39:56,")


def test_generalises_or_removes_disclosing_terms_and_keeps_common_terms(spark):
    pii_text = "Write to Kowalczyk Xu Qyburn at jk@mail.example today"
    rows = [(n, "Write to the kontor today") for n in range(60)]
    sanitised_df = sanitise(
        create_documents_df(
            spark, [*rows, (100, pii_text), (101, pii_text), (102, None)]
        )
    )
    redacted = "Write to Ko* [REMOVED] [REMOVED] at [EMAIL] today".replace(
        " at ", " [REMOVED] "
    )
    assert_rows_equal(
        sanitised_df.select("doc_id", "clean_text"),
        [*rows, (100, redacted), (101, redacted), (102, None)],
    )


def test_disclosing_term_is_redacted_throughout_document(spark):
    filler = "the kontor is open " * 5
    pii_text = f"Kowalczyk kowalczyk@mail.example {filler}so ask KOWALCZYK or Nowak"
    rows = [(n, filler) for n in range(60)]
    sanitised_row = (
        sanitise(create_documents_df(spark, [*rows, (100, pii_text)]))
        .filter("doc_id = 100")
        .first()
    )
    assert (
        sanitised_row.clean_text
        == f"Ko* [EMAIL] {filler}[REMOVED] [REMOVED] KO* [REMOVED] [REMOVED]"
    )
    kinds = [span.kind for span in sanitised_row.spans]
    assert kinds == ["email"] + ["generalised"] * 2 + ["removed"] * 4


@pytest.mark.parametrize("adjacent", [9, 0])
def test_disclosing_term_is_redacted_regardless_of_distance_to_entity(spark, adjacent):
    filler = "the kontor is open " * 50
    texts = [f"{filler}Kowalczyk jk@mail.example"] * adjacent
    texts += [f"Kowalczyk {filler}jk@mail.example"] * (10 - adjacent) + [filler] * 60
    redacted = [
        t.replace("Kowalczyk", "Ko*").replace("jk@mail.example", "[EMAIL]")
        for t in texts
    ]
    sanitised_df = sanitise(create_documents_df(spark, enumerate(texts)))
    assert_rows_equal(
        sanitised_df.select("doc_id", "clean_text"), list(enumerate(redacted))
    )


def test_term_inside_entity_counts_as_cooccurrence(spark):
    texts = (
        ["Kowalczyk kowalczyk@mail.example"]
        + ["kowalczyk@mail.example"] * 9
        + ["kontor"] * 60
    )
    sanitised_row = (
        sanitise(create_documents_df(spark, enumerate(texts)))
        .filter("doc_id = 0")
        .first()
    )
    assert sanitised_row.clean_text == "Ko* [EMAIL]"


def test_disclosure_threshold_boundary_for_each_entity(spark):
    # The email is in 4 of 100 documents: a term in all 4 exceeds 0.5 if its document frequency
    # is below 20. Both IPs are in one document: a term there exceeds 0.5 if it is below 10.
    texts = ["Kowalczyk Kozak Konrad Kolb jk@mail.example 10.0.0.1 10.0.0.2"]
    texts += ["Kowalczyk Kozak jk@mail.example"] * 3
    background = (
        ["Kowalczyk"] * 15
        + ["Kozak"] * 17
        + ["Konrad"] * 8
        + ["Kolb"] * 10
        + ["kontor"] * 46
    )
    redacted = ["Ko* Kozak Ko* Kolb [EMAIL] [IP] [IP]"] + ["Ko* Kozak [EMAIL]"] * 3
    sanitised_df = sanitise(
        create_documents_df(spark, enumerate(texts + background)), 0.5
    )
    assert_rows_equal(
        sanitised_df.select("doc_id", "clean_text"),
        list(enumerate(redacted + background)),
    )


def test_adjacent_pii_values_are_removed_without_counting_as_matches(spark):
    card = "4111111111111111"
    phone = "+1 (555) 010-9999"
    cases = [
        (f"{card} {card}", ["removed", "removed"], "[REMOVED] [REMOVED]"),
        (f"{phone} {card}", ["removed", "removed"], "[REMOVED] [REMOVED]"),
        (f"😀 {phone} 10.20.30.40", ["ip", "removed"], "😀 [REMOVED] [IP]"),
        ("4111 1111 1111 1111 1.2.3.4", ["ip", "removed"], "[REMOVED] [IP]"),
        (f"{card}{card} 4111111111111112", [], f"{card}{card} 4111111111111112"),
    ]
    documents = create_documents_df(spark, enumerate(text for text, *_ in cases))
    sanitised_df = sanitise(documents, max_disclosure=2).sort("doc_id")
    assert sanitised_df.select("text", "spans.kind", "clean_text").collect() == cases


def test_redacted_terms_match_reference_pmi_calculation(spark):
    rng, threshold = random.Random(5), 0.5
    texts = [generate_text(n, 25).replace(".", "").split() for n in range(150)]
    for words in texts[:60]:
        words.insert(rng.randrange(25), f"user{rng.randrange(25)}@mail.example")
    doc_freq = Counter(word for words in texts for word in set(words))
    pairs = []
    for doc_id, words in enumerate(texts[:60]):
        (email_index,) = [i for i, word in enumerate(words) if "@" in word]
        pairs += [
            (doc_id, i, words[email_index], word)
            for i, word in enumerate(words)
            if i != email_index
        ]
    cooccurrences = Counter(
        pair[1:] for pair in {(doc_id, *pair) for doc_id, _, *pair in pairs}
    )

    def compute_disclosure(entity, term):
        pmi = math.log(
            150 * cooccurrences[entity, term] / doc_freq[entity] / doc_freq[term]
        )
        return pmi / math.log(150 / doc_freq[entity])

    disclosing_terms = {
        (doc_id, term)
        for doc_id, _, entity, term in pairs
        if compute_disclosure(entity, term) > threshold
    }
    expected = [
        (doc_id, len(" ".join([*words[:i], ""])))
        for doc_id, words in enumerate(texts)
        for i, word in enumerate(words)
        if (doc_id, word) in disclosing_terms
    ]
    actual = sanitise(
        create_documents_df(spark, enumerate(map(" ".join, texts))), threshold
    ).collect()
    assert 20 < len(expected) < len(pairs)
    assert_rows_equal(
        [
            (r.doc_id, span.start)
            for r in actual
            for span in r.spans
            if span.kind != "email"
        ],
        expected,
    )
