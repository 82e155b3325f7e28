"""Tests that word splitting matches a reference regex regardless of chunk boundaries."""

import re
import tracemalloc
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from trendstream.llm import words

REFERENCE_WORD_PATTERN = re.compile("[aAb][aAb\u0301]*|я[я\u0301]*")


@settings(deadline=None)
@given(
    st.lists(st.text("aAbя\u0301 .😀", max_size=30), max_size=4),
    st.sampled_from([1, 3, 99]),
)
def test_split_words_matches_reference_regex(texts, chunk_chars):
    with patch.object(words, "STRETCH_CHARS", chunk_chars):
        result = words.split_words(texts, words.script_classes())
    terms = [
        "".join(map(chr, part.chars[start:end]))
        for part in result.vocabulary
        for start, end in zip(part.offsets, part.offsets[1:])
    ]
    assert len(terms) == len(set(terms)) == result.vocabulary[-1].numbers.stop
    word_spans = list(
        zip(result.start, result.end, [terms[term_id] for term_id in result.spelling])
    )
    for text, start_index, end_index in zip(texts, result.offsets, result.offsets[1:]):
        assert word_spans[start_index:end_index] == [
            (*m.span(), m[0].lower()) for m in REFERENCE_WORD_PATTERN.finditer(text)
        ]


def test_peak_memory_per_character_is_bounded_for_long_text():
    text = "several unremarkable words " * 800_000
    classes = words.script_classes()
    tracemalloc.start()
    try:
        result = words.split_words([text], classes)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(result.start) == 2_400_000 and peak_bytes < 5 * len(text)
