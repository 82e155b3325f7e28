"""Vectorized tokenization of text batches into arrays of word positions and vocabulary ids."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trendstream.llm import batches

# Inclusive Unicode code point ranges of the scripts used for language detection.
SCRIPT_RANGES = {
    "Latin": [
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0xA640, 0xA69F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Oriya": [(0xB00, 0xB7F)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script ids start at 1 and follow the order above. All other scripts share this id.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1

# Sentinel for combining marks, which inherit the class of the preceding character.
_MARK = 255
# Cased letters and the combining marks of all scripts lie below this code point.
_TWO_PLANES_SIZE = 0x20000
# Approximate chunk size in characters, which bounds the size of per-character arrays.
STRETCH_CHARS = 1 << 20


class Spellings(NamedTuple):
    """A vocabulary batch: ids in ``numbers``, code points in ``chars`` delimited by ``offsets``."""

    numbers: slice
    chars: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Tokenized texts, where text ``n`` has the words from ``offsets[n]`` to ``offsets[n + 1]``.

    ``start`` and ``end`` are code point positions in the word's text, and ``spelling`` is the id of
    its lowercase form. ``vocabulary`` holds the distinct forms in one or more batches.
    """

    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spelling: np.ndarray
    vocabulary: list[Spellings]


def split_words(texts: list[str], char_classes: np.ndarray) -> Words:
    """Split texts into maximal runs of characters with the same non-zero class.

    ``char_classes`` maps each code point to its class.
    """
    starts, ends, encoded_chunks = zip(
        *_split_words_by_chunk(" ".join(texts), char_classes)
    )
    start = np.concatenate(starts)
    end = np.concatenate(ends)
    text_starts = batches.lengths_to_offsets([len(text) + 1 for text in texts]).astype(
        np.int32
    )
    offsets = np.searchsorted(start, text_starts)
    shift = np.repeat(text_starts[:-1], np.diff(offsets))
    encoded = pa.chunked_array(encoded_chunks).unify_dictionaries().combine_chunks()
    vocabulary = list(_batch_spellings(encoded.dictionary))
    return Words(
        offsets, start - shift, end - shift, encoded.indices.to_numpy(), vocabulary
    )


@cache
def script_classes() -> np.ndarray:
    """Return character classes that map letters to script ids, so each word has one script."""
    scripts = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            scripts[first : last + 1] = script_id
    scripts[~np.strings.isalpha(_all_characters())] = 0
    scripts[
        [n for n in range(_TWO_PLANES_SIZE) if unicodedata.category(chr(n))[0] == "M"]
    ] = _MARK
    return scripts


@cache
def term_classes() -> np.ndarray:
    """Return character classes that treat each alphanumeric run as a word."""
    is_alnum = np.strings.isalnum(_all_characters())
    return np.where(script_classes() == _MARK, _MARK, is_alnum).astype(np.uint8)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit ``values`` with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _split_words_by_chunk(text: str, char_classes: np.ndarray) -> Iterator[tuple]:
    """Yield starts, ends and dictionary-encoded words per chunk. Words never span chunks."""
    chunk_start = 0
    while chunk_start <= len(text):
        chunk_end = chunk_start + STRETCH_CHARS
        while chunk_end < len(text) and char_classes[ord(text[chunk_end])]:
            chunk_end += 1
        chars = np.frombuffer(
            f" {text[chunk_start:chunk_end]} ".encode("utf-32-le"), "<u4"
        )
        classes = char_classes[chars]
        if (is_mark := classes == _MARK).any():
            classes = classes[
                np.maximum.accumulate(
                    np.arange(len(classes), dtype=np.int32) * ~is_mark
                )
            ]
        boundaries = np.flatnonzero(classes[1:] != classes[:-1]).astype(np.int32)
        start_indices = np.flatnonzero(classes[boundaries + 1])
        start = boundaries[start_indices]
        end = boundaries[start_indices + 1]
        letters = _build_lowercase_table()[chars[classes > 0]]
        offsets = batches.lengths_to_offsets(end - start)
        yield chunk_start + start, chunk_start + end, batches.to_byte_strings(
            letters, offsets
        ).dictionary_encode()
        chunk_start = chunk_end


def _batch_spellings(spellings: pa.Array) -> Iterator[Spellings]:
    start = 0
    for chunk in list(batches.chunk_array(spellings, 4 * STRETCH_CHARS)) or [spellings]:
        yield Spellings(
            slice(start, start + len(chunk)), *batches.from_byte_strings(chunk, "<u4")
        )
        start += len(chunk)


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")


@cache
def _build_lowercase_table() -> np.ndarray:
    lower = np.arange(sys.maxunicode + 1, dtype="<u4")
    lower[:_TWO_PLANES_SIZE] = [ord(chr(n).lower()[0]) for n in range(_TWO_PLANES_SIZE)]
    return lower
