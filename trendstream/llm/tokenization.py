"""Document tokenization using a tokenizer file from the ``tokenizers`` library.

Token ids are serialized between tasks as little-endian byte strings, with two bytes per id when
the vocabulary is small enough.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trendstream.llm import batches

# Characters that end a sentence in Latin, Arabic, Indic and East Asian scripts.
_SENTENCE_TERMINATORS = ".!?…؟।。！？"
# A plain word is a run of basic Latin or Cyrillic letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x130), *range(0x410, 0x450)])))
_PUNCTUATION = '!"#$%&()*+,-./:;=?@'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")
# Word-by-word encoding is enabled only if it matches the library's output on these texts.
_PROBE_TEXTS = [
    "one two",
    " It's\t3.5,\n\nor -  - so \r\n",
    "a\x0bb\x0cc",
    " ".join(
        [
            _LETTERS,
            _LETTERS[::-1],
            *(f"Word{mark} a{mark}{mark}." for mark in _PUNCTUATION),
        ]
    ),
]


class Vocabulary(NamedTuple):
    """A tokenizer's JSON ``definition``, end-of-document token id and vocabulary size."""

    definition: str
    end_id: int
    size: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Vocabulary:
        """Load a tokenizer file on the driver; executors receive its contents."""
        definition = Path(path).read_text(encoding="utf-8")
        ids = Tokenizer.from_str(definition).get_vocab().values()
        return cls(definition, end_id, max(*ids, end_id) + 1)

    @property
    def id_type(self) -> str:
        """The narrowest NumPy dtype for the token ids."""
        return "<u2" if self.size <= 1 << 16 else "<u4"


def tokenize(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids``, ``n_tokens`` and ``sentence_ends``.

    ``ids`` and ``n_tokens`` cover the full text plus the end-of-document token; no other special
    tokens are added. A null or blank text produces only that token. ``sentence_ends`` holds the
    exclusive end offset, in tokens, of each sentence that is followed by more text.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    return batches.with_computed_columns(
        documents.select("doc_id", "text"),
        "text",
        lambda texts: _get_cached_encoder(broadcast_vocabulary.value).encode(texts),
        "ids binary, n_tokens long, sentence_ends array<int>",
        2 * batches.CHUNK_BYTES,
    ).drop("text")


class Encoder:
    """Produces the same ids as ``tokenizers``, caching them per word if the tokenizer allows."""

    def __init__(self, vocabulary: Vocabulary, max_words: int = 1_500_000) -> None:
        self._vocabulary = vocabulary
        self._max_words = max_words
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        terminators = (
            *_SENTENCE_TERMINATORS,
            *filter(None, map(self._pre_tokenized, _SENTENCE_TERMINATORS)),
        )
        self._ends_sentence = np.zeros(vocabulary.size, bool)
        for token, token_id in tokenizer.get_vocab().items():
            self._ends_sentence[token_id] = token.removesuffix("</w>").endswith(
                terminators
            )
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_binary())
        self._spelling = {
            ord(letter): self._pre_tokenized(letter) for letter in _LETTERS
        }
        self._ids_of_marks = lru_cache(4096)(self._library_ids)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._splits_words = all(
            list(chain(*map(self._ids_of_word, text.split())))
            == self._library_ids(text)
            for text in [*_PROBE_TEXTS, *added_tokens]
        )

    def encode(self, texts: pa.Array) -> batches.Columns:
        """Return the token ids, token count and sentence end offsets of each text."""
        if self._splits_words:
            words = pc.ascii_split_whitespace(
                texts.fill_null("").cast(pa.large_string())
            )
            dict_encoded = words.flatten().dictionary_encode()
            encoded = self._remembered_ids(dict_encoded.dictionary).take(
                dict_encoded.indices
            )
            ids, word_ends = batches.from_byte_strings(
                encoded, self._vocabulary.id_type
            )
            offsets = word_ends[words.offsets.to_numpy()]
            candidate_ends = word_ends[np.diff(word_ends, prepend=0) > 0]
        else:
            encoded = self._encode_each(texts, self._library_ids)
            ids, offsets = batches.from_byte_strings(encoded, self._vocabulary.id_type)
            candidate_ends = np.arange(1, len(ids) + 1)
        sentence_ends = candidate_ends[self._ends_sentence[ids[candidate_ends - 1]]]
        sentence_ends = sentence_ends[
            offsets[np.searchsorted(offsets, sentence_ends)] != sentence_ends
        ]
        end_offsets = np.searchsorted(sentence_ends, offsets)
        relative_ends = batches.lists(
            sentence_ends - offsets[:-1].repeat(np.diff(end_offsets)), end_offsets
        )
        ids = np.insert(ids, offsets[1:], self._vocabulary.end_id)
        offsets = offsets + np.arange(len(offsets))
        return batches.to_byte_strings(ids, offsets), np.diff(offsets), relative_ends

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct ``words``, encoding and caching any misses.

        A full cache evicts its newer half, since older entries tend to be more frequent words.
        """
        if (
            len(self._words) > self._max_words
            or self._words.nbytes > 32 * self._max_words
        ):
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        # Hashing the small input and scanning the large cache is cheaper than the reverse.
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = self._encode_each(new_words, self._ids_of_word)
        self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._word_ids.take(cache_indices[:-1])

    def _encode_each(
        self, texts: pa.Array, encode_fn: Callable[[str], list[int]]
    ) -> pa.Array:
        ids, offsets = [], [0]
        for text in batches.as_strings(texts):
            ids += encode_fn(text)
            offsets.append(len(ids))
        return batches.to_byte_strings(
            np.array(ids, self._vocabulary.id_type), np.array(offsets)
        )

    def _ids_of_word(self, word: str) -> list[int]:
        """Encode a word. Plain words skip library preprocessing, which costs more than merging."""
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._library_ids(word)
        tokens = self._tokenizer.model.tokenize(match[1].translate(self._spelling))
        return [token.id for token in tokens] + self._ids_of_marks(match[2])

    def _pre_tokenized(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

    def _library_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def _get_cached_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    return Encoder(vocabulary)
