"""Span-level language identification for mixed-language text.

A word's script narrows its candidates to the languages written in that script. Each candidate
scores the word by naive Bayes over hashed character n-grams. Viterbi decoding then finds the best
label sequence for the whole text, with a fixed penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, pmod, struct, xxhash64

from trendstream.llm import batches
from trendstream.llm.words import (
    OTHER_SCRIPT,
    Spellings,
    Words,
    script_classes,
    split_words,
)

UNDETERMINED = "und"
# Together with the number of n-gram buckets, this caps the model size at 64 MB.
MAX_LANGUAGES = 250

_BUCKET_BITS = 16
_LONGEST_NGRAM = 4
# Feature layout: the n-gram buckets, a "no n-gram" padding slot, then the scripts numbered from 1.
_NO_NGRAM = 1 << _BUCKET_BITS
_FEATURES = _NO_NGRAM + OTHER_SCRIPT + 1
# A language is considered to use a script if it covers at least this fraction of its letters.
_MIN_SCRIPT_SHARE = 0.02
_SPAN_SCHEMA = "struct<start: int, end: int, lang: string>"
_LANE_WORDS = 512


class LanguageModel(NamedTuple):
    """The name, log prior, n-gram log weights and script mask of each language."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    scripts: np.ndarray


def fit_languages(
    labelled: DataFrame, documents_per_language: int = 5_000
) -> LanguageModel:
    """Train a model on the ``text`` of rows with a non-null ``lang``.

    Languages with more than ``documents_per_language`` rows are downsampled to about that size by
    hashing ``doc_id``. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"expected at most {MAX_LANGUAGES} languages")
    counts = np.zeros((len(doc_counts), _FEATURES))
    if doc_counts:
        label = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
        bucket = pmod(xxhash64("doc_id"), lit(list(doc_counts.values()))[label])
        sample = labelled.filter(bucket < documents_per_language).select(
            label.alias("lang"), "text"
        )
        partials = batches.map_batches(
            sample, _count_features, "lang int, feature int, n double"
        )
        totals = partials.groupBy("lang", "feature").sum("n").toArrow()
        language, feature, total = (column.to_numpy() for column in totals.columns)
        counts[language, feature] = total
    ngram_freqs = _normalise_counts(counts[:, :_NO_NGRAM])
    script_freqs = _normalise_counts(counts[:, _NO_NGRAM:])
    # Smooth toward the mean across languages to limit the influence of a single rare n-gram.
    smoothed = (
        ngram_freqs + 0.01 * ngram_freqs.sum(axis=0) / max(len(doc_counts), 1) + 1e-9
    )
    weights = np.pad(np.log(smoothed), [(0, 0), (0, 1)]).astype(np.float32)
    priors = np.log(_normalise_counts(np.array([list(doc_counts.values())]))[0])
    return LanguageModel(
        list(doc_counts), priors, weights, script_freqs >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_spans``, ``lang_pred`` and ``score`` to ``documents``, using only ``text``.

    A span runs from its first word to its last, as a half-open range of code points. ``lang_pred``
    is the language whose spans contain the most letters. ``score`` is their fraction of all
    letters, with each span weighted by its posterior. Letters in a script that no language uses
    lower the score.

    If the text is null or has no letters, or the model has no languages, the result is ``und``
    with score 0 and no spans. Every row, including duplicates, is labelled without a shuffle.
    """
    if not 0 <= switch_penalty < np.inf:
        raise ValueError("expected a finite switch penalty of 0 or more")
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return batches.with_computed_columns(
        documents,
        "text",
        lambda texts: _predict_languages(
            batches.as_strings(texts), model_bc.value, switch_penalty
        ),
        f"lang_pred string, score double, lang_spans array<{_SPAN_SCHEMA}>",
        batches.CHUNK_BYTES * 8 // max(len(model.languages), 8),
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the ``documents`` whose predicted language scores at least ``min_score``, unchanged.

    Texts that are null or have no letters are always dropped. If the model has no languages, all
    other rows are kept.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    packed = documents.select("text", struct("*").alias("row"))
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return identify_languages(packed, model).filter(is_identified).select("row.*")


def viterbi(
    scores: np.ndarray,
    offsets: np.ndarray,
    switch_penalty: float,
    lane_words: int = _LANE_WORDS,
) -> np.ndarray:
    """Decode each word's best label from ``scores[label, word]``, with texts split at ``offsets``.

    Texts are split into chunks (lanes) that are decoded in parallel from a speculative start state.
    A lane is recomputed until its start state matches the previous lane's end state. States quickly
    converge regardless of their start (Maleki et al., "Parallelizing Dynamic Programming Through
    Rank Convergence", 2014), so two passes usually suffice. ``lane_words`` never affects the labels.
    """
    lane_counts = -(-np.diff(offsets) // lane_words)
    lane_indices = batches.concat_ranges(0, lane_counts)
    starts = offsets[:-1].repeat(lane_counts) + lane_indices * lane_words
    lengths = np.minimum(offsets[1:].repeat(lane_counts) - starts, lane_words)
    start_states, end_states = np.zeros((2, len(scores), len(starts)), scores.dtype)
    trellis = np.empty_like(scores)
    is_stale = np.ones(len(starts), bool)
    passes = 0
    while is_stale.any():
        # If two passes do not converge, stop speculating and wait for each lane's predecessor.
        ready = np.flatnonzero(
            is_stale if passes < 2 else is_stale & ~np.roll(is_stale, 1)
        )
        ready = ready[np.argsort(-lengths[ready], kind="stable")]
        states = start_states.take(ready, axis=1)
        first_words = starts[ready]
        for step, n_active in enumerate(
            np.searchsorted(-lengths[ready], -np.arange(lengths[ready[0]]))
        ):
            idx = first_words[:n_active] + step
            updated = states[:, :n_active] + scores.take(idx, axis=1)
            updated -= updated.max(axis=0)
            trellis[:, idx], states[:, :n_active] = updated, np.maximum(
                updated, -switch_penalty
            )
        end_states[:, ready], is_stale[ready] = states, False
        next_start_states = np.where(
            lane_indices > 0, np.roll(end_states, 1, axis=1), 0
        )
        is_stale |= (next_start_states != start_states).any(axis=0)
        start_states = next_start_states
        passes = passes + 1
    return _trace_back(trellis, offsets, switch_penalty)


def _trace_back(
    trellis: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Backtrack through the Viterbi trellis to recover each word's label.

    A word takes the next word's label if that scores within ``switch_penalty`` of its own best.
    Words with no other label that close are unambiguous, so backtracking starts from all of them.
    """
    labels = trellis.argmax(axis=0)
    within_penalty = trellis >= -switch_penalty
    is_ambiguous = within_penalty.sum(axis=0, dtype=np.uint16) > 1
    is_ambiguous[offsets[offsets > 0] - 1] = False
    idx = np.flatnonzero(is_ambiguous[:-1] & ~is_ambiguous[1:])
    while idx.size:
        next_labels = labels[idx + 1]
        labels[idx] = np.where(
            within_penalty[next_labels, idx], next_labels, labels[idx]
        )
        idx = idx[is_ambiguous[idx - 1]] - 1
    return labels


def _predict_languages(
    texts: list[str], model: LanguageModel, switch_penalty: float
) -> batches.Columns:
    words = split_words(texts, script_classes())
    if not model.languages or not words.start.size:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    has_words = np.diff(words.offsets) > 0
    first_words = words.offsets[:-1][has_words]
    scores, is_known = _score_words(words, model)
    scores[:, first_words] += model.priors[:, None]
    labels = viterbi(scores, words.offsets, switch_penalty)

    starts = np.union1d(first_words, np.flatnonzero(np.diff(labels)) + 1)
    ends = np.r_[starts[1:], len(labels)] - 1
    span_labels = labels[starts]
    totals = np.add.reduceat(scores, starts, axis=1, dtype=np.float64)
    posterior = np.exp(
        totals[span_labels, np.arange(len(starts))] - np.logaddexp.reduce(totals)
    )
    word_lengths = words.end - words.start
    known_letters = np.add.reduceat(word_lengths * is_known, starts)

    span_offsets = np.searchsorted(starts, words.offsets)
    text_lang_idx = np.arange(len(texts)).repeat(np.diff(span_offsets)), span_labels
    letter_counts, weighted_counts = np.zeros((2, len(texts), len(model.languages)))
    # Count at least half a letter so a span in an unknown script can still set the prediction.
    np.add.at(letter_counts, text_lang_idx, np.maximum(known_letters, 0.5))
    np.add.at(weighted_counts, text_lang_idx, known_letters * posterior)
    top_labels = letter_counts.argmax(axis=1)
    total_letters = np.diff(
        batches.lengths_to_offsets(word_lengths)[words.offsets]
    ).clip(1)
    score = (weighted_counts[np.arange(len(texts)), top_labels] / total_letters).clip(
        0, 1
    )

    names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [words.start[starts], words.end[ends], names.take(span_labels)],
        ["start", "end", "lang"],
    )
    predicted = names.take(np.where(has_words, top_labels, len(model.languages)))
    return predicted, score, batches.lists(spans, span_offsets)


def _score_words(words: Words, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log score per language, and whether any language uses its script."""
    totals = np.hstack([_sum_ngram_weights(chunk, model) for chunk in words.vocabulary])
    is_candidate = model.scripts[
        :, np.concatenate(list(map(_detect_scripts, words.vocabulary)))
    ]
    is_known = is_candidate.any(axis=0)
    # Rescale because every character was counted once per n-gram length.
    scores = np.where(is_candidate, totals / _LONGEST_NGRAM, -np.inf)
    scores[:, ~is_known] = 0
    return scores.take(words.spelling, axis=1), is_known[words.spelling]


def _sum_ngram_weights(spellings: Spellings, model: LanguageModel) -> list[np.ndarray]:
    ngrams, offsets = _hash_ngrams(spellings)
    return [
        np.add.reduceat(row.take(ngrams).sum(axis=0), offsets[:-1])
        for row in model.weights
    ]


def _hash_ngrams(spellings: Spellings) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each character n-gram, by length (row) and position (column).

    Each spelling is padded with a space on both sides. The second array holds their start offsets.
    """
    lengths = np.diff(spellings.offsets)
    offsets = batches.lengths_to_offsets(lengths + 2)
    padded = np.full(offsets[-1] + _LONGEST_NGRAM, ord(" "), np.uint32)
    padded[batches.concat_ranges(offsets[:-1] + 1, lengths)] = spellings.chars
    hashes = np.uint32(0)
    buckets = np.empty((_LONGEST_NGRAM, offsets[-1]), np.intp)
    for shift in range(_LONGEST_NGRAM):
        hashes = (
            hashes ^ hashes >> 15 ^ padded[shift : shift + offsets[-1]]
        ) * 0x9E3779B1
        buckets[shift] = hashes >> 32 - _BUCKET_BITS
        buckets[shift, offsets[1:, None] - np.arange(1, shift + 1)] = _NO_NGRAM
    return buckets, offsets


def _detect_scripts(spellings: Spellings) -> np.ndarray:
    return script_classes()[spellings.chars[spellings.offsets[:-1]]]


def _count_features(labelled: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
    for batch in labelled:
        for language in batch["lang"].unique().to_pylist():
            counts = np.zeros(_FEATURES)
            for texts in batches.chunk_array(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = split_words(batches.as_strings(texts), script_classes())
                freqs = np.bincount(words.spelling)
                counts += sum(
                    _build_feature_vector(chunk, freqs[chunk.numbers])
                    for chunk in words.vocabulary
                )
            counts[_NO_NGRAM] = 0
            feature_ids = np.flatnonzero(counts)
            yield np.full(len(feature_ids), language), feature_ids, counts[feature_ids]


def _build_feature_vector(spellings: Spellings, freqs: np.ndarray) -> np.ndarray:
    """Count the features in ``spellings``, weighted by the term frequencies in ``freqs``."""
    ngrams, offsets = _hash_ngrams(spellings)
    counts = sum(
        np.bincount(row, freqs.repeat(np.diff(offsets)), _FEATURES) for row in ngrams
    )
    letter_counts = freqs * np.diff(spellings.offsets)
    counts[_NO_NGRAM:] += np.bincount(
        _detect_scripts(spellings), letter_counts, OTHER_SCRIPT + 1
    )
    return counts


def _normalise_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=1, keepdims=True).clip(1)
