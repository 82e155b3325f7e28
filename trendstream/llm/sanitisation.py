"""Redact PII and any terms in the same text that could re-identify it.

The protected entities are the values detected by ``personal_data``. Masking them is not enough if
another term, such as a surname, can be linked to one through the corpus. Following Sánchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term ``t``
*discloses* this fraction of the information content of an entity ``c``:

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

Probabilities are relative document frequencies; ``p(c, t)`` counts documents containing both, at
any distance. A term above the disclosure threshold is generalised to its prefix. If the prefix
also exceeds the threshold, or is the whole term, the term is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    log,
    md5,
    struct,
    try_divide,
    unhex,
    xxhash64,
)
from xxhash import xxh64_intdigest

from trendstream.llm import batches
from trendstream.llm.personal_data import (
    PII_CANDIDATE_PATTERN,
    Span,
    find_personal_data,
    find_adjacent_personal_data,
)
from trendstream.llm.words import Spellings, Words, mixed, split_words, term_classes
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"

_PREFIX_LENGTH = 2
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
# A form is the hash of a term or of its generalised prefix.
_CONTENTS_SCHEMA = "text_key binary, entities array<long>, forms array<long>"
# A task merges and flushes its buffered form counts once they exceed this many entries.
_MAX_BUFFERED_FORMS = 2_000_000


def sanitise(documents: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Add the ``spans`` of PII and revealing terms, and a redacted ``clean_text``, to each row.

    Every term in a text is scored against every entity in that text. If any score exceeds
    ``max_disclosure``, all occurrences of the term in that text are redacted. Texts without PII
    are therefore unchanged. ``spans`` lists PII in ``find_personal_data`` order, followed by the
    ``generalised`` and ``removed`` terms. The latter include matches from
    ``find_adjacent_personal_data``. See ``redact`` for how each span is replaced.

    A null text has no spans and stays null. Duplicate rows are counted and returned separately.
    Only texts that may contain PII are shuffled; the others contribute only counts.
    """
    is_suspect = coalesce(col("text").rlike(PII_CANDIDATE_PATTERN), lit(False))
    documents = documents.drop("spans", "clean_text")
    suspects = documents.filter(is_suspect).select(
        unhex(md5("text")).alias("text_key"), struct("*").alias("row")
    )
    contents = materialize(
        _distinct_contents(suspects.select("text_key", "row.text")), "zstd"
    )
    revealing = materialize(_find_revealing_forms(contents, documents, max_disclosure))
    marked = join_skewed(suspects, revealing, "text_key", "left")
    redacted = batches.with_computed_columns(
        marked,
        struct("row.text", "forms"),
        _redact_batch,
        f"spans {_SPANS_SCHEMA}, clean_text string",
    )
    unchanged = documents.filter(~is_suspect).select(
        "*", array().cast(_SPANS_SCHEMA), "text"
    )
    return redacted.select("row.*", "spans", "clean_text").union(unchanged)


def redact(text: str, spans: list[Span]) -> str:
    """Replace generalised terms with a prefix (``Ko*``) and other spans with a label (``[EMAIL]``).

    Overlapping spans are merged and use the kind of the first span.
    """
    pieces, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            generalised = f"{text[start : start + _PREFIX_LENGTH]}*"
            pieces += [
                text[cursor:start],
                generalised if kind == GENERALISED else f"[{kind.upper()}]",
            ]
        cursor = max(cursor, end)
    return "".join([*pieces, text[cursor:]])


def _distinct_contents(texts: DataFrame) -> DataFrame:
    """Return ``entities``, ``forms`` and the number of ``copies`` per distinct text with PII."""
    by_text = batches.map_batches(texts, _extract_contents, _CONTENTS_SCHEMA).groupBy(
        "text_key"
    )
    first_values = [first(name).alias(name) for name in ("entities", "forms")]
    return by_text.agg(*first_values, count("*").alias("copies"))


def _find_revealing_forms(
    contents: DataFrame, documents: DataFrame, max_disclosure: float
) -> DataFrame:
    """Return the ``forms`` per ``text_key`` that exceed ``max_disclosure`` for any of its entities."""
    inverse_frequency = float(documents.count()) / col("with_entity")
    # A form co-occurs with an entity in at most ``with_entity`` documents. If its document
    # frequency is above this bound, it cannot exceed the threshold, so the pair can be pruned.
    bound = ceil(col("with_entity") * F.pow(inverse_frequency, 1.0 - max_disclosure))
    entities = materialize(_entities_by_text(contents).withColumn("bound", bound))
    pairs = materialize(_pairs_within_bounds(contents, entities, documents), "zstd")
    counts = pairs.groupBy("entity", "form", "with_entity", "with_form").agg(
        F.sum("copies").alias("with_both")
    )
    information_content = log(inverse_frequency)
    pmi = information_content + log(col("with_both") / col("with_form"))
    revealing = counts.filter(try_divide(pmi, information_content) > max_disclosure)
    matched_pairs = join_skewed(pairs, revealing, ["entity", "form"], "left_semi")
    return matched_pairs.groupBy("text_key").agg(collect_set("form").alias("forms"))


def _entities_by_text(contents: DataFrame) -> DataFrame:
    """Return one row per text and ``entity``, with its document frequency in ``with_entity``.

    Entities that occur in exactly the same texts have the same disclosure scores, so they are
    merged and keyed by a hash of those texts. A long list of addresses then produces only one
    pair per term.
    """
    text_entities = contents.select(
        "text_key", "copies", explode("entities").alias("value")
    )
    entities = text_entities.groupBy("value").agg(
        bit_xor(xxhash64("text_key")).alias("entity"),
        F.sum("copies").alias("with_entity"),
    )
    return join_skewed(text_entities, entities, "value").drop("value").distinct()


def _pairs_within_bounds(
    contents: DataFrame, entities: DataFrame, documents: DataFrame
) -> DataFrame:
    """Pair each text's ``entities`` with its forms that occur in at most ``bound`` documents."""
    partial_counts = batches.map_batches(
        documents.select("text"), _count_forms, "form long, n long"
    )
    form_counts = partial_counts.groupBy("form").agg(F.sum("n").alias("with_form"))
    max_bounds = entities.groupBy("text_key").agg(F.max("bound").alias("bound"))
    text_forms = contents.join(max_bounds, "text_key").select(
        "text_key", "bound", explode("forms").alias("form")
    )
    is_within_bound = col("with_form") <= col("bound")
    rare_forms = (
        join_skewed(text_forms, form_counts, "form")
        .filter(is_within_bound)
        .drop("bound")
    )
    return (
        join_skewed(rare_forms, entities, "text_key")
        .filter(is_within_bound)
        .drop("bound")
    )


def _extract_contents(suspects: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
    for batch in batches.chunk_batches(suspects, "text"):
        yield from batches.rows_to_columns(
            (
                key,
                entities,
                np.unique(_hash_word_forms(split_words([text], term_classes()))),
            )
            for key, text in zip(
                batch["text_key"].to_pylist(), batches.as_strings(batch["text"])
            )
            if (entities := _entities(text))
        )


def _terms_outside_spans(terms: np.ndarray, spans: list[Span]) -> np.ndarray:
    """Return the ``terms`` that do not overlap any span. ``spans`` must not be empty."""
    starts, ends = np.array(
        sorted((span.start, span.end) for span in spans), np.int32
    ).T
    running_max_end = np.maximum.accumulate(np.insert(ends, 0, 0))
    return terms[running_max_end[np.searchsorted(starts, terms[:, 1])] <= terms[:, 0]]


def _entities(text: str) -> list[int]:
    """Return the hashes of the distinct entities in ``text``."""
    return list(
        {
            _hash_entity(kind, text[start:end])
            for kind, start, end in find_personal_data(text)
        }
    )


def _hash_entity(kind: str, value: str) -> int:
    """Hash an entity, ignoring case and the formatting of card and phone numbers."""
    normalised = (
        "".join(filter(str.isdigit, value))
        if kind in ("card", "phone")
        else value.lower()
    )
    return xxh64_intdigest(f"{kind}:{normalised}".encode()) >> 1


def _hash_word_forms(words: Words) -> np.ndarray:
    """Return two rows of hashes: one for the full spellings and one for their prefixes."""
    return np.hstack(list(map(_hash_spellings, words.vocabulary)))


def _hash_spellings(spellings: Spellings) -> np.ndarray:
    positions = batches.concat_ranges(0, np.diff(spellings.offsets))
    char_hashes = mixed(positions.view(np.uint64) << 32 | spellings.chars)
    term_hashes = np.add.reduceat(char_hashes, spellings.offsets[:-1])
    prefix_hashes = np.add.reduceat(
        char_hashes * (positions < _PREFIX_LENGTH), spellings.offsets[:-1]
    )
    return np.array([term_hashes, mixed(prefix_hashes)]).view(np.int64)


def _count_forms(documents: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
    """Yield partial document frequencies for the forms in a partition."""
    buffer: list[np.ndarray] = []
    for texts in (
        texts for batch in documents for texts in batches.chunk_array(batch["text"])
    ):
        words = split_words(batches.as_strings(texts), term_classes())
        text_indices = np.arange(len(texts)).repeat(np.diff(words.offsets))
        for hashes in _hash_word_forms(words):
            forms, form_indices = np.unique(hashes, return_inverse=True)
            pair_keys = np.sort(form_indices[words.spelling] << 32 | text_indices)
            buffer.append(
                np.array(
                    [
                        forms,
                        np.bincount(
                            pair_keys[np.diff(pair_keys, prepend=-1) > 0] >> 32
                        ),
                    ]
                )
            )
        if sum(counts.shape[1] for counts in buffer) > _MAX_BUFFERED_FORMS:
            yield _merge_counts(buffer)
            buffer = []
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(partial_counts: list[np.ndarray]) -> batches.Columns:
    forms, counts = np.concatenate(partial_counts, axis=1)
    unique_forms, form_indices = np.unique(forms, return_inverse=True)
    return unique_forms, np.bincount(form_indices, counts).astype(np.int64)


def _redact_batch(marked: pa.StructArray) -> batches.Columns:
    texts, forms = marked.flatten()
    texts = batches.as_strings(texts)
    spans = list(map(_find_redaction_spans, texts, forms.to_pylist()))
    return spans, list(map(redact, texts, spans))


def _find_redaction_spans(text: str, revealing: list[int] | None) -> list[Span]:
    """Return spans for the PII in ``text`` and every occurrence of a ``revealing`` term."""
    pii_spans = find_personal_data(text)
    extra_spans = [
        span._replace(kind=REMOVED)
        for span in find_adjacent_personal_data(text, pii_spans)
    ]
    if revealing:
        words = split_words([text], term_classes())
        term_reveals, prefix_reveals = np.isin(_hash_word_forms(words), revealing)
        terms = np.column_stack([words.start, words.end, words.spelling])
        occurrences = _terms_outside_spans(
            terms[term_reveals[words.spelling]], pii_spans + extra_spans
        )
        for start, end, spelling in occurrences.tolist():
            can_generalise = (
                end - start > _PREFIX_LENGTH and not prefix_reveals[spelling]
            )
            extra_spans.append(
                Span(GENERALISED if can_generalise else REMOVED, start, end)
            )
    return pii_spans + sorted(extra_spans)
