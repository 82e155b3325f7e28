"""Detect near-duplicate texts using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance ``d`` differ by at most ``d // segments`` bits in at least
one segment (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each
fingerprint is therefore indexed in one table per segment and probes those tables with the small
Hamming ball around its own segment. Candidates are then verified on the full distance.

Identical fingerprints are deduplicated before the search, skewed buckets are split into tiles, and
each task emits a spanning forest of its edges instead of every matching pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from trendstream.llm import batches
from trendstream.llm.components import EDGE_SCHEMA, spanning_stars, with_component_ids
from trendstream.llm.tiles import SHARD_PAIR_COLUMNS, in_tiles
from trendstream.operators.ranking import top_k
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize

_SEED = 42
_BUCKET_KEYS = ("segment", "value")
_WHITE_SPACE = re.compile(rb"\s")
# Chunk size for hashing long texts, and batch size for verifying candidate pairs.
_CHUNK_BYTES = 1 << 18
_CANDIDATE_BATCH_SIZE = 1 << 19


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of UTF-8 ``text``: the bitwise majority of shingle XXH64s.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words is hashed as a single shingle; a text with no words returns zero.
    """
    bit_counts, shingle_count, words = np.zeros(64, np.int64), 0, []
    for chunk in _iter_text_chunks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    if words and not shingle_count:
        return simhash(text, len(words))
    return int(np.packbits(2 * bit_counts > shingle_count).view("<i8")[0])


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    shard_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Fingerprints that differ in at most ``max_distance`` bits share an edge, and groups are the
    connected components. ``segments`` and ``shard_rows`` tune the search without changing results.

    Null and blank texts have fingerprint zero and are matched like any other. Duplicate rows are
    preserved. The minimum ignores null ids; a group with only null ids has a null ``component_id``.
    """
    if shingle_words < 1 or max_distance < 0 or not 2 <= segments <= 64:
        raise ValueError(
            "expected a shingle of 1 or more words, a distance, and 2 to 64 segments"
        )

    def compute_fingerprints(texts: pa.Array) -> batches.Columns:
        return [[simhash(text, shingle_words) for text in batches.as_bytes(texts)]]

    hashed = batches.with_computed_columns(
        documents, "text", compute_fingerprints, "fingerprint long"
    )
    hashed = materialize(hashed.select("doc_id", "fingerprint"))
    nodes = materialize(
        hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = link_similar_fingerprints(
        nodes.select("fingerprint"), max_distance, segments, shard_rows
    )
    components = with_component_ids(nodes.withColumn("node", col("fingerprint")), edges)
    return join_skewed(hashed, components, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``near_duplicate_groups``, unchanged.

    If several rows share that id, keep the first in text order. Rows with a null id cannot be
    deduplicated and are all kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    keyed_rows = documents.select("doc_id", struct("*").alias("row"))
    first_per_id = top_k(keyed_rows, 1, ["doc_id"], [col("row.text").asc_nulls_last()])
    deduplicated = first_per_id.join(canonical_ids, "doc_id", "left_semi").select(
        "row.*"
    )
    return deduplicated.union(documents.filter(col("doc_id").isNull()))


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, segments: int, shard_rows: int
) -> DataFrame:
    """Return edges connecting all distinct ``fingerprints`` within ``max_distance`` of each other."""
    bounds = list(pairwise(64 * n // segments for n in range(segments + 1)))
    values = array(
        *[_extract_bits(col("fingerprint"), low, high) for low, high in bounds]
    )
    table = fingerprints.select(posexplode(values).alias(*_BUCKET_KEYS), "fingerprint")
    flip_masks = _hamming_ball(
        max(high - low for low, high in bounds), max_distance // segments
    )
    neighbour = col("value").bitwiseXOR(col("flip"))
    # Probe only from the greater of two neighbouring values to avoid symmetric duplicates.
    probes = (
        table.withColumn(
            "flip", explode(array(*map(lit, flip_masks)).cast("array<long>"))
        )
        .filter(neighbour < col("value"))
        .select("segment", neighbour.alias("value"), "fingerprint")
    )
    matched = join_skewed(
        probes, table.select(*_BUCKET_KEYS).distinct(), _BUCKET_KEYS, "left_semi"
    )
    members = table.withColumn("is_entry", lit(1)).union(
        matched.withColumn("is_entry", lit(0))
    )
    tiles = in_tiles(materialize(members), _BUCKET_KEYS, "fingerprint", shard_rows)
    return batches.map_batches(
        tiles, partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
    )


def _verify_candidates(
    tiles: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[batches.Columns]:
    """Check the Hamming distance from every member of a tile to the tile's index entries."""
    keys = [*_BUCKET_KEYS, *SHARD_PAIR_COLUMNS]
    for batch in batches.rebatch_by_group(tiles, keys):
        members = batch["fingerprint"].to_numpy()
        offsets = batches.group_offsets(batch, keys)
        entries = np.flatnonzero(batch["is_entry"].to_numpy())
        entry_offsets = np.searchsorted(entries, offsets)
        starts = np.repeat(entry_offsets[:-1], np.diff(offsets))
        counts = np.repeat(np.diff(entry_offsets), np.diff(offsets))
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(counts) // _CANDIDATE_BATCH_SIZE)) + 1
        )
        for indices in np.split(np.arange(len(members)), split_points):
            left = np.repeat(members[indices], counts[indices])
            right = members[
                entries[batches.concat_ranges(starts[indices], counts[indices])]
            ]
            distances = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (distances > 0) & (distances <= max_distance)
            yield spanning_stars(left[is_match], right[is_match])


def _extract_bits(number: Column, low: int, high: int) -> Column:
    return shiftrightunsigned(number, low).bitwiseAND((1 << high - low) - 1)


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return every ``width``-bit mask with 1 to ``radius`` bits set."""
    bit_combinations = (
        bits for n in range(1, radius + 1) for bits in combinations(range(width), n)
    )
    return [sum(1 << bit for bit in bits) for bits in bit_combinations]


def _iter_text_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        space = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end
