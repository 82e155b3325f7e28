"""Tests for SimHash grouping, tiling and connected components against brute-force references."""

import random
import re
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text
from tests.llm.graphs import reference_components
from tests.support import assert_rows_equal, configured
from trendstream.llm import queries, simhash
from trendstream.llm.components import EDGE_SCHEMA, connected_components
from trendstream.llm.tiles import SHARD_PAIR_COLUMNS, in_tiles


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@given(st.text("aAÉé \t\n\x1c ", max_size=40))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.simhash(text.encode()) % 2**64 == reference_fingerprint(text)


def test_simhash_groups_match_brute_force_on_edge_cases(spark, corpus_dir):
    rows = [
        (document.doc_id, reference_fingerprint(document.text))
        for document in EDGE_CASE_DOCUMENTS
    ]
    groups = reference_components(
        rows, (p for p in combinations(rows, 2) if (p[0][1] ^ p[1][1]).bit_count() <= 3)
    )
    min_doc_ids = {
        row: min({doc_id for doc_id, _ in group} - {None}, default=None)
        for row, group in groups.items()
    }
    expected = [(row[0], f"{row[1]:016x}", min_doc_ids[row]) for row in rows]
    assert_rows_equal(queries.simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (3, 4), (7, 3)])
def test_connectivity_is_preserved_in_skewed_buckets(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, *(rng.getrandbits(64) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(1, 64, 2), rng.randint(1, 9)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [[value] for value in fingerprints], "fingerprint long"
    )
    edges = simhash.link_similar_fingerprints(
        fingerprints_df, distance, segments, shard_rows=8
    ).collect()
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def test_connected_components_span_tasks_and_batches(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-40, 40), 80)
    edges = [
        *pairwise(chain),
        *[(500, leaf) for leaf in range(100, 190)],
        (600, 601),
        (600, 601),
    ]
    edges_df = spark.createDataFrame(
        [sorted(edge, reverse=True) for edge in edges], EDGE_SCHEMA
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual = connected_components(edges_df.repartition(4), task_links=60).collect()
    groups = reference_components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        actual,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )


def test_skewed_bucket_is_split_into_small_tiles(spark):
    df = spark.range(3000).withColumn(
        "bucket", when(col("id") < 1000, -1).otherwise(col("id"))
    )
    tile_counts_df = (
        in_tiles(df, ["bucket"], "id", shard_rows=100)
        .groupBy("bucket", *SHARD_PAIR_COLUMNS)
        .count()
    )
    sizes = [tile["count"] for tile in tile_counts_df.collect()]
    assert len(sizes) == 2000 + 55 and max(sizes) < 260


def test_drop_near_duplicates_keeps_one_unchanged_document_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (2, text.upper()),
        (2, text.upper()),
        (9, f"{text} more"),
        (7, generate_text(2, 90)),
    ]
    documents = create_documents_df(spark, [*rows, (None, text)])
    expected = documents.filter("doc_id IN (2, 7) OR doc_id IS NULL").distinct()
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_rows_equal(deduplicated_df, expected)
