"""Tests for near-duplicate vector detection against a brute-force reference."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.llm.graphs import reference_components
from tests.support import assert_rows_equal, configured
from trendstream.llm import embeddings
from trendstream.llm.embeddings import CollisionSearch, near_duplicate_vectors
from trendstream.llm.tiles import in_tiles

SCHEMA = "vec_id long, embedding array<double>, label int"


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_pairs_with_cosine(
    cosine: float, num_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    base, other = map(units, np.random.default_rng(3).normal(size=(2, num_pairs, 64)))
    orthogonal = units(other - base * (base * other).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cell_rows", [8192, 50])
def test_degrees_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 32))[np.r_[[0] * 120, rng.integers(0, 40, 240)]]
    vectors = centroids + rng.normal(size=centroids.shape) * rng.choice(
        [0, 0.1, 0.3], (360, 1)
    )
    labels = rng.integers(0, 2, 360)
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = {
        n: min(nodes)
        for n, nodes in reference_components(range(360), np.argwhere(adjacency)).items()
    }
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]

    df = spark.createDataFrame(
        zip(range(360), vectors.tolist(), labels.tolist()), SCHEMA
    )
    search = CollisionSearch(recall=1 - 1e-6, cell_rows=cell_rows, shard_rows=30)
    assert_rows_equal(
        near_duplicate_vectors(with_conflicting_columns(df), search), expected
    )


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(spark):
    vectors = np.random.default_rng(2).normal(size=(3050, 32))
    vectors[:3000] = vectors[0] + 0.05 * vectors[:3000]
    df = spark.createDataFrame(
        [(n, row, 1) for n, row in enumerate(vectors.tolist())], SCHEMA
    )
    with patch.object(embeddings, "in_tiles", wraps=in_tiles) as in_tiles_spy:
        result_df = near_duplicate_vectors(df, CollisionSearch(shard_rows=50))
    singletons = [(n, 0, n, True) for n in range(3000, 3050)]
    assert_rows_equal(
        result_df, [(n, 2999, 0, n == 0) for n in range(3000)] + singletons
    )
    assert in_tiles(*in_tiles_spy.call_args.args).count() == 3000 + 50 * 61


def test_cell_is_shuffled_once_when_all_tasks_have_enough_rows(spark):
    vectors = np.concatenate(make_pairs_with_cosine(0.98, 1500))
    df = spark.createDataFrame(
        [(n, row, 1) for n, row in enumerate(vectors.tolist())], SCHEMA
    )
    single_partition = configured(spark, {"spark.sql.shuffle.partitions": "1"})
    with single_partition, patch.object(
        embeddings, "in_tiles", wraps=in_tiles
    ) as in_tiles_spy:
        result_df = near_duplicate_vectors(df)
    assert_rows_equal(result_df, [(n, 1, n % 1500, n < 1500) for n in range(3000)])
    assert in_tiles(*in_tiles_spy.call_args.args).count() == 3000


def test_collision_counting_finds_pairs_at_threshold_with_few_false_positives():
    left, right = make_pairs_with_cosine(0.93, 2000)
    is_candidate = np.concatenate(
        [block for _, block in CollisionSearch().candidates(left, right)]
    )
    assert is_candidate.diagonal().mean() >= 0.997 and is_candidate.sum() < 2100


@pytest.mark.parametrize("depth", [4, 16])
def test_cell_assignment_preserves_recall_at_any_depth(depth):
    left, right = (
        CollisionSearch().cells(side, depth)
        for side in make_pairs_with_cosine(0.93, 2000)
    )
    assert (left == right).any(axis=1).mean() >= 0.997


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    duplicates = [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        (None, [1.0, -0.0], 1),
    ]
    expected = [(n, 0, n, True) for n, *_ in rows] + [
        (n, 3, 30, n == 30) for n, *_ in duplicates
    ]
    assert_rows_equal(
        near_duplicate_vectors(spark.createDataFrame(rows + duplicates, SCHEMA)),
        expected,
    )
