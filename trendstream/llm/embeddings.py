"""Near-duplicate vector detection by collision counting over sorted random projections.

Unit vectors are projected onto many random directions, and each projection is sorted. A vector
*collides* with a query on a projection if it falls in a window centred on the query (Huang et al.,
"Query-Aware Locality-Sensitive Hashing", 2015). A pair's collision count is binomial, which gives
the minimum count that pairs at the threshold reach with the target recall. Pairs that reach it
become candidates and are verified by exact cosine similarity.

A window covers a fixed fraction of the vectors, so counting alone is quadratic. Large labels are
therefore first hashed into LSH buckets (*cells*) by the signs of further projections, using as
many hash tables (*divisions*) as the recall requires. Oversized cells are split into tiles.

Identical vectors are deduplicated before the search. A dense cluster of near-duplicates is queried
from its centre: by the triangle inequality, all vectors within half the threshold angle of the
centre match each other. The edges of such a *clique* are counted in aggregate, and its members are
searched only against vectors outside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    forall,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    nullif,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from trendstream.functions.columns import is_finite
from trendstream.llm import batches
from trendstream.llm.components import spanning_stars, with_component_ids
from trendstream.llm.tiles import SHARD_PAIR_COLUMNS, in_tiles
from trendstream.operators.ranking import top_k
from trendstream.operators.sizing import get_shuffle_partitions
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize, materialize_counting

# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
_HALF_WINDOW = 1.5
# Block sizes for collision counting, chosen to fit in the CPU cache.
_QUERIES_AT_ONCE, _ROWS_AT_ONCE = 128, 1024
# Clique centres are estimated from a sample of each label; each must cover a minimum fraction of
# the sample. This is only an optimisation: the regular search finds anything it misses.
_MAX_CLIQUES = 4
_SAMPLE_ROWS = 256
_MIN_CLIQUE_SHARE = 0.05
_BUCKET_KEYS = ("space", "division", "cell")


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search that finds pairs at cosine similarity ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs and holds at any input size. A cell contains up to about
    ``cell_rows`` uniformly distributed vectors, and a task holds up to about ``2 * shard_rows`` at
    a time. ``shard_rows`` never affects the result.
    """

    threshold: float = 0.93
    recall: float = 0.999
    projections: int = 48
    cell_rows: int = 8192
    shard_rows: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "expected a threshold and recall in (0, 1), and 1 to 255 projections"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff with a false negative rate within ``(1 - recall) / 2``."""
        n = self.projections
        p = math.erf(_HALF_WINDOW / math.sqrt(2))
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(binomial_pmf))

    def divisions(self, depth: int) -> int:
        """Return the number of hash tables needed when each uses ``depth`` sign bits.

        Bucketing gets the other half of the false negative budget; see ``min_collisions``.
        """
        p_match = (1 - math.acos(self.threshold) / math.pi) ** depth
        return (
            math.ceil(math.log((1 - self.recall) / 2) / math.log1p(-p_match))
            if depth
            else 1
        )

    def cells(self, vectors: np.ndarray, depth: int) -> np.ndarray:
        """Return the cell id of each unit vector (row) in each hash table (column)."""
        shape = len(vectors), self.divisions(depth), depth
        signs = (self._project(vectors, shape[1] * depth, purpose=0) > 0).reshape(shape)
        return signs @ (1 << np.arange(depth))

    def candidates(
        self, queries: np.ndarray, vectors: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query block's offset and its candidate mask over the unit ``vectors``."""
        half_width = _HALF_WINDOW * math.sqrt(2 - 2 * self.threshold)
        centres, coords = (
            self._project(v, self.projections, purpose=1).T for v in (queries, vectors)
        )
        rank_type = np.min_scalar_type(len(vectors))
        min_collisions = self.min_collisions
        ranks = np.ascontiguousarray(coords.argsort(axis=1).argsort(axis=1), rank_type)
        windows = [
            np.searchsorted(row, [centre - half_width, centre + half_width]).astype(
                rank_type
            )
            for row, centre in zip(np.sort(coords, axis=1), centres)
        ]
        for offset in range(0, len(queries), _QUERIES_AT_ONCE):
            block = slice(offset, offset + _QUERIES_AT_ONCE)
            collisions = np.zeros((len(queries[block]), len(vectors)), np.uint8)
            for rank, window in zip(ranks, windows):
                low, high = window[:, block, None]
                # Ranks are unsigned, so those below the window wrap around to above it.
                collisions += (rank - low < high - low).view(np.uint8)
            yield offset, collisions >= min_collisions

    def centres(self, sample: np.ndarray) -> np.ndarray:
        """Return the normalised centroids of dense clusters in a ``sample`` of unit vectors."""
        is_near = sample @ sample.T >= self._clique_cosine
        centroids = []
        for _ in range(_MAX_CLIQUES):
            in_cluster = is_near[is_near.sum(axis=1).argmax()].copy()
            if in_cluster.sum() > max(_MIN_CLIQUE_SHARE * len(sample), 1):
                vector_sum = sample[in_cluster].sum(axis=0)
                centroids.append(vector_sum / np.linalg.norm(vector_sum))
                is_near[:, in_cluster] = False
        return np.reshape(centroids, (-1, sample.shape[1]))

    def cliques(self, vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return each unit vector's clique id: the 1-based index of its centre, or 0 if none."""
        clique_ids = np.zeros(len(vectors), np.int32)
        for offset, is_candidate in self.candidates(centres, vectors):
            centre, row = np.nonzero(is_candidate)
            is_close = (
                np.vecdot(centres[offset + centre], vectors[row]) >= self._clique_cosine
            )
            np.maximum.at(clique_ids, row[is_close], offset + centre[is_close] + 1)
        return clique_ids

    @property
    def _clique_cosine(self) -> float:
        """The cosine of half the threshold angle, with a margin for rounding error."""
        return math.sqrt((1 + self.threshold) / 2) + 1e-12

    def _project(
        self, vectors: np.ndarray, num_projections: int, purpose: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, purpose])
        return vectors @ rng.standard_normal((vectors.shape[1], num_projections))


def near_duplicate_vectors(
    vectors: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``n_links`` and ``component_id`` for each row.

    ``vectors`` must have ``vec_id``, ``embedding`` and ``label``. Rows with the same label and
    dimension are linked if the search finds that their cosine similarity, in double precision,
    meets the threshold. ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true for rows with that id.

    Rows with a null label, or with a vector that is null, zero or has a null or non-finite element,
    have no links. Duplicate rows link to each other and each appear in the output. A row with a
    null id is linked as usual but is never kept.
    """
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda x: is_finite(x))
        & exists("embedding", lambda x: x != 0)
    )
    # Deduplicate identical content into one node. The two hashes form a 96-bit key.
    hashes = [hash_fn("label", "embedding") for hash_fn in (xxhash64, F.hash)]
    hashed = vectors.select(
        "vec_id",
        "embedding",
        xxhash64("label", size("embedding")).alias("space"),
        when(is_valid, struct(*hashes)).alias("content"),
    )
    valid = hashed.filter(col("content").isNotNull())
    distinct = valid.groupBy("content", "space", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    bucketed = batches.with_computed_columns(
        join_skewed(distinct, _build_vector_spaces(valid, search), "space"),
        struct("space", "depth", "centres", "embedding"),
        partial(_assign_cells, search=search),
        "cells array<long>, clique int",
    )
    indexed = bucketed.drop("centres").withColumn("node", monotonically_increasing_id())
    nodes, count = materialize_counting(indexed)
    matches = materialize(
        _find_edges(nodes, count, search).union(_find_clique_edges(nodes))
    )

    degrees = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
    edges = matches.filter(col("parent").isNotNull()).select("node", "parent")
    n_links = coalesce("linked", lit(0)) + col("copies") - 1
    components = with_component_ids(nodes, edges).join(degrees, "node", "left")
    clustered = join_skewed(valid.select("vec_id", "content"), components, "content")
    invalid = hashed.filter(col("content").isNull()).select("vec_id", lit(0), "vec_id")
    result = clustered.select("vec_id", n_links.alias("n_links"), "component_id").union(
        invalid
    )
    is_canonical = col("vec_id") == col("component_id")
    return result.withColumn("kept", coalesce(is_canonical, lit(False)))


def _build_vector_spaces(vectors: DataFrame, search: CollisionSearch) -> DataFrame:
    """Compute the hash ``depth`` and clique ``centres`` for each label and vector dimension."""

    def find_centres(samples: pa.ListArray) -> batches.Columns:
        return [
            [
                search.centres(_normalise_vectors(sample.values)).ravel()
                for sample in samples
            ]
        ]

    depth = greatest(ceil(log2(F.count("*") / search.cell_rows)), lit(0))
    sampled = top_k(vectors, _SAMPLE_ROWS, ["space"], [xxhash64("content", "vec_id")])
    samples = sampled.groupBy("space").agg(collect_list("embedding").alias("sample"))
    centres = batches.with_computed_columns(
        samples, "sample", find_centres, "centres array<double>"
    )
    depths = vectors.groupBy("space").agg(depth.alias("depth"))
    return materialize(depths.join(centres.drop("sample"), "space"))


def _assign_cells(rows: pa.StructArray, search: CollisionSearch) -> batches.Columns:
    spaces, depths, centres, embeddings = rows.flatten()
    cells = [None] * len(rows)
    cliques = np.zeros(len(rows), np.int32)
    sort_order = np.argsort(spaces)
    for space_rows in np.split(
        sort_order, np.flatnonzero(np.diff(spaces.take(sort_order))) + 1
    ):
        vectors = _normalise_vectors(embeddings.take(space_rows))
        first_row = space_rows[0]
        space_centres = (
            centres[first_row].values.to_numpy().reshape(-1, vectors.shape[1])
        )
        cliques[space_rows] = search.cliques(vectors, space_centres)
        for row, row_cells in zip(
            space_rows, search.cells(vectors, depths[first_row].as_py())
        ):
            cells[row] = row_cells
    return cells, cliques


def _find_edges(nodes: DataFrame, count: int, search: CollisionSearch) -> DataFrame:
    """Return partial ``linked`` row counts per node, and spanning edges between matching nodes."""
    buckets = posexplode("cells").alias("division", "cell")
    members = nodes.select(
        "space", "depth", "node", "copies", "clique", "embedding", buckets
    )
    # A vector is shuffled once per shard of its cell, so use the largest shards that still keep
    # all tasks busy.
    task_rows = max(count // get_shuffle_partitions(nodes.sparkSession), _ROWS_AT_ONCE)
    tiles = in_tiles(
        members, _BUCKET_KEYS, "node", min(task_rows, search.shard_rows), _MAX_CLIQUES
    )
    search_tiles = partial(_search_tiles, search=search)
    return batches.map_batches(
        tiles, search_tiles, "node long, parent long, linked long"
    )


def _find_clique_edges(nodes: DataFrame) -> DataFrame:
    """Return the counts and edges within each clique, in the same format as ``_find_edges``."""
    members = nodes.filter(col("clique") > 0)
    keys = ["space", "clique"]
    totals = members.groupBy(keys).agg(
        F.min("node").alias("first"), F.sum("copies").alias("n")
    )
    n_links = col("n") - col("copies")
    return join_skewed(members, totals, keys).select(
        "node", nullif("first", "node"), n_links
    )


def _search_tiles(
    tiles: Iterator[pa.RecordBatch], search: CollisionSearch
) -> Iterator[batches.Columns]:
    keys = [*_BUCKET_KEYS, *SHARD_PAIR_COLUMNS]
    for batch in batches.rebatch_by_group(tiles, keys):
        for start, end in pairwise(batches.group_offsets(batch, keys)):
            tile = batch[start:end]
            nodes = tile["node"].to_numpy()
            copies = tile["copies"].to_numpy()
            degrees = np.zeros(len(tile))
            stars = [np.empty((2, 0), np.int64)]
            for left, right in _iter_tile_edges(tile, search):
                degrees += np.bincount(
                    np.r_[left, right], copies[np.r_[right, left]], len(tile)
                )
                stars.append(spanning_stars(nodes[left], nodes[right]))
            matched = np.flatnonzero(degrees)
            yield nodes[matched], pa.nulls(len(matched)), degrees[matched].astype(
                np.int64
            )
            leaves, roots = spanning_stars(*np.hstack(stars))
            yield leaves, roots, np.zeros_like(leaves)


def _iter_tile_edges(
    tile: pa.RecordBatch, search: CollisionSearch
) -> Iterator[np.ndarray]:
    """Yield the edges assigned to this tile, as blocks of row index pairs."""
    depth, division, low, high = (
        tile[name][0].as_py() for name in ("depth", "division", *SHARD_PAIR_COLUMNS)
    )
    vectors = _normalise_vectors(tile["embedding"])
    shards = tile["shard"].to_numpy()
    low_rows = np.flatnonzero(shards == low)
    high_rows = np.flatnonzero(shards == high)
    cliques = tile["clique"].to_numpy()
    prior_cells = search.cells(vectors, depth)[:, :division].T
    for start in range(0, len(high_rows), _ROWS_AT_ONCE):
        end = start + _ROWS_AT_ONCE
        query_rows = low_rows[:end] if low == high else low_rows
        for pairs in _find_similar_pairs(
            vectors, query_rows, high_rows[start:end], search
        ):
            pairs = pairs[:, (low != high) | (pairs[0] < pairs[1])]
            # Count each pair once: in its clique, or in the first hash table where it shares a cell.
            pairs = pairs[
                :, (cliques[pairs[0]] != cliques[pairs[1]]) | (cliques[pairs[0]] == 0)
            ]
            for cells in prior_cells:
                pairs = pairs[:, cells[pairs[0]] != cells[pairs[1]]]
            if pairs.size:
                yield pairs


def _find_similar_pairs(
    vectors: np.ndarray,
    query_rows: np.ndarray,
    target_rows: np.ndarray,
    search: CollisionSearch,
) -> Iterator[np.ndarray]:
    """Yield the (query, target) row pairs that meet the collision and cosine thresholds."""
    for offset, is_candidate in search.candidates(
        vectors[query_rows], vectors[target_rows]
    ):
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = is_candidate.any(axis=0)
        left = query_rows[offset + rows]
        right = target_rows[columns]
        is_close = vectors[left] @ vectors[right].T >= search.threshold
        left_idx, right_idx = np.nonzero(is_candidate[rows][:, columns] & is_close)
        yield np.array([left[left_idx], right[right_idx]])


def _normalise_vectors(embeddings: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of the same dimension, avoiding overflow and underflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
