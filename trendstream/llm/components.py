"""Distributed connected components for graphs of any size.

Each iteration contracts the edges within a partition into stars, then repoints every edge to its
target's smallest neighbour. This is the alternating algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), with the small-star step extended to all edges in a
partition. The edge count never grows, and a component's root, a potential hot key, is only used
as a key in aggregations and skew-aware joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from trendstream.llm.batches import Columns, map_batches
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize_counting

EDGE_SCHEMA = "node long, parent long"
# Maximum number of edges a task holds in memory.
MAX_EDGES_PER_TASK = 500_000


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the smallest ``first_id`` in each node's component."""
    parents = connected_components(edges)
    rooted = nodes.join(parents, "node", "left").withColumn(
        "parent", coalesce("parent", "node")
    )
    component_ids = rooted.groupBy("parent").agg(
        F.min("first_id").alias("component_id")
    )
    return join_skewed(rooted, component_ids, "parent").drop("parent")


def connected_components(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (smallest node) as ``parent``.

    ``edges`` has the same two columns, with ``parent < node``, and may contain duplicates.
    """
    edges, edge_count = materialize_counting(edges)
    if not edge_count:
        return edges
    edges = edges.coalesce(math.ceil(edge_count / task_links))
    while True:
        contracted = map_batches(
            edges, partial(_contract, limit=task_links), EDGE_SCHEMA
        )
        stars, edge_count = materialize_counting(contracted)
        if _are_disjoint_stars(stars):
            return stars
        tasks = math.ceil(edge_count / task_links)
        edges = (
            _skip_to_grandparents(stars)
            .repartition(tasks, "node")
            .sortWithinPartitions("node")
        )


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a spanning forest of stars, each rooted at its smallest node.

    Returns the non-root nodes in ascending order, and their roots.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[root]
    return nodes[is_leaf], nodes[root][is_leaf]


def _contract(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[Columns]:
    nodes = parents = np.empty(0, np.int64)
    for batch in batches:
        if len(nodes) >= limit:
            nodes, parents = spanning_stars(nodes, parents)
            yield nodes[:-1], parents[:-1]
            # Carry over the largest node, which may have more edges in the next batch.
            nodes, parents = nodes[-1:], parents[-1:]
        nodes = np.concatenate([nodes, batch["node"].to_numpy()])
        parents = np.concatenate([parents, batch["parent"].to_numpy()])
    yield spanning_stars(nodes, parents)


def _skip_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = join_skewed(edges, grandparents, "parent", "left")
    return joined.select("node", coalesce("grandparent", "parent").alias("parent"))


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("n")
    )
    return degrees.filter((col("has_parent") == 1) & (col("n") > 1)).count() == 0
