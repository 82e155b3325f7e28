"""Helpers for handling data skew, where one key accounts for a large share of the rows.

Aggregations need no special handling because they partially aggregate before the shuffle. Joins
use ``join_skewed``. Operations that need a group's rows in order first isolate the *hot* groups,
then split only those into *slices* that separate tasks can process.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from trendstream.functions.columns import ColumnOrName
from trendstream.operators.sizing import (
    broadcast_if_small,
    get_shuffle_partitions,
    choose_num_partitions,
)
from trendstream.scratch import materialize_counting, materialize_with_metrics

# Session config key for the maximum number of rows from one group that a single task processes.
MAX_GROUP_ROWS_CONF = "spark.trendstream.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 1_000_000

# Splitting a group of up to this many rows costs more than it saves.
_SMALL_GROUP_ROWS = 10_000
# Using several slices per task reduces the imbalance from hash partitioning.
_SLICES_PER_TASK = 4

SLICE_COLUMN = "_slice"


class GroupSplit(NamedTuple):
    """Rows in ``small`` groups, rows in ``hot`` groups (if any), and the ``total`` row count."""

    small: DataFrame
    hot: DataFrame | None
    total: int


def join_skewed(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution can split the hot keys of ``df`` across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. This does not hold when ``lookup`` or
    the result is aggregated on the join key. Adding the key's hash to the join keys matches the
    same rows but gives the join its own partitioning. A small ``lookup`` is still broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    common_types = df.select(join_keys).union(lookup.select(join_keys)).dtypes
    key_hash = xxhash64(*[col(name).cast(dtype) for name, dtype in common_types])
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup))
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")


def split_hot_groups(df: DataFrame, by: Sequence[str]) -> GroupSplit:
    """Isolate the groups that exceed the average rows per partition or the configured limit.

    Groups are counted by key hash, which also handles null keys. At worst, a hash collision
    misclassifies a small group as hot.
    """
    max_group_rows = _get_max_group_rows(df.sparkSession)
    hashed = df.withColumn("_group_hash", xxhash64(*by))
    observation = Observation()
    group_sizes = (
        hashed.groupBy("_group_hash")
        .count()
        .observe(observation, F.sum("count").alias("total"))
    )
    large_groups, metrics = materialize_with_metrics(
        group_sizes.filter(col("count") > min(_SMALL_GROUP_ROWS, max_group_rows)),
        largest=F.max("count"),
    )
    total_rows = observation.get["total"] or 0
    hot_threshold = min(total_rows // choose_num_partitions(df), max_group_rows)
    if (metrics["largest"] or 0) <= hot_threshold:
        return GroupSplit(df, None, total_rows)
    hot_hashes = broadcast_if_small(
        large_groups.filter(col("count") > hot_threshold).select("_group_hash")
    )
    return GroupSplit(
        small=hashed.join(hot_hashes, "_group_hash", "left_anti").drop("_group_hash"),
        hot=hashed.join(hot_hashes, "_group_hash", "left_semi").drop("_group_hash"),
        total=total_rows,
    )


def with_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``SLICE_COLUMN``, assigning rows to bounded-size slices numbered in ``order_by`` order.

    Ties are broken by source partition ID, so large runs of duplicates are split as well. Range
    boundaries come from sampling, so the result is materialized to ensure that every consumer and
    every retried task sees the same slices.
    """
    with_partition_id = df.withColumn(SLICE_COLUMN, spark_partition_id())
    ordered = with_partition_id.repartitionByRange(
        *order_by, SLICE_COLUMN
    ).sortWithinPartitions(*order_by)
    numbered = ordered.withColumn(SLICE_COLUMN, monotonically_increasing_id())
    materialized, count = materialize_counting(numbered)
    return materialized.withColumn(
        SLICE_COLUMN,
        expr(f"{SLICE_COLUMN} div {get_rows_per_slice(df.sparkSession, count)}"),
    )


def get_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the number of rows per slice for an input of ``total_rows`` rows."""
    rows_per_task = max(total_rows // get_shuffle_partitions(spark), _SMALL_GROUP_ROWS)
    return min(rows_per_task // _SLICES_PER_TASK, _get_max_group_rows(spark))


def _get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS)))
