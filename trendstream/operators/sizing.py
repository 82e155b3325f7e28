"""Partitioning and broadcast hints based on input size. These never affect query results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

# All thresholds refer to compressed file sizes, in bytes.
_BROADCAST_BYTES = 4 << 20
_MIN_TASK_BYTES = 128 << 10
_TARGET_TASK_BYTES = 4 << 20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source files of ``df``. Returns a very large value if unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its source files are small.

    A larger table, or one of unknown size, is returned unchanged.
    """
    return (
        broadcast(lookup)
        if estimate_input_bytes(lookup) <= _BROADCAST_BYTES
        else lookup
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


def choose_num_partitions(df: DataFrame) -> int:
    """Choose a partition count from the input size, capped at the session's shuffle partitions."""
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    parallelism = min(
        input_bytes // _MIN_TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    return min(
        max(input_bytes // _TARGET_TASK_BYTES, parallelism, 1),
        get_shuffle_partitions(spark),
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before work that is expensive relative to its input size.

    An explicit partition count stops adaptive query execution from coalescing small partitions.
    Using at least two partitions keeps the plan shape the same at every input size.
    """
    return df.repartition(max(choose_num_partitions(df), 2), *keys)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    An input with few row groups or files would leave most cores idle, and is cheap to shuffle.
    Streaming DataFrames and inputs large enough to use every core are returned unchanged.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimate_input_bytes(df) >= num_cores * _TARGET_TASK_BYTES:
        return df
    num_partitions = choose_num_partitions(df)
    return df.repartition(num_partitions) if num_partitions > 1 else df
