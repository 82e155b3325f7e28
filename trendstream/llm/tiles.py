"""Tiling for pairwise search within buckets, so that a skewed bucket is spread across tasks.

An oversized bucket is hash-partitioned into shards, and each pair of shards forms a *tile*. A small
bucket is a single tile. No tile is much larger than two shards. Rows already known to be connected
form a *clique*, whose shards are paired with all other shards but not with each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from trendstream.operators.sizing import broadcast_if_small, get_shuffle_partitions
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize

SHARD_PAIR_COLUMNS = ("low_shard", "high_shard")


def in_tiles(
    rows: DataFrame,
    bucket: Sequence[str],
    member: str,
    shard_rows: int,
    cliques: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and replicate it to every tile that includes that shard.

    The result is partitioned by ``bucket`` and ``SHARD_PAIR_COLUMNS`` and sorted by them within
    each partition. The ``member`` column identifies a row within its bucket. If ``cliques`` is
    nonzero, the ``clique`` column must hold a 1-based clique number, or 0 for rows in no clique.
    """
    clique = col("clique") if cliques else lit(0)
    shard_counts = (
        ceil(count_if(clique == n) / shard_rows).cast("int") for n in range(cliques + 1)
    )
    bounds = array(*accumulate(shard_counts, initial=lit(0))).alias("bounds")
    bucket_sizes = rows.groupBy(*bucket).agg(bounds, count("*").alias("size"))
    hot_buckets = broadcast_if_small(
        materialize(bucket_sizes.filter(col("size") > shard_rows).drop("size"))
    )

    first_shard = coalesce(get("bounds", clique), lit(0))
    num_clique_shards = get("bounds", clique + 1) - first_shard
    num_skipped = coalesce(when(clique > 0, num_clique_shards), lit(0))
    num_pairs = coalesce(array_max("bounds"), lit(1)) - num_skipped
    pair_indices = explode(when(num_pairs > 0, sequence(lit(0), num_pairs - 1)))
    shard = first_shard + coalesce(
        pmod(xxhash64(member), num_clique_shards), lit(0)
    ).cast("int")
    paired_shard = col("turn") + when(
        col("turn") >= first_shard, num_skipped
    ).otherwise(0)

    sharded_df = join_skewed(rows, hot_buckets, bucket, "left").withColumn(
        "shard", shard
    )
    pair_columns = dict(
        zip(
            SHARD_PAIR_COLUMNS,
            [least("shard", paired_shard), greatest("shard", paired_shard)],
        )
    )
    tiled_df = (
        sharded_df.withColumn("turn", pair_indices)
        .withColumns(pair_columns)
        .drop("bounds", "turn")
    )
    tile_keys = [*bucket, *SHARD_PAIR_COLUMNS]
    return tiled_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *tile_keys
    ).sortWithinPartitions(*tile_keys)
