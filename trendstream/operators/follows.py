"""Follow graph operators: follow lists, degree counts and PageRank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from trendstream.operators.posts import with_account_name
from trendstream.operators.sizing import repartition_by_keys
from trendstream.operators.skew import join_skewed
from trendstream.scratch import (
    cached,
    materialize,
    materialize_counting,
    materialize_with_metrics,
)

# Maps each direction to its edge endpoints: (list owner, list member).
DIRECTIONS = {
    "followers": ("followee", "follower"),
    "following": ("follower", "followee"),
}


def follow_lists(
    edges: DataFrame, accounts: DataFrame, directions: Sequence[str] = tuple(DIRECTIONS)
) -> DataFrame:
    """Return one row per account, direction and list member, with both screen names.

    Edges must be distinct. Those with an endpoint that has no account are dropped.
    """

    def build_entry(direction: str) -> Column:
        owner, other = DIRECTIONS[direction]
        return struct(
            col(f"{owner}_id").alias("user_id"),
            lit(direction).alias("direction"),
            col(f"{other}_id").alias("other_id"),
            col(f"{owner}_name").alias("screen_name"),
            col(f"{other}_name").alias("other_name"),
        )

    named = edges
    for endpoint in ("follower", "followee"):
        named = with_account_name(named, accounts, f"{endpoint}_id", f"{endpoint}_name")
    return named.dropna().select(inline(array(*map(build_entry, directions))))


def count_follow_edges(
    edges: DataFrame, accounts: DataFrame, directions: Sequence[str] = tuple(DIRECTIONS)
) -> DataFrame:
    """Return each list's ``total`` from distinct edges, including edges to ids with no account."""
    owners = [
        x for name in directions for x in (lit(name), col(f"{DIRECTIONS[name][0]}_id"))
    ]
    endpoints = edges.select(explode(create_map(*owners)).alias("direction", "user_id"))
    totals = endpoints.groupBy("user_id", "direction").agg(count("*").alias("total"))
    lists = accounts.select(
        "user_id", "screen_name", explode(lit(list(directions))).alias("direction")
    )
    return lists.join(totals, ["user_id", "direction"], "left").fillna({"total": 0})


def follow_counts(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count ``followers``, ``followees`` and ``mutuals`` for every account and edge endpoint."""
    follower = col("follower_id")
    followee = col("followee_id")
    pair_key = least(follower, followee).alias("low"), greatest(
        follower, followee
    ).alias("high")
    pairs = edges.groupBy(*pair_key).agg(
        F.max(follower <= followee).alias("upward"),
        F.max(follower >= followee).alias("downward"),
    )
    endpoints = pairs.withColumn(
        "user_id", explode(array_distinct(array("low", "high")))
    )

    is_low = col("user_id") == col("low")
    low_to_high = col("upward")
    high_to_low = col("downward")
    counts = endpoints.groupBy("user_id").agg(
        count_if(when(is_low, high_to_low).otherwise(low_to_high)).alias("followers"),
        count_if(when(is_low, low_to_high).otherwise(high_to_low)).alias("followees"),
        count_if(low_to_high & high_to_low).alias("mutuals"),
    )
    named = accounts.select("user_id", "screen_name").join(counts, "user_id", "full")
    return named.fillna(0, ["followers", "followees", "mutuals"])


def compute_pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    shard_size: int = 10_000,
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``user_id`` in an edge, ignoring self-follows.

    Scores of dangling nodes (users who follow nobody) are redistributed evenly, so scores sum to 1.
    Edges are shuffled once into adjacency lists of up to roughly ``shard_size`` entries; iterations
    shuffle only scores.
    """
    links = materialize(
        edges.filter(col("follower_id") != col("followee_id")).distinct()
    )
    endpoints = links.select(
        posexplode(array("followee_id", "follower_id")).alias("out", "user_id")
    )
    users, num_users = materialize_counting(
        endpoints.groupBy("user_id").agg(F.sum("out").alias("degree"))
    )
    users = users.withColumn("shards", ceil(col("degree") / shard_size))
    sharded = users.filter(col("degree") > shard_size).select("user_id", "shards")

    # Each score is a uniform base score plus the inbound contributions from followers.
    num_nodes = max(num_users, 1)
    base_score = 1 / num_nodes
    inbound = sharded.withColumn("earned", lit(0.0))
    with cached(_build_adjacency_lists(links, users)) as adjacency:
        for _ in range(iterations):
            contributions = _compute_contributions(adjacency, inbound).unionByName(
                sharded, allowMissingColumns=True
            )
            # Apply the base score last so the generated code for the edges never changes.
            contribution_sum = base_score * F.sum("of_base") + F.sum("of_earned")
            aggregated = contributions.groupBy("user_id").agg(
                F.max("shards").alias("shards"),
                (damping * contribution_sum).alias("earned"),
            )
            inbound, metrics = materialize_with_metrics(
                aggregated, total=F.sum("earned")
            )
            base_score = (1 - (metrics["total"] or 0)) / num_nodes
    score = base_score + coalesce("earned", lit(0.0))
    return users.join(inbound, "user_id", "left").select(
        "user_id", score.alias("score")
    )


def _build_adjacency_lists(edges: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's ``degree`` and ``followees``, split across the user's ``shards``."""
    joined = join_skewed(
        edges.withColumnRenamed("follower_id", "user_id"), users, "user_id"
    )
    shard = pmod(xxhash64("followee_id"), "shards")
    sharded = repartition_by_keys(joined.withColumn("shard", shard), "user_id", "shard")
    return sharded.groupBy("user_id", "shard", "degree").agg(
        collect_list("followee_id").alias("followees")
    )


def _compute_contributions(adjacency: DataFrame, inbound: DataFrame) -> DataFrame:
    """Return each edge's contribution to the followee's score.

    ``of_base`` is its fraction of the base score, and ``of_earned`` is its share of the
    follower's inbound score.
    """
    shard = explode(sequence(lit(0), coalesce("shards", lit(1)) - 1))
    return adjacency.join(
        inbound.withColumn("shard", shard), ["user_id", "shard"], "left"
    ).select(
        explode("followees").alias("user_id"),
        (1 / col("degree")).alias("of_base"),
        (coalesce("earned", lit(0.0)) / col("degree")).alias("of_earned"),
    )
