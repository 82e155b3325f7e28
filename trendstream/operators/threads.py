"""Conversation thread reconstruction from reply references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize, materialize_counting


def build_reply_threads(posts: DataFrame) -> DataFrame:
    """Compute each post's ``root_id``, ``depth`` and thread size. Expects one row per post.

    A reply's parent is valid only if it is in the table and has a smaller ID, which prevents
    cycles. A thread is ``broken`` if its root is a reply without a valid parent.
    """
    parent_id = col("in_reply_to_status_id")
    nodes = materialize(posts.select("post_id", "user_id", parent_id))
    replies = nodes.filter(parent_id < col("post_id")).select(
        "post_id", parent_id.alias("ancestor")
    )
    existing_ids = nodes.select(col("post_id").alias("ancestor"))
    roots = _resolve_roots(join_skewed(replies, existing_ids, "ancestor", "left_semi"))

    threaded_posts = materialize(
        nodes.join(roots, "post_id", "left").select(
            "post_id",
            "user_id",
            coalesce("ancestor", "post_id").alias("root_id"),
            coalesce("depth", lit(0)).alias("depth"),
            (col("ancestor").isNull() & parent_id.isNotNull()).alias("is_orphan"),
        )
    )
    thread_stats = threaded_posts.groupBy("root_id").agg(
        count("*").alias("thread_posts"),
        count_distinct("user_id").alias("thread_authors"),
        F.max("is_orphan").alias("broken"),
    )
    return join_skewed(threaded_posts, thread_stats, "root_id").select(
        "post_id", "root_id", "depth", "thread_posts", "thread_authors", "broken"
    )


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each post's ``ancestor`` to its root by pointer jumping, and compute its ``depth``.

    Each iteration replaces the ancestor with that post's ancestor, doubling the distance covered,
    so a chain of a million replies takes about 20 iterations. Resolved posts are not reprocessed.
    """
    is_resolved = col("arrived")
    initial = parents.select("post_id", "ancestor").withColumns(
        {"depth": lit(1), "arrived": lit(False)}
    )
    pending, pending_count = materialize_counting(initial)
    resolved = pending.limit(0)
    while pending_count:
        ancestor_lookup = resolved.union(pending).toDF(
            "ancestor", "further", "distance", "is_root"
        )
        updated = join_skewed(pending, ancestor_lookup, "ancestor", "left").select(
            "post_id",
            coalesce("further", "ancestor").alias("ancestor"),
            (col("depth") + coalesce("distance", lit(0))).alias("depth"),
            coalesce("is_root", lit(True)).alias("arrived"),
        )
        updated, pending_count = materialize_counting(updated, ~is_resolved)
        resolved = resolved.union(updated.filter(is_resolved))
        pending = updated.filter(~is_resolved)
    return resolved.drop("arrived")
