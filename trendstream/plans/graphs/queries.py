"""Graph queries over user follows, post replies and URL redirects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from trendstream.functions.rendering import fill_template
from trendstream.operators import follows, threads
from trendstream.operators.posts import latest_deliveries
from trendstream.operators.redirects import resolve_urls
from trendstream.scratch import materialize, resolve_output_dir
from trendstream.sources.tables import read_table
from trendstream.sources.text_files import write_text
from trendstream.stores.results import new_export


def export_follow_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    owners: Sequence[str] | None = None,
    directions: Sequence[str] = tuple(follows.DIRECTIONS),
) -> DataFrame:
    """Export follower and followee ids and names for all accounts, or for the given screen names.

    Lines are grouped by list and prefixed with the tab-separated owner id and direction.
    A separate table holds each list's total, including ids with no matching account.
    Each run publishes both outputs together in a new numbered directory.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    edges = materialize(read_table(spark, data_dir, "follow_edges").distinct())
    accounts = read_table(spark, data_dir, "accounts")
    owner_filter = lit(True) if owners is None else col("screen_name").isin(*owners)

    totals = follows.count_follow_edges(
        edges, accounts.filter(owner_filter), directions
    )
    lists = follows.follow_lists(edges, accounts, directions).filter(owner_filter)
    lines = lists.withColumn(
        "line", fill_template("{}\t{}", "other_id", "other_name")
    ).drop("other_name")
    text = fill_template("{}\t{}\t{}", "user_id", "direction", "line")
    with new_export(spark, f"{out_dir}/follow_lists") as export_dir:
        write_text(
            lines,
            text,
            f"{export_dir}/lists",
            order=["user_id", "direction", "other_id"],
        )
        totals.write.parquet(f"{export_dir}/totals")
    return lines


def follow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's followers, followees and mutual follows."""
    edges = read_table(spark, data_dir, "follow_edges")
    return follows.follow_counts(edges, read_table(spark, data_dir, "accounts"))


def participant_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank score in the follow graph and their post count."""
    scores = follows.compute_pagerank(read_table(spark, data_dir, "follow_edges"))
    posts = read_table(spark, data_dir, "posts")
    post_counts = posts.groupBy("user_id").agg(count_distinct("post_id").alias("posts"))
    return (
        scores.join(read_table(spark, data_dir, "accounts"), "user_id", "left")
        .join(post_counts, "user_id", "left")
        .select(
            "user_id", "screen_name", "score", coalesce("posts", lit(0)).alias("posts")
        )
    )


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root post and size of each post's reply thread."""
    return threads.build_reply_threads(
        latest_deliveries(read_table(spark, data_dir, "posts"))
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each known URL through up to 10 redirects, flagging cycles and longer chains."""
    return resolve_urls(read_table(spark, data_dir, "redirects"))
