"""Paginated timelines. All functions expect one row per post; a higher ``post_id`` is newer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_max,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    explode_outer,
    first,
    length,
    row_number,
    struct,
    transform,
)

from trendstream.functions.text import tokens
from trendstream.operators.posts import with_mentioned_account
from trendstream.operators.ranking import top_k
from trendstream.operators.running import row_position, with_running
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize

PAGE_SIZE = 20


def with_timeline_position(posts: DataFrame) -> DataFrame:
    """Add each post's ``position`` in its author's timeline, starting at 1 for the newest."""
    return with_running(posts, ["user_id"], [desc("post_id")], position=row_position())


def get_timeline_page(
    posts: DataFrame,
    by: str = "user_id",
    size: int = PAGE_SIZE,
    max_id: int | None = None,
) -> DataFrame:
    """Return a page of each timeline's latest posts, up to and including the cursor ``max_id``.

    ``position`` orders the page oldest first, and ``next_max_id`` is the next page's cursor.
    """
    if max_id is not None:
        posts = posts.filter(col("post_id") <= max_id)
    return _with_pagination_columns(_get_latest_posts(posts, by, size), by)


def paginate_timelines(posts: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Split each author's timeline into pages, where ``page_no`` 1 is the newest."""
    paged = with_timeline_position(posts).withColumn(
        "page_no", ceil(col("position") / size)
    )
    return _with_pagination_columns(paged, "user_id", "page_no")


def home_timelines(
    posts: DataFrame, edges: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Return a page of the latest posts from the accounts that each ``reader_id`` follows.

    Only an author's latest ``size`` posts can appear on a page, so only those IDs are fanned out
    to followers. The remaining columns are joined back for the selected posts.
    """
    latest_posts = materialize(_get_latest_posts(posts, "user_id", size))
    ids_by_author = latest_posts.groupBy(col("user_id").alias("followee_id")).agg(
        collect_list("post_id").alias("post_ids"), F.max("post_id").alias("post_id")
    )
    followee_posts = join_skewed(edges.distinct(), ids_by_author, "followee_id")
    # Likewise, only the ``size`` authors who posted most recently can appear on a page.
    candidates = _get_latest_posts(followee_posts, "follower_id", size).select(
        col("follower_id").alias("reader_id"), explode("post_ids").alias("post_id")
    )
    return join_skewed(
        get_timeline_page(candidates, "reader_id", size), latest_posts, "post_id"
    )


def build_mention_timelines(
    posts: DataFrame, accounts: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """Return a page of the latest posts that mention each account (``mentioned_id``)."""
    return get_timeline_page(
        with_mentioned_account(posts, accounts), "mentioned_id", size
    )


def build_search_timelines(
    posts: DataFrame, searches: DataFrame, size: int = PAGE_SIZE
) -> DataFrame:
    """For each ``search``, return a page of the latest posts that contain all of its tokens.

    Each search's longest token is the join key for finding candidate posts, so any number of
    searches can be evaluated in one pass. A blank search matches nothing.
    """
    tokenized_searches = (
        searches.select("search").distinct().withColumn("_wanted", tokens("search"))
    )
    token_lengths = transform(
        "_wanted", lambda token: struct(length(token), token.alias("text"))
    )
    keyed_searches = tokenized_searches.withColumn(
        "_anchor", array_max(token_lengths)["text"]
    )
    tokenized_posts = posts.withColumn("_held", array_distinct(tokens("text")))
    # A plain explode would make Spark tokenize a second time to check for an empty array.
    post_tokens = tokenized_posts.withColumn("_anchor", explode_outer("_held"))
    candidates = join_skewed(post_tokens, keyed_searches, "_anchor")
    matches = candidates.filter(F.size(array_except("_wanted", "_held")) == 0)
    return get_timeline_page(matches.select("search", *posts.columns), "search", size)


def _get_latest_posts(posts: DataFrame, by: str, size: int) -> DataFrame:
    return top_k(posts, size, [by], [desc("post_id")], "_age").drop("_age")


def _with_pagination_columns(posts: DataFrame, *page_keys: str) -> DataFrame:
    page_window = Window.partitionBy(*page_keys).orderBy("post_id")
    return posts.withColumns(
        {
            "position": row_number().over(page_window),
            "next_max_id": first("post_id").over(page_window) - 1,
        }
    )
