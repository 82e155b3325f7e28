"""Views of the posts table, which holds one row per delivery of a post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    lower,
    transform,
    when,
)

from trendstream.functions import rendering
from trendstream.functions.columns import evaluate_once
from trendstream.functions.entities import decode_entities
from trendstream.functions.text import is_blank, extract_mentioned_names, empty_to_null
from trendstream.functions.times import format_time, parse_created_at
from trendstream.operators.ranking import latest
from trendstream.operators.skew import join_skewed

DELIVERY_KEY = ("post_id", "received_at")
STYLES = ("default", "verbose", "urls", "json")


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Parse ``created_at`` into ``posted_at`` and drop rows without a valid timestamp."""
    parsed = posts.withColumn(
        "posted_at", evaluate_once(parse_created_at("created_at"))
    )
    return parsed.filter(col("posted_at").isNotNull())


def filter_has_text(posts: DataFrame) -> DataFrame:
    """Keep rows with non-null ``text``, including empty strings."""
    return posts.filter(col("text").isNotNull())


def deduplicate_deliveries(posts: DataFrame) -> DataFrame:
    """Deduplicate rows on ``DELIVERY_KEY``."""
    return posts.dropDuplicates(list(DELIVERY_KEY))


def latest_deliveries(posts: DataFrame) -> DataFrame:
    """Return the most recently received row for each post."""
    return latest(posts, ["post_id"], ["received_at"])


def with_account_name(
    df: DataFrame, accounts: DataFrame, user_id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the screen name for ``user_id_col``; null for unknown accounts."""
    names = accounts.select(
        col("user_id").alias(user_id_col), col("screen_name").alias(output_col)
    )
    return join_skewed(df, names, user_id_col, "left")


def with_resolved_names(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``author_name`` and, for retweets, ``original_name``, falling back to ``accounts``.

    Only the few rows with a missing name are joined, which avoids shuffling the text of the rest.
    """
    original = col("retweeted_status")
    author_name = empty_to_null("screen_name")
    original_name = empty_to_null(original.screen_name)
    is_name_missing = author_name.isNull() | (
        original.isNotNull() & original_name.isNull()
    )
    enriched = with_account_name(
        posts.filter(is_name_missing), accounts, "user_id", "author_name"
    )
    enriched = with_account_name(
        enriched, accounts, "retweeted_user_id", "original_name"
    )
    source_names = {"author_name": author_name, "original_name": original_name}
    resolved_names = {
        "author_name": coalesce(author_name, "author_name"),
        "original_name": when(
            original.isNotNull(), coalesce(original_name, "original_name")
        ),
    }
    return (
        posts.filter(~is_name_missing)
        .withColumns(source_names)
        .unionByName(enriched.withColumns(resolved_names))
    )


def with_full_text(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the resolved names and ``full_text``.

    A retweet's text may be truncated, so it is rebuilt from the original post.
    """
    original_text = col("retweeted_status.text")
    retweet_text = rendering.fill_template("RT @{}: {}", "original_name", original_text)
    full_text = when(original_text.isNotNull(), retweet_text).otherwise(col("text"))
    return with_resolved_names(posts, accounts).withColumn("full_text", full_text)


def with_mentioned_account(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Explode posts into one row per mentioned account (``mentioned_id``), ignoring name case."""
    names = array_distinct(
        transform(extract_mentioned_names("text"), lambda name: lower(name))
    )
    account_lookup = accounts.select(
        lower("screen_name").alias("_name"), col("user_id").alias("mentioned_id")
    )
    return join_skewed(
        posts.withColumn("_name", explode(names)), account_lookup, "_name"
    ).drop("_name")


def with_renderings(
    posts: DataFrame, time_style: str | None = None, time_zone: str = "UTC"
) -> DataFrame:
    """Add a ``<style>_text`` column for each of the ``STYLES``, with null for blank output.

    If ``time_style`` (one of ``TIME_STYLES``) is set, ``default_text`` is prefixed with the
    post's timestamp.
    """
    decoded = col("_decoded")
    time_prefix = (
        [format_time(parse_created_at("created_at"), time_style, time_zone)]
        if time_style
        else []
    )
    renderings = {
        "default_text": concat_ws(" ", *time_prefix, rendering.render_default(decoded)),
        "verbose_text": rendering.render_verbose(decoded),
        "urls_text": rendering.render_urls(col("text")),
        "json_text": rendering.render_json(decoded, posts.columns),
    }
    return (
        posts.withColumn("_decoded", decode_entities("text"))
        .withColumns(renderings)
        .withColumns({name: when(~is_blank(name), col(name)) for name in renderings})
        .drop("_decoded")
    )
