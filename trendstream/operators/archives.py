"""Text archives of posts and private messages.

An archive line is an id, a space and the *rest*: ``7 2024-01-01 00:00:07 UTC <Name8> text``.
In a DataFrame, each line is an *entry* with the columns ``(archive, item_id, rest)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    regexp_extract,
    split,
    substr,
    substring,
    try_to_timestamp,
    when,
)

from trendstream.functions.columns import evaluate_once
from trendstream.functions.rendering import fill_template
from trendstream.functions.text import escape_newlines, trim_whitespace
from trendstream.functions.times import format_time
from trendstream.operators.posts import (
    filter_dated_posts,
    latest_deliveries,
    with_account_name,
    with_full_text,
    with_mentioned_account,
    with_resolved_names,
    filter_has_text,
)
from trendstream.operators.ranking import latest
from trendstream.operators.redirects import with_expanded_links
from trendstream.operators.skew import join_skewed

ENTRY_KEY = ("archive", "item_id")

# Id formats for saved lines: up to 18 unsigned digits, or any integer that fits in 64 bits.
UNSIGNED_ID_PATTERN = r"\d{1,18}"
SIGNED_ID_PATTERN = r"-?\d+"

_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_HEADER_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d(?: {_TIME_PATTERN} UTC|T{_TIME_PATTERN}\+00:00) <([^>]*)> ?"


@dataclass(frozen=True)
class LineStyle:
    """Format of new lines. Set ``link_paths`` (see ``build_redirect_paths``) to expand links."""

    zone: str = "UTC"
    iso_dates: bool = False
    link_paths: DataFrame | None = None

    def with_rest(
        self,
        items: DataFrame,
        key: Sequence[str],
        author_col: str,
        text_col: str,
        recipient_col: str | None = None,
    ) -> DataFrame:
        """Add each dated item's formatted ``rest``, prefixing its text with any recipient given."""
        if self.link_paths is not None:
            items = with_expanded_links(items, self.link_paths, key, text_col)
            text_col = "expanded_text"
        date = format_time("posted_at", "iso" if self.iso_dates else "zoned", self.zone)
        body = (
            fill_template("@{} {}", recipient_col, escape_newlines(text_col))
            if recipient_col
            else escape_newlines(text_col)
        )
        return items.withColumn(
            "rest", fill_template("{} <{}> {}", date, author_col, body)
        )


def split_lines(lines: DataFrame, id_pattern: str = SIGNED_ID_PATTERN) -> DataFrame:
    """Split each trimmed ``line`` into ``item_id`` and ``rest``. Invalid lines get a null id."""
    line = col("_trimmed")
    parts = when(line.rlike(f"^{id_pattern} "), split(line, " ", 2))
    return (
        lines.withColumn("_trimmed", evaluate_once(trim_whitespace("line")))
        .withColumns(
            {"item_id": get(parts, 0).try_cast("bigint"), "rest": get(parts, 1)}
        )
        .drop("_trimmed")
    )


def parse_saved_entries(
    parsed_lines: DataFrame, archive_cols: Sequence[str] = ("archive",)
) -> DataFrame:
    """Convert valid lines to entries, deduplicating ids per archive by highest ``line_id``."""
    valid = parsed_lines.filter(col("item_id").isNotNull())
    return latest(valid, [*archive_cols, "item_id"], ["line_id"]).select(
        *archive_cols, "item_id", "rest"
    )


def with_line_fields(entries: DataFrame) -> DataFrame:
    """Add ``posted_at``, ``author`` and ``body``; all null unless ``rest`` has a UTC header."""
    header = regexp_extract("rest", _HEADER_PATTERN, 0)
    timestamp = concat(substring("rest", 1, 10), substring("rest", 12, 8), lit("Z"))
    posted_at = when(
        header != "", try_to_timestamp(timestamp, lit("yyyy-MM-ddHH:mm:ssX"))
    )
    has_timestamp = col("posted_at").isNotNull()
    return entries.withColumn("posted_at", posted_at).withColumns(
        {
            "author": when(has_timestamp, regexp_extract("rest", _HEADER_PATTERN, 1)),
            "body": when(has_timestamp, substr("rest", length(header) + 1)),
        }
    )


def get_timeline_ids(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the ``archive`` and ``item_id`` of ``timeline_entries`` without shuffling text."""
    blanked_posts = posts.withColumn("text", when(col("text").isNotNull(), ""))
    return _with_archive_key(_filter_archivable_posts(blanked_posts), accounts).select(
        *ENTRY_KEY
    )


def timeline_entries(
    posts: DataFrame, accounts: DataFrame, style: LineStyle = LineStyle()
) -> DataFrame:
    """Build entries for known accounts' posts, with full retweet text, archived by account name."""
    return _with_archive_key(
        _format_full_lines(posts, accounts, style), accounts
    ).select(*ENTRY_KEY, "rest")


def mention_entries(
    posts: DataFrame, accounts: DataFrame, style: LineStyle = LineStyle()
) -> DataFrame:
    """Build entries for the posts that mention each account, archived by account id."""
    named = with_resolved_names(
        _filter_archivable_posts(posts).filter(col("text").contains("@")), accounts
    )
    lines = style.with_rest(named, ["post_id"], "author_name", "text")
    mentions = with_mentioned_account(lines, accounts).withColumnRenamed(
        "post_id", "item_id"
    )
    return mentions.select(
        col("mentioned_id").cast("string").alias("archive"), "item_id", "rest"
    )


def favorite_entries(
    posts: DataFrame,
    accounts: DataFrame,
    favorites: DataFrame,
    style: LineStyle = LineStyle(),
) -> DataFrame:
    """Build entries for each known account's favorites, archived as ``<name>-favorites``."""
    named = with_account_name(favorites, accounts, "user_id", "owner").dropna(
        subset="owner"
    )
    favorite_keys = named.select(
        fill_template("{}-favorites", "owner").alias("archive"), "post_id"
    ).distinct()
    favorite_posts = join_skewed(
        favorite_keys, _format_full_lines(posts, accounts, style), "post_id"
    )
    return favorite_posts.select("archive", col("post_id").alias("item_id"), "rest")


def message_entries(messages: DataFrame, style: LineStyle = LineStyle()) -> DataFrame:
    """Build entries for each owner's private messages, keeping the sent copy if in both boxes."""
    valid = filter_dated_posts(filter_has_text(messages)).filter(
        col("box").isin("received", "sent")
    )
    keyed = valid.withColumnsRenamed({"owner_name": "archive", "message_id": "item_id"})
    deduped = latest(
        keyed.withColumn("is_sent", col("box") == "sent"), ENTRY_KEY, ["is_sent"]
    )
    lines = style.with_rest(
        deduped, ENTRY_KEY, "sender_screen_name", "text", "recipient.screen_name"
    )
    return lines.select(*ENTRY_KEY, "rest")


def merge_entries(entries: DataFrame, key: Sequence[str] = ENTRY_KEY) -> DataFrame:
    """Upsert entries, keeping the highest ``edition`` per ``key``. Keys must be unique per edition.

    The result is globally sorted by ``key``. A single range shuffle handles both the merge and the
    sort, and distributes even a very large archive evenly across partitions.
    """
    merged = latest(entries.repartitionByRange(*key), key, ["edition"])
    return merged.drop("edition").sortWithinPartitions(*key)


def compute_merge_stats(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return ``total_posts`` and ``new_posts`` per merged archive, plus a grand total row."""
    combined = existing.select(*ENTRY_KEY, lit(False).alias("is_new")).union(
        incoming.select(*ENTRY_KEY, lit(True))
    )
    items = combined.groupBy(*ENTRY_KEY).agg(F.min("is_new").alias("is_new"))
    per_archive = items.groupBy("archive").agg(
        count("*").alias("total_posts"),
        count_if("is_new").alias("new_posts"),
        lit(1).cast("bigint").alias("archives"),
    )
    # Unlike a rollup, a global aggregate returns a row even when there are no archives.
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in per_archive.columns[1:]
    ]
    return per_archive.unionByName(per_archive.agg(*totals), allowMissingColumns=True)


def _filter_archivable_posts(posts: DataFrame) -> DataFrame:
    return filter_dated_posts(filter_has_text(latest_deliveries(posts)))


def _format_full_lines(
    posts: DataFrame, accounts: DataFrame, style: LineStyle
) -> DataFrame:
    full_posts = with_full_text(_filter_archivable_posts(posts), accounts)
    return style.with_rest(full_posts, ["post_id"], "author_name", "full_text")


def _with_archive_key(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    named = with_account_name(posts, accounts, "user_id", "archive").dropna(
        subset="archive"
    )
    return named.withColumnRenamed("post_id", "item_id")
