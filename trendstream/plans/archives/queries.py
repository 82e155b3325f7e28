"""Archive, log and timeline queries. Posts are deduplicated by keeping the latest delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length

from trendstream.functions.rendering import render_log_entry
from trendstream.operators import archives, timelines
from trendstream.operators.archives import (
    SIGNED_ID_PATTERN,
    UNSIGNED_ID_PATTERN,
    LineStyle,
)
from trendstream.operators.posts import (
    DELIVERY_KEY,
    latest_deliveries,
    with_full_text,
    filter_has_text,
)
from trendstream.operators.renames import build_name_history
from trendstream.operators.running import running_sum, with_running
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize, resolve_output_dir
from trendstream.sources.tables import read_table
from trendstream.sources.text_files import write_text
from trendstream.stores.archives import ArchiveStore, load_entries
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.results import new_export, save_result

_ENTRY_TERMINATOR = "\n\n\n"


def archive_timelines(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    style: LineStyle = LineStyle(),
) -> DataFrame:
    """Upsert posts into each account's archive, with resolved names and full retweet text."""
    out_dir = resolve_output_dir(spark, out_dir)
    store = ArchiveStore(spark, f"{out_dir}/timelines")
    incoming = archives.timeline_entries(
        *_read_posts_and_accounts(spark, data_dir), style
    )
    store.upsert(
        incoming,
        imported=_load_saved_entries(
            spark, data_dir, "timelines", SIGNED_ID_PATTERN, out_dir
        ),
    )
    return store.lines().withColumnRenamed("item_id", "post_id")


def archive_mentions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    style: LineStyle = LineStyle(iso_dates=True),
) -> DataFrame:
    """Archive the posts that mention each account."""
    store = ArchiveStore(spark, f"{resolve_output_dir(spark, out_dir)}/mentions")
    store.upsert(
        archives.mention_entries(*_read_posts_and_accounts(spark, data_dir), style)
    )
    return store.lines().select(
        col("archive").cast("bigint").alias("user_id"),
        col("item_id").alias("post_id"),
        "line",
    )


def archive_favorites(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    style: LineStyle = LineStyle(),
) -> DataFrame:
    """Archive the posts that each account has favorited.

    The total and new post counts per archive are saved as a table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    store = ArchiveStore(spark, f"{out_dir}/favorites")
    tables = *_read_posts_and_accounts(spark, data_dir), read_table(
        spark, data_dir, "favorites"
    )
    save_result(
        store.upsert(archives.favorite_entries(*tables, style)), f"{store.path}_stats"
    )
    return store.lines().withColumnRenamed("item_id", "post_id")


def archive_direct_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    style: LineStyle = LineStyle(),
) -> DataFrame:
    """Upsert sent and received direct messages into each owner's archive."""
    out_dir = resolve_output_dir(spark, out_dir)
    store = ArchiveStore(spark, f"{out_dir}/messages")
    incoming = archives.message_entries(
        read_table(spark, data_dir, "direct_messages"), style
    )
    store.upsert(
        incoming,
        imported=_load_saved_entries(
            spark, data_dir, "messages", UNSIGNED_ID_PATTERN, out_dir
        ),
    )
    return store.lines().withColumnRenamed("item_id", "message_id")


def scan_archives(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the saved text archives into a table of ids, dates, authors and texts."""
    quarantine = Quarantine(spark, f"{resolve_output_dir(spark, out_dir)}/quarantine")
    lines = _read_saved_lines(spark, data_dir, "timelines", "messages")
    entries = load_entries(
        lines, quarantine, ["folder", "archive"], UNSIGNED_ID_PATTERN
    )
    return archives.with_line_fields(entries)


def archive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and newly added posts per timeline archive, with a grand total."""
    lines = _read_saved_lines(spark, data_dir, "timelines")
    existing = archives.split_lines(lines, UNSIGNED_ID_PATTERN).dropna(subset="item_id")
    return archives.compute_merge_stats(
        existing, archives.get_timeline_ids(*_read_posts_and_accounts(spark, data_dir))
    )


def export_post_log(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    by_author: bool = False,
    authors: Sequence[int] | None = None,
    max_id: int | None = None,
) -> DataFrame:
    """Export every author's posts as a readable multi-line log, newest first.

    Logs are concatenated across evenly sized files. An index records each log's size (``bytes``)
    and offset (``first_byte``) across those files in filename order. If ``by_author`` is set, the
    output is partitioned by author instead. ``authors`` and ``max_id`` (inclusive) filter posts.
    """
    posts = read_table(spark, data_dir, "posts")
    if max_id is not None:
        posts = posts.filter(col("post_id") <= max_id)
    if authors is not None:
        posts = posts.filter(col("user_id").isin(*authors))
    posts = filter_has_text(latest_deliveries(posts))
    entries = materialize(
        posts.select("post_id", "user_id", render_log_entry().alias("entry"))
    )
    with new_export(
        spark, f"{resolve_output_dir(spark, out_dir)}/post_log"
    ) as export_dir:
        sort_cols = ["user_id", desc("post_id")]
        partition_cols = ["user_id"] if by_author else []
        write_text(
            entries,
            "entry",
            f"{export_dir}/logs",
            sort_cols,
            partition_cols,
            _ENTRY_TERMINATOR,
        )
        if not by_author:
            _build_log_index(entries).write.parquet(f"{export_dir}/index")
    return timelines.with_timeline_position(entries).select(
        "post_id", "user_id", "position", "entry"
    )


def timeline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each author's timeline at 20 posts per page, with a cursor to the next page."""
    pages = timelines.paginate_timelines(
        materialize(_read_latest_posts(spark, data_dir))
    )
    return pages.select(
        "post_id", "user_id", "page_no", "position", "next_max_id", "text"
    )


def home_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest posts from the accounts each user follows, oldest first."""
    edges = read_table(spark, data_dir, "follow_edges")
    return _select_page_columns(
        timelines.home_timelines(_read_latest_posts(spark, data_dir), edges),
        "reader_id",
    )


def mention_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest posts that mention each account, oldest first."""
    accounts = read_table(spark, data_dir, "accounts")
    pages = timelines.build_mention_timelines(
        _read_latest_posts(spark, data_dir), accounts
    )
    return _select_page_columns(pages, "mentioned_id")


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest posts that match all words of each saved search, oldest first."""
    searches = read_table(spark, data_dir, "searches")
    pages = timelines.build_search_timelines(
        _read_latest_posts(spark, data_dir), searches
    )
    return _select_page_columns(
        join_skewed(searches, pages, "search"), "search_id", "search"
    )


def screen_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each author posted under each screen name."""
    return build_name_history(read_table(spark, data_dir, "posts"))


def resolve_screen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing names from the accounts table and restore retweet text for every delivery."""
    resolved = with_full_text(*_read_posts_and_accounts(spark, data_dir))
    return resolved.select(*DELIVERY_KEY, "author_name", "original_name", "full_text")


def _read_posts_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "posts"), read_table(spark, data_dir, "accounts")


def _read_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = latest_deliveries(read_table(spark, data_dir, "posts"))
    return posts.select("post_id", "user_id", "text")


def _select_page_columns(pages: DataFrame, *key_cols: str) -> DataFrame:
    return pages.select(
        *key_cols, "position", "post_id", col("user_id").alias("author_id"), "text"
    )


def _build_log_index(entries: DataFrame) -> DataFrame:
    size_bytes = F.sum(octet_length("entry") + len(_ENTRY_TERMINATOR)).alias("bytes")
    offsets = with_running(
        entries.groupBy("user_id").agg(size_bytes),
        [],
        ["user_id"],
        end=running_sum("bytes"),
    )
    return offsets.select(
        "user_id", (col("end") - col("bytes")).alias("first_byte"), "bytes"
    )


def _read_saved_lines(spark: SparkSession, data_dir: str, *folders: str) -> DataFrame:
    lines = read_table(spark, data_dir, "saved_lines").filter(
        col("folder").isin(*folders)
    )
    return lines.withColumnRenamed("file_name", "archive")


def _load_saved_entries(
    spark: SparkSession, data_dir: str, folder: str, id_pattern: str, out_dir: str
) -> DataFrame:
    quarantine = Quarantine(spark, f"{out_dir}/{folder}_quarantine")
    return load_entries(
        _read_saved_lines(spark, data_dir, folder), quarantine, id_pattern=id_pattern
    )
