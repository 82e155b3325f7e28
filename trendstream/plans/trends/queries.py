"""Ranked reports over the stored posts.

Unless noted otherwise, all deliveries, including duplicates and retweets, are counted by post
creation time. Posts without a parseable date are excluded. Ties are broken by term, ascending.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, desc

from trendstream.functions.times import HOUR, MINUTE, SECOND, utc_date
from trendstream.operators import terms, trend_analysis, trends
from trendstream.operators.posts import (
    filter_dated_posts,
    latest_deliveries,
    with_account_name,
)
from trendstream.operators.ranking import top_k
from trendstream.operators.redirects import extract_linked_hosts, build_redirect_paths
from trendstream.reports import (
    HASHTAGS_REPORT,
    KEYWORDS_REPORT,
    PARTICIPANTS_REPORT,
    WORDS_REPORT,
    Report,
)
from trendstream.scratch import resolve_output_dir
from trendstream.sources.tables import read_table, read_vocabulary
from trendstream.stores.report_history import ReportHistory

RETWEETS_REPORT = Report("retweets", lookback=12 * HOUR, every=HOUR)
LATENESS_THRESHOLDS = (30 * SECOND, 10 * MINUTE, HOUR, 12 * HOUR)


def trending_hashtags(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    report: Report = HASHTAGS_REPORT,
) -> DataFrame:
    """Rank the last hour's top ten hashtags every ten minutes, using each post's first hashtag."""
    return _publish_report(_read_hashtag_terms(spark, data_dir), report, out_dir)


def trending_words(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    report: Report = WORDS_REPORT,
) -> DataFrame:
    """Rank the last hour's top ten words every ten minutes, excluding stop words."""
    stop_words = read_vocabulary(spark, data_dir).stop_words
    return _publish_report(
        terms.extract_word_terms(_read_dated_posts(spark, data_dir), stop_words),
        report,
        out_dir,
    )


def top_participants(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    report: Report = PARTICIPANTS_REPORT,
) -> DataFrame:
    """Rank the ten most active screen names over the last twelve hours, every hour."""
    return _publish_report(
        terms.extract_participant_terms(_read_dated_posts(spark, data_dir)),
        report,
        out_dir,
    )


def keyword_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    report: Report | None = None,
    watch_words: DataFrame | None = None,
) -> DataFrame:
    """Rank tracked keywords by hourly count. The default report is sized to fit all keywords."""
    if watch_words is None:
        watch_words = read_vocabulary(spark, data_dir).watch_words
    report = report or replace(KEYWORDS_REPORT, size=max(watch_words.count(), 1))
    keyword_matches = filter_dated_posts(
        terms.extract_keyword_terms(read_table(spark, data_dir, "posts"), watch_words)
    )
    return _publish_report(keyword_matches, report, out_dir)


def trending_all_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trending hashtags using every hashtag in each post, with distinct author counts."""
    tags = terms.extract_hashtag_terms(
        _read_dated_posts(spark, data_dir), all_tags=True
    )
    totals = trends.compute_window_totals(
        tags, HASHTAGS_REPORT, "posted_at", key="term", user="user_id"
    )
    ranked = top_k(
        totals, HASHTAGS_REPORT.size, ["report_time"], [desc("count"), "term"]
    )
    return ranked.select(
        "report_time", "rank", "term", "count", col("users").alias("authors")
    )


def keyword_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each midnight's keyword report for the day's last hour, along with daily totals."""
    watch_words = read_vocabulary(spark, data_dir).watch_words
    keyword_matches = filter_dated_posts(
        terms.extract_keyword_terms(read_table(spark, data_dir, "posts"), watch_words)
    )
    counts = trend_analysis.compute_end_of_day_counts(keyword_matches, "posted_at")
    return counts.select("report_time", "term", "rank", "count", "day_count")


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten words per day and language, excluding stop words in the post's language."""
    word_lists = read_table(spark, data_dir, "word_lists")
    words = terms.extract_language_aware_terms(
        _read_dated_posts(spark, data_dir), word_lists
    )
    return trend_analysis.get_daily_top_terms(words, by="lang")


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hashtags with the largest hour-over-hour gain, every ten minutes."""
    rising = trend_analysis.rank_rising_terms(
        _read_hashtag_terms(spark, data_dir), HASHTAGS_REPORT, "posted_at"
    )
    return rising.select(
        "report_time", "rank", "term", "count", "previous_count", "gain"
    )


def top_ten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and best rank of each hashtag's streaks in the trending top ten."""
    snapshots = trends.snapshots(
        _read_hashtag_terms(spark, data_dir), HASHTAGS_REPORT, "posted_at"
    )
    return trend_analysis.find_streaks(snapshots, HASHTAGS_REPORT)


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashtag co-occurrence and lift over deduplicated posts."""
    return trend_analysis.hashtag_pairs(
        latest_deliveries(read_table(spark, data_dir, "posts"))
    )


def keyword_context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten words that most often co-occur in a post with each tracked keyword, per day."""
    vocabulary = read_vocabulary(spark, data_dir)
    cooccurrences = trend_analysis.extract_keyword_cooccurrences(
        _read_dated_posts(spark, data_dir), vocabulary
    )
    return trend_analysis.get_daily_top_terms(cooccurrences, by="keyword")


def top_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most linked hosts per day, after resolving short links."""
    redirect_paths = build_redirect_paths(read_table(spark, data_dir, "redirects"))
    counts = (
        extract_linked_hosts(_read_dated_posts(spark, data_dir), redirect_paths)
        .groupBy(utc_date("posted_at").alias("day"), "host")
        .agg(count("*").alias("count"), count_distinct("user_id").alias("authors"))
    )
    ranked = top_k(counts, 10, ["day"], [desc("count"), "host"])
    return ranked.select("day", "rank", "host", "count", "authors")


def top_retweeted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten posts by distinct retweeters over the last twelve hours, every hour."""
    posts = latest_deliveries(read_table(spark, data_dir, "posts"))
    retweets = filter_dated_posts(posts.filter(col("retweeted_id").isNotNull()))
    totals = trends.compute_window_totals(
        retweets,
        RETWEETS_REPORT,
        "posted_at",
        "retweeted_id",
        "user_id",
        least=["retweeted_user_id"],
    ).withColumnsRenamed({"users": "retweeters", "count": "retweets"})
    ranked = top_k(
        totals,
        RETWEETS_REPORT.size,
        ["report_time"],
        [desc("retweeters"), "retweeted_id"],
    )
    accounts = read_table(spark, data_dir, "accounts")
    return with_account_name(
        ranked, accounts, "retweeted_user_id", "author_name"
    ).select(
        "report_time", "rank", "retweeted_id", "retweeters", "retweets", "author_name"
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts that would arrive too late for live reports, per hour and lateness threshold."""
    return trend_analysis.audit_late_arrivals(
        _read_dated_posts(spark, data_dir), LATENESS_THRESHOLDS
    )


def _read_dated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_dated_posts(read_table(spark, data_dir, "posts"))


def _read_hashtag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.extract_hashtag_terms(_read_dated_posts(spark, data_dir))


def _publish_report(
    terms_df: DataFrame, report: Report, out_dir: str | None
) -> DataFrame:
    """Rank the terms in ``terms_df``, write the snapshots to the history, and read them back."""
    spark = terms_df.sparkSession
    history = ReportHistory(spark, f"{resolve_output_dir(spark, out_dir)}/history")
    history.write(trends.snapshots(terms_df, report, "posted_at"))
    return history.snapshots(report).drop("report")
