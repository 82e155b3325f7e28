"""Trend analysis for the ranked reports: rising terms, streaks, co-occurrence and late data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
)

from trendstream.functions.text import tokens
from trendstream.functions.times import (
    DAY,
    HOUR,
    floor_time,
    in_seconds,
    next_window_boundary,
    shift_time,
    utc_date,
)
from trendstream.operators.ranking import top_k
from trendstream.operators.running import max_before, with_running
from trendstream.operators.sizing import repartition_if_small
from trendstream.operators.skew import join_skewed
from trendstream.operators.terms import (
    only_watch_words,
    prefilter_by_watch_words,
    extract_token_terms,
    without_stop_words,
)
from trendstream.operators.trends import expand_panes_to_windows, count_terms_by_pane
from trendstream.operators.word_lists import Vocabulary
from trendstream.reports import Report
from trendstream.scratch import materialize, materialize_with_metrics


def rank_rising_terms(terms: DataFrame, report: Report, time_col: str) -> DataFrame:
    """Rank terms at each report time by their ``gain`` over the previous lookback window."""
    extended_report = replace(report, lookback=2 * report.lookback)
    windowed = expand_panes_to_windows(
        count_terms_by_pane(terms, report, time_col), extended_report
    )
    is_current = col("pane") >= shift_time("report_time", -report.lookback)
    counts = windowed.groupBy("report_time", "term").agg(
        F.sum(when(is_current, col("count")).otherwise(0)).alias("count"),
        F.sum(when(is_current, 0).otherwise(col("count"))).alias("previous_count"),
    )
    rising_terms = counts.withColumn(
        "gain", col("count") - col("previous_count")
    ).filter("gain > 0")
    return top_k(rising_terms, report.size, ["report_time"], [desc("gain"), "term"])


def find_streaks(snapshots: DataFrame, report: Report) -> DataFrame:
    """Find each term's streaks of consecutive snapshots, with their best rank and peak count."""
    row_number = F.row_number().over(Window.partitionBy("term").orderBy("report_time"))
    # Gaps and islands: this is constant only while the term appears at consecutive report times.
    streak_id = unix_seconds("report_time") - row_number.cast("bigint") * in_seconds(
        report.every
    )
    peak_sort_key = struct(-col("count"), "report_time")
    return (
        snapshots.withColumn("run", streak_id)
        .groupBy("term", "run")
        .agg(
            F.min("report_time").alias("first_report"),
            F.max("report_time").alias("last_report"),
            count("*").alias("reports"),
            F.min("rank").alias("best_rank"),
            F.max("count").alias("peak_count"),
            min_by("report_time", peak_sort_key).alias("peak_time"),
        )
        .drop("run")
    )


def compute_end_of_day_counts(
    terms: DataFrame, time_col: str, closing_window: timedelta = HOUR
) -> DataFrame:
    """Compute each term's ``day_count`` and closing-window ``count`` at each UTC midnight.

    Terms are ranked by ``count``; those absent from the closing window have a null rank. All terms
    are returned, so this is intended for a watch list rather than an unbounded vocabulary.
    """
    midnight = next_window_boundary(time_col, DAY)
    counts = terms.groupBy(midnight.alias("report_time"), "term").agg(
        count_if(col(time_col) >= shift_time(midnight, -closing_window)).alias("count"),
        count("*").alias("day_count"),
    )
    rank = F.row_number().over(
        Window.partitionBy("report_time").orderBy(desc("count"), "term")
    )
    return counts.withColumn("rank", when(col("count") > 0, rank))


def compute_token_totals(posts: DataFrame) -> DataFrame:
    """Compute the total ``count`` and number of distinct ``posts`` for each token (``term``).

    Most posts are delivered once, so their tokens can be deduplicated within the row. Only tokens
    from redelivered posts need to be shuffled with their post IDs.
    """
    duplicate_ids = materialize(
        posts.groupBy("post_id").count().filter("count > 1").drop("count")
    )
    is_duplicate_token = col("term").eqNullSafe(get("tokens", col("index") - 1))
    single_delivery_counts = (
        repartition_if_small(posts.join(duplicate_ids, "post_id", "left_anti"))
        .select(sort_array(tokens("text")).alias("tokens"))
        .select("tokens", posexplode_outer("tokens").alias("index", "term"))
        .select(
            "term",
            lit(1).alias("count"),
            (~is_duplicate_token).cast("int").alias("posts"),
        )
    )
    redelivery_counts = (
        extract_token_terms(join_skewed(posts, duplicate_ids, "post_id", "left_semi"))
        .groupBy("term", "post_id")
        .agg(count("*").alias("count"), lit(1).alias("posts"))
    )
    return (
        single_delivery_counts.dropna()
        .unionByName(redelivery_counts.drop("post_id"))
        .groupBy("term")
        .agg(F.sum("count").alias("count"), F.sum("posts").alias("posts"))
    )


def get_daily_top_terms(terms: DataFrame, by: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent terms per UTC ``day`` of ``posted_at`` and ``by`` value."""
    counts = terms.groupBy(utc_date("posted_at").alias("day"), by, "term").count()
    ranked = top_k(counts, k, ["day", by], [desc("count"), "term"])
    return ranked.select("day", by, "rank", "term", "count")


def extract_keyword_cooccurrences(
    posts: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Pair each watch word (``keyword``) with every other word (``term``) in the same post.

    Each pair appears once per post, and stop words are excluded from ``term``.
    """
    return (
        repartition_if_small(prefilter_by_watch_words(posts, vocabulary.watch_words))
        .withColumn("words", array_distinct(tokens("text")))
        # A plain explode would make Spark tokenize a second time to check for an empty array.
        .withColumn("term", explode_outer("words"))
        .transform(only_watch_words, vocabulary.watch_words)
        .withColumnRenamed("term", "keyword")
        .withColumn("term", explode(array_remove("words", col("keyword"))))
        .transform(without_stop_words, vocabulary.stop_words)
        .drop("words")
    )


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Return each pair of hashtags that co-occur in a post, with its ``lift`` over independence.

    Pairs are generated only within each post's tag array. Posts with the same tag set are
    aggregated first, so each distinct set is expanded once, however often it occurs.
    """
    lowercase_tags = transform("entities.hashtags.text", lambda tag: lower(tag))
    tags = sort_array(array_distinct(F.filter(lowercase_tags, lambda tag: tag != "")))
    tagged_posts = posts.filter(exists("entities.hashtags.text", lambda tag: tag != ""))
    tag_sets, metrics = materialize_with_metrics(
        tagged_posts.groupBy(tags.alias("tags")).count(), posts=F.sum("count")
    )
    exploded_tags = tag_sets.select("*", posexplode("tags").alias("index", "tag_a"))
    remaining_tags = F.slice("tags", col("index") + 2, size("tags"))
    pairs = (
        exploded_tags.withColumn("tag_b", explode(remaining_tags))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("posts"))
    )
    tag_counts = exploded_tags.groupBy("tag_a").agg(F.sum("count"))
    for side in "ab":
        pairs = join_skewed(
            pairs, tag_counts.toDF(f"tag_{side}", f"posts_{side}"), f"tag_{side}"
        )
    count_product = col("posts_a").cast("double") * col("posts_b")
    lift = col("posts").cast("double") * lit(metrics["posts"]) / count_product
    return pairs.select(
        "tag_a", "tag_b", "posts", "posts_a", "posts_b", lift.alias("lift")
    )


def audit_late_arrivals(
    posts: DataFrame, watermark_delays: Sequence[timedelta]
) -> DataFrame:
    """Count the timestamped posts that each watermark delay would drop, per hour of arrival.

    A post's lateness is how far its event time lags the maximum event time received before it.
    """
    arrivals = posts.groupBy("received_at", "posted_at").count()
    # Break ties by event time, so posts that arrive together do not make each other appear late.
    order_by = ["received_at", "posted_at"]
    with_max_event_time = with_running(
        arrivals, [], order_by, frontier=max_before("posted_at")
    )
    lateness = greatest(unix_seconds("frontier") - unix_seconds("posted_at"), lit(0))
    is_late = lateness > col("allowed_seconds")
    return (
        with_max_event_time.withColumn(
            "allowed_seconds", explode(lit(list(map(in_seconds, watermark_delays))))
        )
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"), "allowed_seconds")
        .agg(
            F.sum("count").alias("arrivals"),
            F.sum(when(is_late, col("count")).otherwise(0)).alias("late_rows"),
            F.max(lateness).alias("max_late_seconds"),
        )
    )
