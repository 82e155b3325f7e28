"""Count tables updated incrementally by event time. Late-arriving rows are never dropped."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from trendstream.functions.times import HOUR, floor_time, utc_date
from trendstream.operators import terms, trends
from trendstream.operators.messages import with_record_message
from trendstream.operators.posts import filter_dated_posts
from trendstream.reports import HASHTAGS_REPORT, PARTICIPANTS_REPORT, Report
from trendstream.stores.summary_table import MAX_UNCOMPACTED_PARTS, SummaryTable
from trendstream.streaming.batches import for_each_batch

_HOURLY_TERM_KEYS = ["day", "hour_start", "term"]


class SlidingCounts:
    """Complete counts of every hashtag and participant in each sliding window.

    Counts are stored per pane (a sixth or a twelfth of a window) and summed on read.
    """

    INPUT = ("created_at", "entities", "screen_name")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "report string, day date, pane timestamp, term string, count bigint"
        self._table = SummaryTable(
            spark, folder, schema, trends.add_counts, ["day"], MAX_UNCOMPACTED_PARTS
        )
        self._terms = {
            HASHTAGS_REPORT: terms.first_hashtag(),
            PARTICIPANTS_REPORT: col("screen_name"),
        }

    def follow(
        self, posts: DataFrame, progress: str, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that counts posts by creation time."""
        return for_each_batch(posts.select(*self.INPUT), self._add, progress, interval)

    def result(self) -> DataFrame:
        """Return ``(report, window_end, term, count)``, including windows that are still open."""
        pane_counts = self._table.read()

        def aggregate_windows(report: Report) -> DataFrame:
            counts = trends.count_terms_by_window(
                pane_counts.filter(col("report") == report.name), report
            )
            return counts.select(lit(report.name).alias("report"), "*")

        window_counts = reduce(DataFrame.union, map(aggregate_windows, self._terms))
        return window_counts.withColumnRenamed("report_time", "window_end")

    def _add(self, batch_df: DataFrame, batch_label: str) -> None:
        term_structs = [
            struct(
                lit(report.name).alias("report"),
                floor_time("posted_at", report.pane).alias("pane"),
                term_col.alias("term"),
            )
            for report, term_col in self._terms.items()
        ]
        occurrences = (
            filter_dated_posts(batch_df)
            .select(inline(array(*term_structs)))
            .filter(col("term") != "")
        )
        counts = occurrences.groupBy("report", "pane", "term").count()
        self._table.add(counts.withColumn("day", utc_date("pane")), batch_label)


class KeywordCounts:
    """Hourly occurrence ``count`` and number of distinct ``posts`` for each tracked keyword."""

    def __init__(
        self, spark: SparkSession, folder: str, watch_words: DataFrame
    ) -> None:
        key_schema = "day date, hour_start timestamp, term string"
        self._watch_words = watch_words
        self._totals = SummaryTable(
            spark,
            f"{folder}/totals",
            f"{key_schema}, count bigint, posts bigint",
            _merge_totals,
            ["day"],
        )
        # Partition by hour so that deduplication reads only the hours in which a batch's posts were created.
        seen_schema = "hour bigint, term string, post_id bigint"
        self._seen = SummaryTable(
            spark,
            f"{folder}/seen",
            seen_schema,
            DataFrame.distinct,
            ["hour"],
            MAX_UNCOMPACTED_PARTS,
        )

    def follow(
        self, records: DataFrame, progress: str, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start a streaming query that counts keywords in topic records by post creation time."""
        return for_each_batch(
            records.select("record_value"), self._add, progress, interval
        )

    def result(self) -> DataFrame:
        """Return ``(hour_start, term, count, posts)``, including the hour that is still open."""
        return self._totals.current().drop("day")

    def _add(self, batch_df: DataFrame, batch_label: str) -> None:
        messages = with_record_message(batch_df, ["id", "created_at", "text"]).select(
            "message.*"
        )
        grouped_occurrences = filter_dated_posts(
            terms.extract_keyword_terms(messages, self._watch_words)
        ).groupBy(
            utc_date("posted_at").alias("day"),
            floor_time("posted_at", HOUR).alias("hour_start"),
            "term",
            col("id").alias("post_id"),
        )
        hour_col = unix_seconds("hour_start")
        per_post_counts, hour_partitions = self._seen.locate(
            grouped_occurrences.count().withColumn("hour", hour_col)
        )
        seen_df = self._seen.read(hour_partitions)
        unseen_df = (
            per_post_counts.drop("count")
            .dropna()
            .join(seen_df, seen_df.columns, "left_anti")
        )
        partial_totals = per_post_counts.withColumn("posts", lit(0)).unionByName(
            unseen_df.withColumns({"count": lit(0), "posts": lit(1)})
        )
        # Write totals first: if posts were marked as seen first, a replayed batch would not count them.
        self._totals.add(_merge_totals(partial_totals), batch_label)
        self._seen.add(unseen_df.hint("rebalance", "hour"), batch_label)


def _merge_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_HOURLY_TERM_KEYS).agg(
        F.sum("count").alias("count"), F.sum("posts").alias("posts")
    )
