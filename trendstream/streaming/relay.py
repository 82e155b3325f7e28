"""Incrementally relay new posts from each feed connection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from trendstream.functions.entities import decode_entities
from trendstream.functions.text import replace_literals
from trendstream.functions.times import MINUTE, shift_time
from trendstream.operators.messages import with_message
from trendstream.operators.posts import filter_dated_posts, filter_has_text
from trendstream.operators.running import max_before, with_running
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize, materialize_counting
from trendstream.stores.load_table import LoadTable
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.summary_table import SummaryTable
from trendstream.streaming.batches import (
    TARGET_CHUNK_ROWS,
    for_each_batch,
    make_chunked_handler,
)

_RELAYED_SCHEMA = """
    line_id bigint, connection_id bigint, post_id bigint, posted_at timestamp,
    screen_name string, text string
"""
_WATERMARKS_SCHEMA = "connection_id bigint, posted_at timestamp, last_line bigint"


class Relay:
    """Relay new posts, tracking a high watermark for each connection.

    The watermark starts ``head_start`` before the connection's first line arrived. A post is new
    if it is strictly later than the watermark, which then advances to that post's timestamp.
    Watermarks are stored in a table rather than in per-key stream state, so that a high-volume
    connection's batch can be spread over many tasks. A line that arrives after a later line from
    the same connection has been processed can no longer be evaluated, and goes to ``quarantine``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, head_start: timedelta = 10 * MINUTE
    ) -> None:
        self._relayed = LoadTable(spark, f"{folder}/relayed", _RELAYED_SCHEMA)
        self._head_start = head_start
        self._clocks = SummaryTable(
            spark, f"{folder}/clocks", _WATERMARKS_SCHEMA, _get_latest_watermarks
        )
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")

    def follow(
        self,
        lines: DataFrame,
        progress: str,
        interval: timedelta | None = None,
        batch_rows: int = TARGET_CHUNK_ROWS,
    ) -> StreamingQuery:
        """Start relaying posts from a stream of feed lines with no batch size limit of its own."""
        handler = make_chunked_handler(self._relay, "line_id", progress, batch_rows)
        return for_each_batch(lines, handler, progress, interval)

    def result(self) -> DataFrame:
        """Return the posts relayed so far, with their source line and connection IDs."""
        return self._relayed.read()

    def _relay(self, lines: DataFrame, label: str) -> None:
        if self._clocks.has(label):
            return
        initial_watermark = shift_time(
            min_by("received_at", "line_id"), -self._head_start
        )
        connections = lines.groupBy("connection_id").agg(
            initial_watermark.alias("start"),
            F.min("line_id").alias("first"),
            F.max("line_id").alias("last"),
        )
        stored_watermarks = self._clocks.current_for(
            connections.select("connection_id")
        )
        state, late_connection_count = materialize_counting(
            connections.join(stored_watermarks, "connection_id", "left"),
            col("first") <= col("last_line"),
        )
        if late_connection_count:
            lines = self._without_late(lines, state, label)
        watermark = coalesce("posted_at", "start").alias("posted_at")
        watermarks = state.select(
            "connection_id", watermark, col("last").alias("last_line")
        )
        # A watermark row has a null line_id, so it sorts before all of its connection's posts.
        timeline = materialize(
            _parse_posts(lines).unionByName(watermarks, allowMissingColumns=True)
        )
        if not self._relayed.has(label):
            new_posts = filter_new_posts(timeline, "connection_id", "line_id")
            self._relayed.append(prepare_posts_for_relay(new_posts), label)
        # Commit watermarks last: a batch replayed against its own watermarks would relay nothing.
        self._clocks.add(_get_latest_watermarks(timeline), label)

    def _without_late(
        self, lines: DataFrame, state: DataFrame, label: str
    ) -> DataFrame:
        joined = join_skewed(
            lines, state.select("connection_id", "last_line"), "connection_id"
        )
        is_late = coalesce(col("line_id") <= col("last_line"), lit(False))
        self.quarantine.hold_lines(
            joined.filter(is_late), "connection_id", "late_line", label
        )
        return joined.filter(~is_late).drop("last_line")


def filter_new_posts(posts: DataFrame, partition_col: str, order_col: str) -> DataFrame:
    """Keep posts whose ``posted_at`` is strictly later than all preceding ones in their feed."""
    with_prior_max = with_running(
        posts, [partition_col], [order_col], newest=max_before("posted_at")
    )
    is_new = col("newest").isNull() | (col("posted_at") > col("newest"))
    return with_prior_max.filter(is_new).drop("newest")


def prepare_posts_for_relay(posts: DataFrame) -> DataFrame:
    """Drop replies, replace newlines in ``text`` with spaces and decode its named entities."""
    cleaned_text = decode_entities(replace_literals("text", ("\n", " ")), numeric=False)
    # No named entity decodes to "@", so replies can be detected from the raw text.
    return posts.filter(~col("text").startswith("@")).withColumn("text", cleaned_text)


def _parse_posts(lines: DataFrame) -> DataFrame:
    parsed = with_message(lines, "line", ["id", "created_at", "text", "user"])
    valid_posts = filter_dated_posts(
        filter_has_text(parsed.select("line_id", "connection_id", "message.*"))
    )
    return valid_posts.withColumnRenamed("id", "post_id").select(
        "line_id", "connection_id", "post_id", "posted_at", "user.screen_name", "text"
    )


def _get_latest_watermarks(times: DataFrame) -> DataFrame:
    return times.groupBy("connection_id").agg(
        F.max("posted_at").alias("posted_at"), F.max("last_line").alias("last_line")
    )
