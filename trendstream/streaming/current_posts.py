"""A current-state table of posts, maintained from a stream of upserts and delete events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from trendstream.functions.ids import id_range
from trendstream.operators.messages import is_malformed, with_record_message
from trendstream.scratch import cached
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.summary_table import SummaryTable
from trendstream.streaming.batches import for_each_batch

_SCHEMA = """
    id_range bigint, post_id bigint, copies bigint, first_seen timestamp, deleted boolean,
    newest struct<
        record_time: timestamp, partition_id: bigint, offset_no: bigint,
        screen_name: string, text: string
    >
"""


class CurrentPosts:
    """A merge-on-read table of the latest state of each post.

    A deleted post leaves a tombstone without its text, so later duplicates cannot restore it.
    Batches only append their changes. Compaction rewrites a whole ID range, so it is deferred
    until ``fold_after`` batches have written to that range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fold_after: int = 1000
    ) -> None:
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")
        self._table = SummaryTable(
            spark,
            f"{folder}/posts",
            _SCHEMA,
            _merge,
            ["id_range"],
            max_parts=fold_after,
        )

    def follow(
        self, records: DataFrame, progress: str, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Apply a stream of topic records, which may arrive out of order."""
        return for_each_batch(records, self._apply, progress, interval)

    def result(self) -> DataFrame:
        """Return active posts with ``copies``, first/last seen times and latest name and text."""
        active_posts = self._table.current().filter(~col("deleted"))
        return active_posts.select(
            "post_id",
            "copies",
            "first_seen",
            col("newest.record_time").alias("last_seen"),
            "newest.screen_name",
            "newest.text",
        )

    def _apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(
            with_record_message(batch_df, ["id", "text", "user", "delete"])
        ) as parsed_df:
            self.quarantine.hold_records(parsed_df.filter(is_malformed()), label)
            changes = _extract_post_upserts(parsed_df).unionByName(
                _extract_post_deletions(parsed_df), allowMissingColumns=True
            )
            self._table.add(changes, label)


def _extract_post_upserts(parsed_df: DataFrame) -> DataFrame:
    post_version = struct(
        "record_time",
        "partition_id",
        "offset_no",
        "message.user.screen_name",
        "message.text",
    )
    return parsed_df.filter(
        col("message.id").isNotNull() & (col("message.text") != "")
    ).select(
        id_range("message.id").alias("id_range"),
        col("message.id").alias("post_id"),
        lit(1).cast("bigint").alias("copies"),
        col("record_time").alias("first_seen"),
        lit(False).alias("deleted"),
        post_version.alias("newest"),
    )


def _extract_post_deletions(parsed_df: DataFrame) -> DataFrame:
    """Build tombstones. Deletes can target any ID range, so rebalance to avoid many small files."""
    post_id = col("message.delete.status.id")
    tombstones = parsed_df.filter(post_id.isNotNull()).select(
        id_range(post_id).alias("id_range"),
        post_id.alias("post_id"),
        lit(True).alias("deleted"),
    )
    return tombstones.hint("rebalance", "id_range")


def _merge(changes: DataFrame) -> DataFrame:
    return changes.groupBy("id_range", "post_id").agg(
        F.sum("copies").alias("copies"),
        F.min("first_seen").alias("first_seen"),
        F.max("deleted").alias("deleted"),
        when(~F.max("deleted"), F.max("newest")).alias("newest"),
    )
