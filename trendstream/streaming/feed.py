"""Publish a captured feed to the topic that the trend jobs consume."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when
from pyspark.sql.streaming import StreamingQuery

from trendstream.functions.codecs import encode_utf8
from trendstream.functions.json_text import escape_non_ascii, is_object
from trendstream.functions.text import is_blank
from trendstream.operators.records import HEADER_BYTES, MAX_RECORD_BYTES
from trendstream.operators.sizing import repartition_if_small
from trendstream.scratch import cached
from trendstream.sources.text_files import with_line_numbers, with_row_positions
from trendstream.sources.topics import Topic
from trendstream.stores.quarantine import MALFORMED_JSON, Quarantine
from trendstream.streaming.batches import for_each_batch

_KEEP_ALIVE = "keep_alive"


def publish_feed(
    lines: DataFrame,
    topic: Topic,
    quarantine: Quarantine,
    progress: str,
    interval: timedelta | None = None,
    max_bytes: int = MAX_RECORD_BYTES,
    ascii_only: bool = True,
) -> StreamingQuery:
    """Publish each message, unfiltered, as an unkeyed record timestamped with its arrival time.

    Non-ASCII characters are escaped if ``ascii_only`` is set. Keep-alives are skipped. Malformed
    and oversized lines are quarantined, identified by file name and line number if they come from
    ``read_feed_files``, or by connection ID and line ID otherwise.
    """
    payload = escape_non_ascii("line") if ascii_only else col("line")
    max_payload_bytes = max_bytes - HEADER_BYTES
    # Escaping at most triples a line's byte length, so few lines need their escaped size checked.
    is_too_large = (octet_length("line") > max_payload_bytes // 3) & (
        octet_length(payload) > max_payload_bytes
    )
    rejection_reason = (
        when(is_blank("line"), _KEEP_ALIVE)
        .when(~is_object("line"), MALFORMED_JSON)
        .when(is_too_large, "too_large")
    )
    record_cols = col("received_at").alias("record_time"), encode_utf8(payload).alias(
        "record_value"
    )
    is_file_source = "file_name" in lines.columns

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        input_df = with_row_positions(batch_df) if is_file_source else batch_df
        with cached(
            repartition_if_small(input_df).withColumn("reason", rejection_reason)
        ) as validated_df:
            rejected_df, source_col = (
                validated_df.filter(col("reason") != _KEEP_ALIVE),
                "connection_id",
            )
            if is_file_source:
                rejected_df, source_col = (
                    with_line_numbers(rejected_df, validated_df),
                    "file_name",
                )
            quarantine.hold_lines(rejected_df, source_col, col("reason"), label)
            topic.deal(
                validated_df.filter(col("reason").isNull()).select(*record_cols), label
            )

    return for_each_batch(lines, publish_batch, progress, interval)
