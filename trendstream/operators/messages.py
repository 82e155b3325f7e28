"""Parsing of JSON feed messages (posts and control notices) for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from trendstream.functions.codecs import decode_utf8
from trendstream.functions.columns import ColumnOrName, as_column, evaluate_once
from trendstream.functions.json_text import parse_object
from trendstream.functions.text import is_blank
from trendstream.functions.times import (
    SECOND,
    floor_time,
    next_window_boundary,
    parse_created_at,
)
from trendstream.operators.sizing import repartition_if_small
from trendstream.schemas import build_message_schema

BATCH_INTERVAL = 30 * SECOND


def with_message(
    df: DataFrame, json_col: ColumnOrName, fields: Sequence[str]
) -> DataFrame:
    """Parse the selected ``fields`` of ``json_col`` into ``message``; null if malformed."""
    message = evaluate_once(parse_object("_json", build_message_schema(fields)))
    decoded = repartition_if_small(df).withColumn("_json", as_column(json_col))
    return decoded.withColumn("message", message).drop("_json")


def with_record_message(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each record's value into ``message``. Only malformed records keep their raw value."""
    parsed = with_message(records, decode_utf8("record_value"), fields)
    return parsed.withColumn("record_value", when(is_malformed(), col("record_value")))


def is_malformed() -> Column:
    """Return whether the row's message failed to parse."""
    return col("message").isNull()


def drop_keep_alives(lines: DataFrame) -> DataFrame:
    """Filter out blank keep-alive lines."""
    return lines.filter(~is_blank("line"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and, for posts and delete notices, the associated ``post_id``."""
    message = col("message")
    kind = (
        when(is_blank("line"), "keepalive")
        .when(is_malformed(), "corrupt")
        .when(message["text"] != "", "post")
        .when(message["delete"].isNotNull(), "delete")
        .when(message["limit"].isNotNull(), "limit")
        .when(message["timeout"], "timeout")
        .when(message["hangup"], "hangup")
        .otherwise("other")
    )
    post_id = when(col("kind") == "post", message["id"]).when(
        col("kind") == "delete", col("message.delete.status.id")
    )
    parsed = with_message(
        lines, "line", ["id", "text", "delete", "limit", "timeout", "hangup"]
    )
    return (
        parsed.withColumn("kind", kind).withColumn("post_id", post_id).drop("message")
    )


def parse_post_records(
    records: DataFrame, batch_interval: timedelta = BATCH_INTERVAL
) -> DataFrame:
    """Parse each record into a flat, typed row with the batch window of its ``record_time``.

    A ``malformed`` record has nulls for the post's columns, and keeps its ``record_value``.
    """
    fields = [
        "id",
        "created_at",
        "user",
        "text",
        "entities",
        "in_reply_to_status_id",
        "retweeted_status",
    ]
    return with_record_message(records, fields).select(
        *records.columns,
        floor_time("record_time", batch_interval).alias("batch_start"),
        next_window_boundary("record_time", batch_interval).alias("batch_time"),
        is_malformed().alias("malformed"),
        col("message.id").alias("post_id"),
        parse_created_at("message.created_at").alias("posted_at"),
        col("message.user.id").alias("user_id"),
        "message.user.screen_name",
        "message.text",
        col("message.entities.hashtags.text").alias("hashtags"),
        "message.in_reply_to_status_id",
        col("message.retweeted_status.id").alias("retweeted_id"),
    )
