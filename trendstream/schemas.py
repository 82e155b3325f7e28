"""Explicit schemas for the input tables and feed messages. Nothing is inferred at runtime."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StructType

POSTS_SCHEMA = """
    post_id bigint, received_at timestamp, created_at string,
    user_id bigint, screen_name string, user_location string, lang string, text string,
    entities struct<hashtags: array<struct<text: string>>>,
    in_reply_to_status_id bigint, retweeted_id bigint, retweeted_user_id bigint,
    retweeted_status struct<screen_name: string, text: string>
"""

FEED_LINES_SCHEMA = (
    "line_id bigint, connection_id bigint, received_at timestamp, line string"
)

TOPIC_RECORDS_SCHEMA = """
    topic string, partition_id bigint, offset_no bigint, record_time timestamp,
    record_key binary, record_value binary
"""

CONSUMER_OFFSETS_SCHEMA = """
    group_name string, topic string, partition_id bigint, offset_no bigint, marked_at timestamp
"""

ACCOUNTS_SCHEMA = "user_id bigint, screen_name string, user_location string"

FOLLOW_EDGES_SCHEMA = "follower_id bigint, followee_id bigint"

DIRECT_MESSAGES_SCHEMA = """
    message_id bigint, owner_name string, box string, created_at string,
    sender_screen_name string, recipient struct<screen_name: string>, text string
"""

REDIRECTS_SCHEMA = "url string, target_url string"

SAVED_LINES_SCHEMA = "line_id bigint, folder string, file_name string, line string"

SENSOR_READINGS_SCHEMA = """
    reading_id bigint, client_id bigint, sensor_name string, tags map<string, string>,
    recorded_at timestamp, reading double
"""

SENSORS_SCHEMA = """
    sensor_name string, parents array<string>,
    quota_stat string, quota_bound double, quota_is_upper boolean, expiry_seconds bigint
"""

WORD_LISTS_SCHEMA = "list_name string, lang string, entry string"

FAVORITES_SCHEMA = "user_id bigint, post_id bigint"

SEARCHES_SCHEMA = "search_id bigint, search string"

TABLE_SCHEMAS = {
    "posts": POSTS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "consumer_marks": CONSUMER_OFFSETS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "follow_edges": FOLLOW_EDGES_SCHEMA,
    "direct_messages": DIRECT_MESSAGES_SCHEMA,
    "redirects": REDIRECTS_SCHEMA,
    "saved_lines": SAVED_LINES_SCHEMA,
    "sensor_readings": SENSOR_READINGS_SCHEMA,
    "sensors": SENSORS_SCHEMA,
    "word_lists": WORD_LISTS_SCHEMA,
    "favorites": FAVORITES_SCHEMA,
    "searches": SEARCHES_SCHEMA,
}

# Top-level feed message fields and their types. Each job parses only the fields it needs.
MESSAGE_FIELDS = {
    "id": "bigint",
    "created_at": "string",
    "text": "string",
    "lang": "string",
    "in_reply_to_status_id": "bigint",
    "user": "struct<id: bigint, screen_name: string, location: string>",
    "entities": "struct<hashtags: array<struct<text: string>>>",
    "retweeted_status": (
        "struct<id: bigint, text: string, user: struct<id: bigint, screen_name: string>>"
    ),
    "delete": "struct<status: struct<id: bigint, user_id: bigint>>",
    "limit": "struct<track: bigint>",
    "timeout": "boolean",
    "hangup": "boolean",
}


def build_message_schema(
    field_names: Sequence[str] = tuple(MESSAGE_FIELDS),
) -> StructType:
    """Build a feed message schema containing only the given top-level fields."""
    return StructType.fromDDL(
        ", ".join(f"`{name}` {MESSAGE_FIELDS[name]}" for name in field_names)
    )
