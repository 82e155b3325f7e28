"""Queries over the message broker's record log and the captured feed."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, from_json, octet_length, struct

from trendstream.functions.codecs import decode_int64, decode_latin1, decode_utf8
from trendstream.functions.times import DAY
from trendstream.operators import messages, offsets, records
from trendstream.operators.offsets import AtTime, FromHead, FromTail, TopicSelector
from trendstream.operators.running import row_position, with_running_in_slices
from trendstream.scratch import resolve_output_dir
from trendstream.sources.tables import read_table
from trendstream.sources.topics import POST_TOPIC, LogTopic
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.results import save_result

REPLAYED_DAY = datetime(2024, 3, 10, tzinfo=timezone.utc)
_OFFSETS_PER_SLICE = 20_000
_RECORD_KEY = ("topic", "partition_id", "offset_no")


def parse_topic_posts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Parse the post topic into typed rows tagged with their batch; quarantine malformed values."""
    out_dir = resolve_output_dir(spark, out_dir)
    posts = messages.parse_post_records(
        _read_topic_records(spark, data_dir).filter(col("topic") == POST_TOPIC)
    )
    parsed = save_result(
        posts.drop("record_time", "record_key"), f"{out_dir}/topic_posts"
    )
    Quarantine(spark, f"{out_dir}/quarantine").hold_records(parsed.filter("malformed"))
    return parsed.drop("topic", "record_value")


def classify_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed line as a post, a control message type, a keep-alive or corrupt."""
    classified = messages.classify_lines(read_table(spark, data_dir, "feed_lines"))
    return classified.select("line_id", "connection_id", "kind", "post_id")


def topic_range_scan(
    spark: SparkSession, data_dir: str, *, day: datetime = REPLAYED_DAY
) -> DataFrame:
    """Scan one day's offset range in every topic whose name starts with "posts"."""
    selected_records = _read_topic_records(spark, data_dir).filter(
        TopicSelector(pattern=POST_TOPIC).includes()
    )
    return offsets.scan_range(selected_records, AtTime(day), AtTime(day + DAY))


def topic_seek_replay(
    spark: SparkSession, data_dir: str, *, distance: int = 100
) -> DataFrame:
    """Replay each partition twice: from ``distance`` offsets after its head and before its tail."""
    start_positions = {"head": FromHead(distance), "tail": FromTail(distance)}
    value_bytes = octet_length("record_value").cast("bigint").alias("value_bytes")
    replayed = offsets.replay_from(
        _read_topic_records(spark, data_dir), start_positions
    )
    return replayed.select(
        "whence", *_RECORD_KEY, "record_time", "start_offset", value_bytes
    )


def publish_keyed_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    compression: str = "snappy",
) -> DataFrame:
    """Publish the posts as JSON records keyed by author, in arrival order, and read them back."""
    topic = LogTopic(
        spark,
        resolve_output_dir(spark, out_dir),
        "posts.keyed",
        compression=compression,
    )
    posts = read_table(spark, data_dir, "posts")
    arrival_order = struct("received_at", "post_id")
    topic.publish(
        records.to_json_records(
            posts, "received_at", "user_id", sequence=arrival_order
        ),
        "posts",
    )

    post = from_json(col("record_value").cast("string"), "post_id bigint, text string")
    published = (
        topic.read()
        .withColumns({"key_text": decode_utf8("record_key"), "post": post})
        .select("key_text", "record_time", "post.*", "partition_id", "offset_no")
    )
    # Records with the same key share a partition, so bucketing by offset bounds each slice's size.
    offset_bucket = floor(col("offset_no") / _OFFSETS_PER_SLICE)
    numbered = with_running_in_slices(
        published,
        ["key_text"],
        ["offset_no"],
        offset_bucket,
        key_position=row_position(),
    )
    return numbered.select("key_text", "key_position", *published.columns[1:])


def validate_records(
    spark: SparkSession, data_dir: str, *, max_bytes: int = records.MAX_RECORD_BYTES
) -> DataFrame:
    """Return each record's size and the reason a broker would reject it, if any."""
    validated = records.with_validation_result(
        _read_topic_records(spark, data_dir), max_bytes
    )
    return validated.select(*_RECORD_KEY, "record_bytes", "reject_reason")


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's key and value to text using topic-specific codecs."""
    decoded = records.apply_codecs(
        _read_topic_records(spark, data_dir),
        key=records.make_topic_codec({"profiles": decode_int64}, default=decode_utf8),
        value=records.make_topic_codec(
            {"old.posts": decode_latin1}, default=decode_utf8
        ),
    )
    renamed = decoded.withColumnsRenamed(
        {"record_key": "key_text", "record_value": "value_text"}
    )
    return renamed.drop("record_time")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition and per topic."""
    committed_offsets = read_table(spark, data_dir, "consumer_marks")
    return offsets.compute_consumer_lag(
        _read_topic_records(spark, data_dir), committed_offsets
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record rates, byte rates and record sizes every 30 seconds, per topic and overall."""
    return records.compute_throughput(_read_topic_records(spark, data_dir))


def _read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")
