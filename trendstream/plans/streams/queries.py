"""Queries that stream a stored table through a job and return the job's persisted output.

Tables are streamed in place. Rerunning a query with the same ``out_dir`` resumes from its
checkpoint. If an ``arriving`` stream is passed, the query reads it instead of the stored table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from trendstream.concurrency import run_concurrently
from trendstream.filesystem import FileSystem
from trendstream.functions.times import utc_date
from trendstream.operators.offsets import RESET_POLICIES
from trendstream.schemas import build_message_schema
from trendstream.scratch import materialize, new_scratch_path, resolve_output_dir
from trendstream.sources.tables import (
    create_empty_df,
    read_table,
    read_vocabulary,
    stream_table,
)
from trendstream.sources.topics import POST_TOPIC, LogTopic
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.term_views import create_views
from trendstream.stores.trend_store import TrendStore
from trendstream.streaming.counts import KeywordCounts, SlidingCounts
from trendstream.streaming.current_posts import CurrentPosts
from trendstream.streaming.feed import publish_feed
from trendstream.streaming.reader_group import ConsumerGroup
from trendstream.streaming.relay import Relay
from trendstream.streaming.samples import SensorSamples
from trendstream.streaming.sessions import ConnectionSessions
from trendstream.streaming.trends import (
    analyse_topic,
    run_trends_pipeline,
    store_batch,
    store_terms,
)

_SEEN_TERMS_SCHEMA = "seen_after date, report string, term string, count bigint, last_batch_time timestamp"


def feed_to_topic(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the captured feed to the post topic and return the topic's records."""
    out_dir = resolve_output_dir(spark, out_dir)
    topic = LogTopic(spark, f"{out_dir}/topics", POST_TOPIC)
    lines = stream_table(spark, data_dir, "feed_lines")
    quarantine = Quarantine(spark, f"{out_dir}/quarantine")
    publish_feed(
        lines, topic, quarantine, f"{out_dir}/progress/feed"
    ).awaitTermination()

    message = col("record_value").cast("string")
    parsed = topic.read().withColumn(
        "post", from_json(message, build_message_schema(["id", "text"]))
    )
    return parsed.select(
        "topic",
        "record_key",
        message.alias("message"),
        col("post.id").alias("post_id"),
        "post.text",
        "partition_id",
        "offset_no",
    )


def topic_to_term_tables(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fan out the post topic to the four term tables and return term counts per batch."""
    out_dir = resolve_output_dir(spark, out_dir)
    store = TrendStore(spark, out_dir)
    records = _filter_post_records(stream_table(spark, data_dir, "topic_records"))
    vocabulary = read_vocabulary(spark, data_dir)
    store_terms(
        records, vocabulary, store, f"{out_dir}/progress/terms"
    ).awaitTermination()
    return store.terms.read().groupBy("report", "batch_time", "term").count()


def catalog_term_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Append the topic one date at a time, querying term counts via the catalog after each append.

    The views are created once, before the first append, in ``database`` or a new database.
    """
    store = TrendStore(spark, resolve_output_dir(spark, out_dir))
    database = database or f"trends_{uuid.uuid4().hex}"
    create_views(store.terms, database)
    records = _filter_post_records(read_table(spark, data_dir, "topic_records"))
    staging_path = new_scratch_path(spark, "dates")
    records.withColumn("day", utc_date("record_time")).write.parquet(
        staging_path, partitionBy="day"
    )

    vocabulary = read_vocabulary(spark, data_dir)
    snapshots = create_empty_df(spark, _SEEN_TERMS_SCHEMA)
    for partition_dir in sorted(
        FileSystem(spark, staging_path).glob(staging_path, "day=*")
    ):
        day = partition_dir.partition("=")[2]
        batch_df = spark.read.parquet(f"{staging_path}/{partition_dir}")
        store_batch(vocabulary, store, batch_df, f"topic-{day}")
        statement = f"""
            SELECT DATE '{day}' AS day, report, term, count(*) AS count, max(batch_time) AS last
            FROM {database}.terms GROUP BY report, term
        """
        snapshots = snapshots.union(materialize(spark.sql(statement)))
    return snapshots


def topic_to_reports(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the streaming analysis of the post topic and return the history of all four reports."""
    out_dir = resolve_output_dir(spark, out_dir)
    store = TrendStore(spark, out_dir)
    records = _filter_post_records(stream_table(spark, data_dir, "topic_records"))
    analyse_topic(
        records, read_vocabulary(spark, data_dir), store, f"{out_dir}/progress"
    )
    return store.history.snapshots()


def feed_to_series(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end, from the raw feed to one chart series per report and term."""
    out_dir = resolve_output_dir(spark, out_dir)
    store = TrendStore(spark, out_dir)
    topic = LogTopic(spark, f"{out_dir}/topics", POST_TOPIC)
    lines = stream_table(spark, data_dir, "feed_lines")
    run_trends_pipeline(
        lines, topic, read_vocabulary(spark, data_dir), store, f"{out_dir}/progress"
    )
    return store.series.read()


def resume_from_marks(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    group: str = "trends",
) -> DataFrame:
    """Return the post records a group consumes from its committed offsets, per reset policy."""
    out_dir = resolve_output_dir(spark, out_dir)
    retained_records = _filter_post_records(
        read_table(spark, data_dir, "topic_records")
    )
    stream = _filter_post_records(stream_table(spark, data_dir, "topic_records"))
    committed_offsets = read_table(spark, data_dir, "consumer_marks")

    def consume_with_policy(policy: str) -> DataFrame:
        consumer = ConsumerGroup(spark, f"{out_dir}/{policy}", group)
        checkpoint_dir = f"{out_dir}/{policy}/progress"
        consumer.resume(
            stream, retained_records, committed_offsets, policy, checkpoint_dir
        ).awaitTermination()
        records = consumer.delivered.read().drop("topic", "record_key")
        return records.select(lit(policy).alias("reset_policy"), "*")

    return reduce(
        DataFrame.union, run_concurrently(spark, consume_with_policy, RESET_POLICIES)
    )


def relay_new_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Clean and relay posts above their feed connection's high-water mark, excluding replies."""
    out_dir = resolve_output_dir(spark, out_dir)
    relay = Relay(spark, out_dir)
    lines = arriving or stream_table(spark, data_dir, "feed_lines", batch_bytes=None)
    relay.follow(lines, f"{out_dir}/progress").awaitTermination()
    return relay.result()


def stream_sliding_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Count all hashtags and participants in sliding windows, updating counts for late posts."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = SlidingCounts(spark, f"{out_dir}/counts")
    posts = arriving or stream_table(spark, data_dir, "posts")
    table.follow(posts, f"{out_dir}/progress").awaitTermination()
    return table.result()


def stream_keyword_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Count tracked keywords in the post topic per hour, with and without redelivered posts."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = KeywordCounts(spark, out_dir, read_vocabulary(spark, data_dir).watch_words)
    records = _filter_post_records(
        arriving or stream_table(spark, data_dir, "topic_records")
    )
    table.follow(records, f"{out_dir}/progress").awaitTermination()
    return table.result()


def stream_idle_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Sessionize each feed connection, splitting on inactivity gaps longer than 60 seconds."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = ConnectionSessions(spark, f"{out_dir}/sessions")
    lines = arriving or stream_table(spark, data_dir, "feed_lines")
    table.follow(lines, f"{out_dir}/progress").awaitTermination()
    return table.result()


def stream_sample_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Split each client's sensor streams into samples of at most 30 seconds or ten readings."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = SensorSamples(spark, out_dir, max_count=10)
    readings = arriving or stream_table(
        spark, data_dir, "sensor_readings", batch_bytes=None
    )
    table.follow(readings, f"{out_dir}/progress").awaitTermination()
    return table.result().drop("last_at")


def stream_apply_deletes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    arriving: DataFrame | None = None,
) -> DataFrame:
    """Return the topic's current posts after deduplicating redeliveries and applying deletes."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = CurrentPosts(spark, out_dir)
    records = _filter_post_records(
        arriving or stream_table(spark, data_dir, "topic_records")
    )
    table.follow(records, f"{out_dir}/progress").awaitTermination()
    return table.result()


def _filter_post_records(records: DataFrame) -> DataFrame:
    return records.filter(col("topic") == POST_TOPIC)
