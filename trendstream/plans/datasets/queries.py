"""Queries for dataset conversion, write modes and sampling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
)

from trendstream.concurrency import run_concurrently
from trendstream.operators.json_schema import describe_fields
from trendstream.operators.ranking import take_first_rows
from trendstream.operators.sampling import sample_by_key, sample_rows
from trendstream.schemas import build_message_schema
from trendstream.scratch import materialize, new_scratch_path, resolve_output_dir
from trendstream.sources import avro
from trendstream.sources.datasets import write_dataset
from trendstream.sources.tables import read_table
from trendstream.stores.quarantine import Quarantine

_POST_SUMMARY_COLUMNS = ["post_id", "received_at", "user_id", "text"]


def jsonl_to_avro(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Convert the feed to deflate-compressed Avro with a fixed nested schema and read it back."""
    out_dir = resolve_output_dir(spark, out_dir)
    lines = read_table(spark, data_dir, "feed_lines")
    path = f"{out_dir}/feed_avro"
    schema = build_message_schema(["id", "created_at", "text", "user", "entities"])
    quarantine = Quarantine(spark, f"{out_dir}/quarantine")
    avro.json_lines_to_avro(lines, "connection_id", schema, path, quarantine)
    return avro.read_avro(spark, path).select(
        col("id").alias("post_id"),
        "created_at",
        "text",
        col("user.id").alias("user_id"),
        "user.screen_name",
        col("user.location").alias("user_location"),
        col("entities.hashtags.text").alias("hashtags"),
    )


def avro_round_trip(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the posts as Avro with each codec and read them back."""
    out_dir = resolve_output_dir(spark, out_dir)
    posts = read_table(spark, data_dir, "posts")

    def run_round_trip(codec: str) -> DataFrame:
        avro.write_avro(posts, f"{out_dir}/posts_{codec}", codec)
        return avro.read_avro(spark, f"{out_dir}/posts_{codec}").withColumn(
            "codec", lit(codec)
        )

    return reduce(
        DataFrame.union, run_concurrently(spark, run_round_trip, avro.CODECS)
    ).select(
        "codec",
        "post_id",
        "received_at",
        "created_at",
        "user_id",
        "screen_name",
        "text",
        "entities",
        "retweeted_status",
    )


def infer_message_schema(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Infer the feed's nested schema, use it to convert the feed to Avro, and list its fields."""
    out_dir = resolve_output_dir(spark, out_dir)
    lines = read_table(spark, data_dir, "feed_lines")
    quarantine = Quarantine(spark, f"{out_dir}/quarantine")
    field_stats = avro.infer_and_convert_to_avro(
        lines, "connection_id", f"{out_dir}/inferred_avro", quarantine
    )
    return describe_fields(field_stats)


def write_dataset_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each write mode to a scratch dataset and return its statistics after every step.

    The dataset is created from the original posts. A second create, using the retweets, is
    rejected. The retweets are then appended, and finally overwrite the dataset.
    """
    path = new_scratch_path(spark, "dataset")
    posts = read_table(spark, data_dir, "posts")
    is_retweet = col("retweeted_id").isNotNull()
    steps = [("create", ~is_retweet)] + [
        (m, is_retweet) for m in ("create", "append", "overwrite")
    ]

    step_stats = []
    for step, (mode, predicate) in enumerate(steps, start=1):
        try:
            write_dataset(posts.filter(predicate), path, mode=mode)
            outcome = "written"
        except FileExistsError:
            outcome = "refused"
        stats = (
            spark.read.schema(posts.schema)
            .parquet(path)
            .agg(
                lit(step).alias("step"),
                lit(mode).alias("mode"),
                lit(outcome).alias("outcome"),
                count("*").alias("row_count"),
                count_distinct("post_id").alias("distinct_posts"),
                coalesce(F.sum(octet_length("text")), lit(0)).alias("text_bytes"),
            )
        )
        step_stats.append(materialize(stats))
    return reduce(DataFrame.union, step_stats)


def sample_records(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return a Bernoulli sample of topic records that is deterministic for a given seed."""
    records = read_table(spark, data_dir, "topic_records").drop("record_key")
    return sample_rows(
        records, fraction, seed, identity=["topic", "partition_id", "offset_no"]
    )


def sample_by_author(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.1
) -> DataFrame:
    """Return all posts from a deterministic sample of authors."""
    posts = read_table(spark, data_dir, "posts").select(_POST_SUMMARY_COLUMNS)
    return sample_by_key(posts, fraction, "user_id")


def limit_records(spark: SparkSession, data_dir: str, *, n: int = 20_000) -> DataFrame:
    """Return the first ``n`` post deliveries in arrival order."""
    posts = read_table(spark, data_dir, "posts").select(_POST_SUMMARY_COLUMNS)
    return take_first_rows(posts, n, ["received_at", "post_id"]).select(
        "position", *_POST_SUMMARY_COLUMNS
    )
