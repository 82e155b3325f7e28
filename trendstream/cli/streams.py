"""Command for running streaming jobs that each incrementally update one table."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from trendstream.cli import options
from trendstream.cli.options import CommandGroup, option
from trendstream.sources.datasets import write_dataset
from trendstream.sources.tables import MAX_BATCH_BYTES, read_vocabulary, stream_table
from trendstream.streaming.batches import TARGET_CHUNK_ROWS
from trendstream.streaming.counts import KeywordCounts, SlidingCounts
from trendstream.streaming.current_posts import CurrentPosts
from trendstream.streaming.relay import Relay
from trendstream.streaming.samples import SensorSamples
from trendstream.streaming.sessions import ConnectionSessions

COMMANDS = CommandGroup()

# Maps each job name to its class and source table.
_JOBS = {
    "sliding-counts": (SlidingCounts, "posts"),
    "keyword-counts": (KeywordCounts, "topic_records"),
    "current-posts": (CurrentPosts, "topic_records"),
    "relay": (Relay, "feed_lines"),
    "sessions": (ConnectionSessions, "feed_lines"),
    "samples": (SensorSamples, "sensor_readings"),
}


@COMMANDS.add(
    "follow",
    option("name", "the job", choices=_JOBS),
    options.DATA,
    options.OUT,
    options.CHECKPOINT_DIR,
    options.INTERVAL,
    options.TOPIC_NAME,
    option("--batch-bytes", "most input in a batch", type=int, default=MAX_BATCH_BYTES),
    option(
        "--batch-rows",
        "the same for relay and samples",
        type=int,
        default=TARGET_CHUNK_ROWS,
    ),
    option(
        "--save", "new folder for the job's result once it has caught up, as Parquet"
    ),
)
def _run_streaming_job(spark: SparkSession, args: Namespace) -> None:
    """Keep counts, posts, sessions or samples up to date as files are added to an input table."""
    job_cls, table_name = _JOBS[args.name]
    job_args = (
        [read_vocabulary(spark, args.data).watch_words]
        if job_cls is KeywordCounts
        else []
    )
    job = job_cls(spark, args.out, *job_args)
    # Order-sensitive jobs read all available input and split it into chunks themselves.
    limits = (
        {"batch_rows": args.batch_rows} if job_cls in (Relay, SensorSamples) else {}
    )
    stream_df = stream_table(
        spark, args.data, table_name, None if limits else args.batch_bytes
    )
    if table_name == "topic_records":
        stream_df = stream_df.filter(stream_df.topic == args.topic)
    job.follow(stream_df, args.progress, args.interval, **limits).awaitTermination()
    if args.save:
        write_dataset(job.result(), args.save)
