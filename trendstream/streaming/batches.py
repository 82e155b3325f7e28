"""Helpers for processing micro-batches and splitting a backlog into chunks ordered by a key."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from trendstream.filesystem import FileSystem
from trendstream.functions import times
from trendstream.scratch import new_scratch_path, workspace
from trendstream.stores.results import write_if_absent

_LOG = logging.getLogger(__name__)

BATCH_LABEL_PREFIX = "batch-"
# Approximate row limit per chunk for jobs that require ordered input.
TARGET_CHUNK_ROWS = 200_000_000

BatchHandler = Callable[[DataFrame, str], None]


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    progress: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, label)`` for every micro-batch of ``stream``.

    After a failure, Spark replays the batch with the same label, so a handler that writes once per
    label has exactly-once semantics. Labels are unique across queries. Scratch data is cleaned up
    after each batch so that it does not accumulate in long-running jobs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start_time = time.monotonic()
        with workspace(batch_df.sparkSession):
            handler(batch_df, f"{BATCH_LABEL_PREFIX}{query_id}-{batch_id}")
        _LOG.info(
            "batch %d of %s took %.1f s",
            batch_id,
            progress,
            time.monotonic() - start_time,
        )

    writer = stream.writeStream.queryName(progress).foreachBatch(process_batch)
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=times.interval(interval))
    return writer.start(checkpointLocation=f"{progress}/checkpoint")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. On the first failure, stop the rest and raise."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def make_chunked_handler(
    handler: BatchHandler, order_col: str, progress: str, chunk_rows: int
) -> BatchHandler:
    """Wrap ``handler`` to process each batch in ordered chunks of about ``chunk_rows`` rows.

    A source rate limit would split a backlog by file, and files may be out of order. Instead, the
    job reads all available data and this splits it by ascending ``order_col``, a numeric or
    timestamp column. Rows with equal values stay in the same chunk. Chunk boundaries are persisted
    under ``progress`` so that replays are deterministic.
    """

    def process_in_chunks(batch_df: DataFrame, label: str) -> None:
        spark = batch_df.sparkSession
        sort_key = col(order_col).cast("double")
        bounds_path = f"{progress}/instalments/{label}"
        num_chunks = math.ceil(batch_df.count() / chunk_rows)
        if num_chunks <= 1 and not FileSystem(spark, bounds_path).exists(bounds_path):
            handler(batch_df, label)
            return
        probabilities = [index / num_chunks for index in range(1, num_chunks + 1)]
        quantiles = batch_df.agg(
            percentile_approx(sort_key, probabilities, 100 * num_chunks).alias("ends")
        )
        upper_bounds = write_if_absent(quantiles, bounds_path).first().ends
        chunks_dir = new_scratch_path(spark, "instalments")
        chunked_df = batch_df.withColumn(
            "instalment", _bisect_left(sort_key, upper_bounds, 0, len(upper_bounds) - 1)
        )
        chunked_df.write.parquet(chunks_dir, partitionBy="instalment")
        partition_names = FileSystem(spark, chunks_dir).glob(chunks_dir, "instalment=*")
        for index in sorted(int(name.partition("=")[2]) for name in partition_names):
            chunk_df = spark.read.schema(batch_df.schema).parquet(
                f"{chunks_dir}/instalment={index}"
            )
            with workspace(spark):
                handler(chunk_df, f"{label}-{index}")

    return process_in_chunks


def _bisect_left(
    value: Column, upper_bounds: Sequence[float], low: int, high: int
) -> Column:
    """Binary search ``[low, high]`` for the first index whose upper bound is at least ``value``."""
    if low == high:
        return lit(low)
    middle = (low + high) // 2
    lower, upper = (
        _bisect_left(value, upper_bounds, *half)
        for half in [(low, middle), (middle + 1, high)]
    )
    return when(value <= upper_bounds[middle], lower).otherwise(upper)
