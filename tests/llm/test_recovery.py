"""Tests that jobs return the same rows after losing shuffle files, as on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from tests.support import assert_rows_equal, configured
from trendstream.llm import queries


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[list[int]]:
    """Unregister all shuffle output once per job to simulate executor loss.

    Yields a list recording how many map outputs the three latest shuffles lost each time.
    """
    sc = spark.sparkContext
    stop_event = Event()
    lost_counts = []
    output_tracker = sc._jsc.sc().env().mapOutputTracker()
    output_tracker.removeOutputsOnExecutor("driver")

    def count_available_outputs() -> int:
        latest_shuffle_ids = sorted(
            map(int, output_tracker.shuffleStatuses().keys().mkString(" ").split())
        )[-3:]
        return sum(map(output_tracker.getNumAvailableOutputs, latest_shuffle_ids))

    def inject_shuffle_loss() -> None:
        seen_job_ids = set()
        while not stop_event.wait(0.005):
            if new_job_ids := set(sc.statusTracker().getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                count_before = count_available_outputs()
                output_tracker.removeOutputsOnExecutor("driver")
                lost_counts.append(count_before - count_available_outputs())

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield lost_counts
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [corpus_pipeline.run, queries.token_file_index, queries.embedding_duplicates],
)
def test_results_are_unchanged_after_shuffle_file_loss(spark, tiny_dir, query):
    expected = query(spark, tiny_dir).collect()
    auto_broadcast_disabled = configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with auto_broadcast_disabled, losing_shuffle_files(spark) as lost_counts:
        actual = query(spark, tiny_dir).collect()
    assert max(lost_counts) > 0
    assert_rows_equal(actual, expected)
