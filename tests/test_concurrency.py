"""Tests for concurrent Spark job submission."""

import pytest

from trendstream.concurrency import run_concurrently
from trendstream.scratch import new_scratch_path, workspace


def test_jobs_preserve_result_order_and_inherit_local_properties(spark):
    def job(size: int) -> tuple[int, str]:
        return spark.range(size).count(), spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "trends")
    assert run_concurrently(spark, job, range(6)) == [
        (size, "trends") for size in range(6)
    ]


def test_jobs_share_caller_workspace(spark):
    def get_scratch_parent(purpose: str) -> str:
        return new_scratch_path(spark, purpose).rpartition("/")[0]

    with workspace(spark):
        assert (
            run_concurrently(spark, get_scratch_parent, "ab")
            == [get_scratch_parent("c")] * 2
        )


def test_job_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 1 / x, [1, 0, 2])
