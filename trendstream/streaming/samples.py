"""Aggregate streaming sensor readings into samples."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from trendstream.functions.times import utc_date
from trendstream.operators.metrics import SERIES_KEY, MetricWindow, filter_finite
from trendstream.operators.ranking import latest
from trendstream.operators.samples import (
    split_into_samples,
    merge_samples,
    with_liveness,
)
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize
from trendstream.stores.load_table import LoadTable
from trendstream.stores.summary_table import MAX_UNCOMPACTED_PARTS, SummaryTable
from trendstream.streaming.batches import (
    TARGET_CHUNK_ROWS,
    for_each_batch,
    make_chunked_handler,
)

_SAMPLES_SCHEMA = """
    client_id bigint, sensor_name string, sample_no bigint,
    opened_at timestamp, last_at timestamp, count bigint, total double
"""
_READINGS_SCHEMA = """
    reading_id bigint, client_id bigint, sensor_name string, recorded_at timestamp, reading double
"""


class SensorSamples:
    """Group readings into samples that close after ``window.sample`` or ``max_count`` readings.

    Open samples are stored in a table rather than in per-key stream state, so that a high-volume
    series' batch can be spread over many tasks. A reading that arrives after a later one from the
    same series has been sampled is excluded from all samples and written to the ``late`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: MetricWindow = MetricWindow(),
        max_count: int | None = None,
    ) -> None:
        self._window = window
        self._max_count = max_count
        self._samples = SummaryTable(
            spark,
            f"{folder}/samples",
            f"{_SAMPLES_SCHEMA}, day date",
            _merge_by_day,
            ["day"],
            MAX_UNCOMPACTED_PARTS,
        )
        self._open = SummaryTable(
            spark, f"{folder}/open", _SAMPLES_SCHEMA, _get_latest_samples
        )
        self.late = LoadTable(spark, f"{folder}/late", _READINGS_SCHEMA)

    def follow(
        self,
        readings: DataFrame,
        progress: str,
        interval: timedelta | None = None,
        batch_rows: int = TARGET_CHUNK_ROWS,
    ) -> StreamingQuery:
        """Start sampling a stream of readings with no batch size limit of its own."""
        handler = make_chunked_handler(self._add, "recorded_at", progress, batch_rows)
        return for_each_batch(
            filter_finite(readings).drop("tags"), handler, progress, interval
        )

    def result(self) -> DataFrame:
        """Return all samples so far, including open ones, with a ``live`` flag."""
        return with_liveness(self._samples.current().drop("day"), self._window)

    def _add(self, readings: DataFrame, label: str) -> None:
        if not self._samples.has(label):
            open_samples = None
            if self._open.folders():
                open_samples = materialize(
                    self._open.current_for(readings.select(SERIES_KEY))
                )
                readings = self._without_late(readings, open_samples, label)
            partial_samples = split_into_samples(
                readings, self._window.sample, self._max_count, open_samples
            )
            self._samples.add(_with_day(partial_samples), label)
        # Commit open samples last: a replayed batch must start from those that were open before it.
        self._open.add(
            latest(self._samples.read_label(label), SERIES_KEY, ["sample_no"]), label
        )

    def _without_late(
        self, readings: DataFrame, open_samples: DataFrame, label: str
    ) -> DataFrame:
        joined = join_skewed(
            readings, open_samples.select(*SERIES_KEY, "last_at"), SERIES_KEY, "left"
        )
        is_late = coalesce(col("recorded_at") < col("last_at"), lit(False))
        self.late.append(joined.filter(is_late), label)
        return (
            joined.filter(~is_late).drop("last_at")
            if self.late.has(label)
            else readings
        )


def _with_day(samples: DataFrame) -> DataFrame:
    return samples.withColumn("day", utc_date("opened_at"))


def _merge_by_day(parts: DataFrame) -> DataFrame:
    return _with_day(merge_samples(parts))


def _get_latest_samples(parts: DataFrame) -> DataFrame:
    return latest(merge_samples(parts), SERIES_KEY, ["sample_no"])
