"""Windowed statistics over sensor readings."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    explode,
    map_entries,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from trendstream.functions.columns import is_finite
from trendstream.functions.rendering import fill_template
from trendstream.functions.times import SECOND, sliding_window_ends, shift_time
from trendstream.operators.running import (
    max_before,
    row_position,
    running_sum,
    with_running,
)

# A series is one client's readings from one sensor, sorted by READING_ORDER.
SERIES_KEY = ["client_id", "sensor_name"]
READING_ORDER = ["recorded_at", "reading_id"]


@dataclass(frozen=True)
class MetricWindow:
    """A sliding window that spans ``samples`` intervals and slides by one ``sample`` interval."""

    sample: timedelta = 30 * SECOND
    samples: int = 2

    @property
    def span(self) -> timedelta:
        """The total window duration."""
        return self.samples * self.sample


class Reading(NamedTuple):
    """The columns available to a custom statistic for each reading in a window."""

    value: Column
    previous: Column  # Previous value in the same window; null for the first reading
    order: Column  # Sort key, e.g. for ``max_by(value, order)``


# Returns a mapping of output column names to aggregate expressions (built-in or pandas UDF).
Statistic = Callable[[Reading], Mapping[str, Column]]


def filter_finite(readings: DataFrame) -> DataFrame:
    """Drop null, NaN and infinite readings."""
    return readings.where(is_finite("reading"))


def with_tag_set(readings: DataFrame) -> DataFrame:
    """Add ``tag_set``, a grouping key of the tags sorted by name and formatted as ``a=1,b=2``."""
    entries = sort_array(map_entries("tags"))
    formatted_tags = transform(
        entries, lambda tag: fill_template("{}={}", tag["key"], tag["value"])
    )
    return readings.withColumn("tag_set", concat_ws(",", formatted_tags))


def compute_window_stats(
    readings: DataFrame, by: Sequence[str], window: MetricWindow = MetricWindow()
) -> DataFrame:
    """Compute the count, sum, mean, min and max of the readings per group and ``window_end``."""
    return (
        _assign_windows(readings, window)
        .groupBy(*by, "window_end")
        .agg(
            count("*").alias("count"),
            F.sum("reading").alias("total"),
            avg("reading").alias("mean"),
            F.min("reading").alias("lowest"),
            F.max("reading").alias("highest"),
        )
    )


def compute_custom_stats(
    readings: DataFrame,
    statistic: Statistic,
    by: Sequence[str] = tuple(SERIES_KEY),
    window: MetricWindow = MetricWindow(),
) -> DataFrame:
    """Compute a user-defined ``statistic`` per group and ``window_end``.

    Each reading's previous value is precomputed so that order-dependent statistics can use
    built-in aggregates, which never hold a whole window in one task.
    """
    projected = readings.select(*by, *READING_ORDER, "reading")
    previous_reading = max_before(struct(*READING_ORDER, "reading"))
    with_previous = with_running(projected, by, READING_ORDER, before=previous_reading)
    in_window = col("before.recorded_at") >= shift_time("window_end", -window.span)
    previous_value = when(in_window, col("before.reading"))
    aggregates = statistic(
        Reading(col("reading"), previous_value, struct(*READING_ORDER))
    )
    grouped = _assign_windows(with_previous, window).groupBy(*by, "window_end")
    return grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])


def with_running_totals(
    readings: DataFrame, by: Sequence[str], initial: float = 0.0
) -> DataFrame:
    """Add each reading's ``position`` and inclusive ``running_total`` within its group."""
    totals = with_running(
        readings,
        by,
        READING_ORDER,
        position=row_position(),
        running_total=running_sum("reading"),
    )
    return totals.withColumn("running_total", initial + col("running_total"))


def _assign_windows(readings: DataFrame, window: MetricWindow) -> DataFrame:
    window_ends = sliding_window_ends("recorded_at", window.span, window.sample)
    exploded = readings.withColumn("window_end", explode(window_ends))
    return exploded.withColumn("window_end", timestamp_seconds("window_end"))
