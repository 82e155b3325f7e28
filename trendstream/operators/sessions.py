"""Sessionization and inactivity gap detection.

A *session* is a row of ``(<keys>, session_start, last_seen, events)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit

from trendstream.functions.columns import ColumnOrName
from trendstream.functions.times import Duration, floor_time, shift_time
from trendstream.operators.metrics import SERIES_KEY
from trendstream.operators.sizing import broadcast_if_small


def events_to_sessions(
    events: DataFrame, by: Sequence[str], time_col: str
) -> DataFrame:
    """Convert each event to a single-event session for ``merge_sessions``."""
    return events.select(
        *by,
        col(time_col).alias("session_start"),
        col(time_col).alias("last_seen"),
        lit(1).cast("bigint").alias("events"),
    )


def merge_sessions(sessions: DataFrame, by: Sequence[str], gap: Duration) -> DataFrame:
    """Merge the sessions of each key that overlap or are at most ``gap`` apart.

    Sessions that start in the same pane of length ``gap`` always merge, so they are pre-aggregated.
    The window function then processes at most one row per pane, even for a hot key.
    """
    panes = _aggregate_sessions(sessions, by, floor_time("session_start", gap))
    window_spec = Window.partitionBy(*by).orderBy("session_start")
    previous_end = F.max("last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = panes.withColumn(
        "follows_gap", col("session_start") > shift_time(previous_end, gap)
    )
    numbered = flagged.withColumn(
        "session_no", count_if("follows_gap").over(window_spec)
    )
    return _aggregate_sessions(numbered, by, "session_no")


def with_inactivity_gaps(
    sessions: DataFrame, by: Sequence[str], gap: Duration
) -> DataFrame:
    """Add ``timeout_at`` and ``resumed_at`` (next session start, or null) to merged sessions."""
    resumed_at = lead("session_start").over(
        Window.partitionBy(*by).orderBy("session_start")
    )
    return sessions.withColumns(
        {"timeout_at": shift_time("last_seen", gap), "resumed_at": resumed_at}
    )


def find_sensor_expiries(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find the inactivity gaps in each series that exceed its sensor's ``expiry_seconds``.

    The final gap of a series is measured up to the latest reading across all series.
    """
    expiry = col("expiry_seconds")
    # No two timestamps differ by more than the upper bound, and adding more could overflow.
    sensor_timeouts = sensors.filter(expiry.between(1, 10**12)).select(
        "sensor_name", expiry
    )
    by = [*SERIES_KEY, "expiry_seconds"]
    readings_with_expiry = readings.join(
        broadcast_if_small(sensor_timeouts), "sensor_name"
    )
    sessions = events_to_sessions(readings_with_expiry, by, "recorded_at")
    gaps = with_inactivity_gaps(merge_sessions(sessions, by, expiry), by, expiry)
    max_recorded_at = readings.agg(F.max("recorded_at")).scalar()
    return gaps.filter(col("timeout_at") < max_recorded_at).select(
        *SERIES_KEY, "last_seen", col("timeout_at").alias("expired_at"), "resumed_at"
    )


def _aggregate_sessions(
    sessions: DataFrame, by: Sequence[str], group_col: ColumnOrName
) -> DataFrame:
    merged = sessions.groupBy(*by, group_col).agg(
        F.min("session_start").alias("session_start"),
        F.max("last_seen").alias("last_seen"),
        F.sum("events").alias("events"),
    )
    return merged.select(*by, "session_start", "last_seen", "events")
