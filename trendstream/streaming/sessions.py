"""Sessionize feed connection activity and detect inactivity gaps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendstream.functions.times import MINUTE
from trendstream.operators.messages import drop_keep_alives
from trendstream.operators.sessions import (
    events_to_sessions,
    merge_sessions,
    with_inactivity_gaps,
)
from trendstream.stores.summary_table import MAX_UNCOMPACTED_PARTS, SummaryTable
from trendstream.streaming.batches import for_each_batch

_CONNECTION_KEYS = ["connection_id"]
_SCHEMA = (
    "connection_id bigint, session_start timestamp, last_seen timestamp, events bigint"
)


class ConnectionSessions:
    """Group a connection's lines at most ``timeout`` apart into sessions, ignoring keep-alives.

    Sessions are never finalized: a late-arriving line can still extend a session or merge two.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = MINUTE
    ) -> None:
        self._timeout = timeout
        self._table = SummaryTable(
            spark, folder, _SCHEMA, self._merge, max_parts=MAX_UNCOMPACTED_PARTS
        )

    def follow(
        self, lines: DataFrame, progress: str, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start sessionizing a stream of feed lines, which may arrive out of order."""

        def process_batch(batch: DataFrame, label: str) -> None:
            self._table.add(self._merge(batch), label)

        activity = events_to_sessions(
            drop_keep_alives(lines), _CONNECTION_KEYS, "received_at"
        )
        return for_each_batch(activity, process_batch, progress, interval)

    def result(self) -> DataFrame:
        """Return all sessions so far, with ``lines``, ``timeout_at`` and ``resumed_at`` columns."""
        sessions = with_inactivity_gaps(
            self._table.current(), _CONNECTION_KEYS, self._timeout
        )
        return sessions.withColumnRenamed("events", "lines")

    def _merge(self, sessions: DataFrame) -> DataFrame:
        return merge_sessions(sessions, _CONNECTION_KEYS, self._timeout)
