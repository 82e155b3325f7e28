"""Storage for all trend analysis tables under one root directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from trendstream.functions.times import (
    dates_between,
    in_seconds,
    micros_to_datetime,
    utc_date,
)
from trendstream.operators import trends
from trendstream.operators.sizing import broadcast_if_small
from trendstream.reports import Report
from trendstream.scratch import materialize, materialize_with_metrics
from trendstream.stores.load_table import LoadTable
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.report_history import ReportHistory
from trendstream.stores.summary_table import SummaryTable
from trendstream.stores.term_tables import TermTables

_PANES_SCHEMA = "pane_date date, pane timestamp, term string, count bigint"
_SERIES_SCHEMA = "report string, term string, points array<struct<report_time: timestamp, count: bigint>>"


class TrendStore:
    """Access to the ``terms``, report ``history``, chart ``series`` and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._panes_folder = f"{folder}/panes"
        self.terms = TermTables(spark, f"{folder}/terms")
        self.history = ReportHistory(spark, f"{folder}/history")
        self.series = LoadTable(spark, f"{folder}/series", _SERIES_SCHEMA)
        self.quarantine = Quarantine(spark, f"{folder}/quarantine")

    def refresh_report(self, report: Report, terms: DataFrame, label: str) -> None:
        """Count new ``(term_time, term)`` rows once per ``label`` and update affected snapshots.

        Snapshots are recomputed from stored pane counts, so late data corrects earlier snapshots
        without keeping state in memory or dropping rows behind a watermark.
        """
        if self.history.has(label):
            return
        pane_table = self._panes(report.name)
        is_retry = pane_table.has(label)
        counts = trends.count_terms_by_pane(terms, report, "term_time")
        pane_table.add(counts.withColumn("pane_date", utc_date("pane")), label)

        affected_panes = pane_table.read_label(label).select("pane").distinct()
        report_times, time_bounds = materialize_with_metrics(
            trends.with_report_times(affected_panes, report)
            .select("report_time")
            .distinct(),
            first=F.min(unix_micros("report_time")),
            last=F.max(unix_micros("report_time")),
        )
        if time_bounds["first"] is None:
            return
        min_time = micros_to_datetime(time_bounds["first"])
        max_time = micros_to_datetime(time_bounds["last"])
        ranked_df = trends.rank_panes(
            _aggregate_lookback_panes(
                pane_table, report, report_times, min_time, max_time
            ),
            report,
        )
        partitions = {
            (report.name, day.isoformat()) for day in dates_between(min_time, max_time)
        }
        snapshots = ranked_df.join(report_times, "report_time", "left_semi")
        if is_retry:
            self.history.correct(snapshots)
        else:
            self.history.write(snapshots, partitions)
        self.history.mark_done(label)

    def refresh_series(self) -> None:
        """Rebuild the chart series from the stored history."""
        self.series.overwrite(trends.build_term_series(self.history.snapshots()))

    def _panes(self, report_name: str) -> SummaryTable:
        path = f"{self._panes_folder}/{report_name}"
        return SummaryTable(
            self._spark, path, _PANES_SCHEMA, trends.add_counts, ["pane_date"]
        )


def _aggregate_lookback_panes(
    pane_table: SummaryTable,
    report: Report,
    report_times: DataFrame,
    min_time: datetime,
    max_time: datetime,
) -> DataFrame:
    """Return one count per term and pane for the lookback windows ending at ``report_times``.

    ``min_time`` and ``max_time`` are the earliest and latest of those report times.
    """
    lookback_start = min_time - report.lookback
    partitions = {(day.isoformat(),) for day in dates_between(lookback_start, max_time)}
    window_end = unix_seconds("report_time")
    step = lit(in_seconds(report.pane))
    pane_starts = explode(
        sequence(window_end - in_seconds(report.lookback), window_end - step, step)
    )
    required_panes = report_times.select(pane_starts.alias("start")).select(
        timestamp_seconds("start").alias("pane")
    )
    recent_counts = pane_table.read(partitions).filter(
        col("pane") >= lit(lookback_start)
    )
    counts = recent_counts.join(broadcast_if_small(required_panes), "pane", "left_semi")
    return (
        counts
        if pane_table.is_folded(partitions)
        else materialize(pane_table.merge(counts))
    )
