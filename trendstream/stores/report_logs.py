"""Report logs: text files with one ranked snapshot per line, in the format chart scripts read."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    least,
    now,
    posexplode,
    sort_array,
    struct,
    when,
)

from trendstream.functions.snapshot_lines import (
    format_snapshot_line,
    parse_snapshot_line,
)
from trendstream.functions.text import is_blank, trim_whitespace
from trendstream.functions.times import shift_time
from trendstream.operators.sizing import repartition_if_small
from trendstream.reports import Report
from trendstream.scratch import materialize
from trendstream.stores.load_table import LoadTable
from trendstream.stores.quarantine import Quarantine


def parse_log_entries(lines: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Parse ``(file_name, line_id, line)`` into one row per entry, quarantining malformed lines.

    An entry's ``rank`` is its position in the line, regardless of its count.
    """
    is_malformed = col("entries").isNull()
    parsed_df = materialize(
        repartition_if_small(lines.filter(~is_blank("line")))
        .select("line_id", "file_name", "line")
        .withColumn("entries", parse_snapshot_line(trim_whitespace("line")))
        .withColumn("line", when(is_malformed, col("line")))
    )
    quarantine.hold_lines(
        parsed_df.filter(is_malformed), "file_name", "malformed_snapshot"
    )
    entries = parsed_df.select(
        "line_id", "file_name", posexplode("entries").alias("index", "entry")
    )
    return entries.select(
        "line_id", (col("index") + 1).alias("rank"), "file_name", "entry.*"
    )


def filter_finalized_snapshots(
    snapshots: DataFrame, report: Report, allowed_lateness: timedelta
) -> DataFrame:
    """Return the report's snapshots that only terms later than ``allowed_lateness`` could change.

    The latest snapshot contains the latest term, so event time has reached at least the start of
    its lookback window.
    """
    report_snapshots = snapshots.filter(col("report") == report.name)
    latest_window_start = shift_time(
        report_snapshots.agg(F.max("report_time")).scalar(), -report.lookback
    )
    return report_snapshots.filter(
        col("report_time")
        <= shift_time(least(latest_window_start, now()), -allowed_lateness)
    )


class ReportLog(LoadTable):
    """The log for one report. Reading its files in name order yields lines in append order."""

    def __init__(self, spark: SparkSession, path: str, report: Report) -> None:
        super().__init__(
            spark, path, "line string", file_format="text", options={"lineSep": "\n"}
        )
        self.report = report

    def lines(self) -> DataFrame:
        """Return each logged ``line`` with its ``report_time``."""
        report_time = get(parse_snapshot_line("line"), 0).report_time
        return self.read().select(report_time.alias("report_time"), "line")

    def extend(self, snapshots: DataFrame) -> None:
        """Append one line for each of the report's snapshots not yet logged, in time order."""
        report_snapshots = snapshots.filter(col("report") == self.report.name)
        ranked_entries = sort_array(collect_list(struct("rank", "term", "count")))
        new_lines = (
            report_snapshots.join(self.lines(), "report_time", "left_anti")
            .groupBy("report_time")
            .agg(ranked_entries.alias("entries"))
            .orderBy("report_time")
            .select(
                format_snapshot_line(self.report.name, "report_time", "entries").alias(
                    "line"
                )
            )
        )
        self.append(new_lines, f"lines-{len(self.folders()):08d}")
