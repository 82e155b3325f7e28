"""Storage for ranked report history, with one version of each snapshot."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendstream.functions.times import utc_date
from trendstream.operators.trends import SNAPSHOT_KEY, find_changed_snapshots
from trendstream.reports import Report
from trendstream.scratch import materialize
from trendstream.stores.load_table import LoadTable, Partition

HISTORY_SCHEMA = """
    report string, report_date date, report_time timestamp, rank int, term string, count bigint
"""


class ReportHistory(LoadTable):
    """``(report, report_time, rank, term, count)`` rows, partitioned by report and UTC date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, HISTORY_SCHEMA, partition_by=["report", "report_date"]
        )

    def write(
        self, snapshots: DataFrame, partition_hint: Collection[Partition] | None = None
    ) -> None:
        """Upsert ``snapshots``, fully replacing any stored snapshot with the same report and time.

        If the target partitions are known, passing them as ``partition_hint`` can save a scan.
        """
        updates_df = snapshots.withColumn("report_date", utc_date("report_time"))
        if not self.folders(partition_hint):
            self.replace([], _repartition_by_report_date(updates_df))
            return
        updates_df, partitions = self.locate(updates_df)

        def upsert_snapshots(existing_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(updates_df, list(SNAPSHOT_KEY), "left_anti")
            return _repartition_by_report_date(unchanged_df.unionByName(updates_df))

        self.rewrite(upsert_snapshots, partitions)

    def write_missing(self, snapshots: DataFrame) -> None:
        """Insert only the ``snapshots`` whose report and time are not already in the history."""
        self.write(snapshots.join(self.snapshots(), list(SNAPSHOT_KEY), "left_anti"))

    def correct(self, snapshots: DataFrame) -> None:
        """Upsert only the ``snapshots`` that differ from the stored versions."""
        self.write(find_changed_snapshots(materialize(snapshots), self.snapshots()))

    def snapshots(self, report: Report | None = None) -> DataFrame:
        """Return the stored snapshots, optionally filtered to one report."""
        df = self.read().drop("report_date")
        return df if report is None else df.filter(col("report") == report.name)


def _repartition_by_report_date(df: DataFrame) -> DataFrame:
    """Repartition to one file per report and date, sized by the report's frequency and length."""
    return df.repartition("report", "report_date")
