"""Storage for term tables: one row per term occurrence, partitioned by report and UTC date."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    regexp_extract,
    sort_array,
    spark_partition_id,
)

from trendstream.concurrency import run_concurrently
from trendstream.functions.times import (
    DAY,
    dates_between,
    start_of_day,
    next_window_boundary,
    utc_date,
)
from trendstream.operators.messages import BATCH_INTERVAL
from trendstream.operators.posts import filter_dated_posts
from trendstream.operators.sizing import repartition_if_small
from trendstream.operators.terms import extract_all_terms
from trendstream.operators.trends import compute_snapshot_as_of
from trendstream.operators.word_lists import Vocabulary
from trendstream.reports import STANDARD_REPORTS, Report
from trendstream.session import with_session_conf
from trendstream.stores.load_table import (
    REPLACED_NAMES,
    PartitionDirectory,
    LoadTable,
    Partition,
)

TERMS_SCHEMA = """
    report string, term_date date, term_time timestamp, batch_time timestamp, term string,
    load_id string
"""
# An empty load that lets Spark SQL infer a table's schema before any data is loaded.
EMPTY_LOAD_ID = "empty"
# Maximum open files per task. Each uses 1-2 MB of memory in addition to its compressed rows.
_MAX_OPEN_FILES = 64


class TermTables(LoadTable):
    """Term occurrences, appended in *loads*: one per streaming batch or backfill day."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, TERMS_SCHEMA, partition_by=["report", "term_date"]
        )

    @staticmethod
    def stamped(
        occurrences: DataFrame, load_id: str | Column, batch_time: Column | None = None
    ) -> DataFrame:
        """Add the date partition and load metadata columns to ``(report, term_time, term)`` rows.

        ``batch_time`` defaults to the end of the batch interval containing the row's ``term_time``.
        """
        if batch_time is None:
            batch_time = next_window_boundary("term_time", BATCH_INTERVAL)
        return occurrences.withColumns(
            {
                "term_date": utc_date("term_time"),
                "batch_time": batch_time,
                "load_id": lit(load_id),
            }
        )

    def create(self, report: Report) -> None:
        """Create the report's table if it does not exist."""
        directory = self.folder((report.name, "1970-01-01"), EMPTY_LOAD_ID)
        if not self.files.exists(directory.path):
            with self.files.staging(self.path) as staging_dir:
                self.read_folders([]).drop("report", "term_date").write.parquet(
                    staging_dir
                )
                self.files.write_text(f"{staging_dir}/{REPLACED_NAMES}", "")
                self._move(staging_dir, directory.path)

    def folders(
        self, partitions: Collection[Partition] | None = None
    ) -> list[PartitionDirectory]:
        """List the data directories of ``partitions`` (default: all), excluding the empty load."""
        return [
            directory
            for directory in super().folders(partitions)
            if directory.name != EMPTY_LOAD_ID
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read ``partitions`` (default: all) using one scan per report.

        Words far outnumber other terms. A single scan would pack all their files into few tasks.
        """
        dirs_by_report = defaultdict(list)
        for directory in self.folders(partitions):
            dirs_by_report[directory.partition[0]].append(directory)
        return reduce(
            DataFrame.union, map(self.read_folders, dirs_by_report.values() or [[]])
        )

    def load(
        self, occurrences: DataFrame, load_id: str, batch_time: Column | None = None
    ) -> None:
        """Append ``occurrences`` unless ``load_id`` has already been loaded."""
        self.append(self.stamped(occurrences, load_id, batch_time), load_id)

    def reload(self, occurrences: DataFrame, load_ids: Collection[str]) -> None:
        """Replace all rows of ``load_ids`` with ``occurrences``, which needs a ``load_id`` column.

        Only the directories containing those loads are rewritten, even after compaction.
        """
        is_reloaded = col("load_id").isin(*load_ids)
        directories = self.folders()
        affected_dirs = [
            directory
            for directory in directories
            if not directory.is_edition and directory.name in load_ids
        ]
        # Load directories are named by load ID, so only rewritten ones (editions) need a scan.
        if edition_dirs := [
            directory for directory in directories if directory.is_edition
        ]:
            matching_files = (
                self.read_folders(edition_dirs)
                .filter(is_reloaded)
                .select("_metadata.file_path")
            )
            relative_dir = regexp_extract("file_path", "((?:/[^/]+){3})/[^/]+$", 1)
            matching_paths = {
                self.path + suffix
                for (suffix,) in matching_files.distinct()
                .select(relative_dir)
                .collect()
            }
            affected_dirs += [
                directory
                for directory in edition_dirs
                if directory.path in matching_paths
            ]
        unchanged_df = self.read_folders(affected_dirs).filter(~is_reloaded)
        merged_df = unchanged_df.unionByName(self.stamped(occurrences, col("load_id")))
        self.replace(affected_dirs, _with_concurrent_writers(merged_df))

    def backfill(
        self, posts: DataFrame, vocabulary: Vocabulary, days: Collection[date]
    ) -> None:
        """Backfill terms from stored posts by creation time, with one load per UTC arrival date.

        Terms are extracted in one pass for all new days and one for all previously loaded days.
        """
        loaded_days = {day for day in days if self.has(day.isoformat())}
        if new_days := set(days) - loaded_days:
            occurrences = _extract_terms_by_arrival_date(posts, vocabulary, new_days)
            self.append_each(
                _with_concurrent_writers(self.stamped(occurrences, col("load_id"))),
                "load_id",
            )
        if loaded_days:
            self.reload(
                _extract_terms_by_arrival_date(posts, vocabulary, loaded_days),
                list(map(str, loaded_days)),
            )

    def snapshots_as_of(
        self, as_of: datetime, reports: Sequence[Report] = STANDARD_REPORTS
    ) -> DataFrame:
        """Compute a point-in-time snapshot of each report at ``as_of``."""
        snapshots = (
            compute_snapshot_as_of(
                self.terms_before(as_of, report), report, "term_time", as_of
            )
            for report in reports
        )
        return reduce(DataFrame.union, snapshots)

    def terms_before(self, as_of: datetime, report: Report) -> DataFrame:
        """Read the report's partitions that overlap the lookback window ending at ``as_of``."""
        days = dates_between(as_of - report.lookback, as_of)
        return self.read({(report.name, day.isoformat()) for day in days})

    def closed_dates(self) -> list[date]:
        """Return all stored dates except the latest, which is still being written."""
        return sorted({date.fromisoformat(d.partition[1]) for d in self.folders()})[:-1]

    def files_per_date(self) -> Counter[date]:
        """Count the active data files for each date."""
        file_counts: Counter[date] = Counter()
        for directory in self.folders():
            file_counts[date.fromisoformat(directory.partition[1])] += len(
                self.files.entries(directory.path)
            )
        return file_counts

    def compact(
        self, dates: Collection[date] | None = None, target_file_bytes: int = 1 << 28
    ) -> None:
        """Compact ``dates`` (default: closed dates) into files of about ``target_file_bytes``.

        A partition is rewritten only if that reduces its file count, and the rewrite is committed
        only after the row count is verified. The operation is safe to interrupt at any point.
        """
        target_dates = {
            day.isoformat() for day in (self.closed_dates() if dates is None else dates)
        }
        file_sizes = defaultdict(list)
        for directory in self.folders():
            if directory.partition[1] in target_dates:
                file_sizes[directory.partition] += [
                    f.size for f in self.files.entries(directory.path)
                ]

        def compact_partition(partition: Partition) -> None:
            num_files = sum(file_sizes[partition]) // target_file_bytes + 1
            if num_files < len(file_sizes[partition]):
                self.rewrite(
                    partial(_range_partition_by_time, files=num_files),
                    [partition],
                    keep_count=True,
                )

        run_concurrently(self.spark, compact_partition, sorted(file_sizes))


def get_arrival_dates(posts: DataFrame) -> list[date]:
    """Return the distinct UTC arrival dates of ``posts`` in ascending order."""
    return posts.agg(sort_array(collect_set(utc_date("received_at")))).first()[0]


def _extract_terms_by_arrival_date(
    posts: DataFrame, vocabulary: Vocabulary, days: Collection[date]
) -> DataFrame:
    """Extract terms from posts that arrived on ``days``, using the arrival date as ``load_id``."""
    received_at = col("received_at")
    start = start_of_day(min(days))
    end = start_of_day(max(days)) + DAY
    posts_in_range = posts.filter(
        (received_at >= lit(start)) & (received_at < lit(end))
    )
    posts_with_load_id = posts_in_range.withColumn(
        "load_id", utc_date(received_at).cast("string")
    )
    selected_posts = filter_dated_posts(
        repartition_if_small(
            posts_with_load_id.filter(col("load_id").isin(*map(str, days)))
        )
    )
    return extract_all_terms(
        _repartition_by_date_if_needed(selected_posts),
        vocabulary,
        "posted_at",
        keep=["load_id"],
    )


def _repartition_by_date_if_needed(posts: DataFrame) -> DataFrame:
    """Repartition ``posts`` by date only if a task would otherwise reach the open file limit."""
    dated_posts = posts.withColumn("term_date", utc_date("posted_at"))
    date_cols = ("load_id", "term_date")
    dates_by_task = (
        dated_posts.select(spark_partition_id().alias("task"), *date_cols)
        .distinct()
        .groupBy("task")
    )
    if (
        dates_by_task.count()
        .filter(col("count") * len(STANDARD_REPORTS) >= _MAX_OPEN_FILES)
        .isEmpty()
    ):
        return posts
    return dated_posts.hint("rebalance", *date_cols).drop("term_date")


def _with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Enable concurrent output writers for ``rows``, with one open file per output directory.

    Otherwise each task first sorts its occurrences by directory, and they are many times larger
    than the source posts. A task that reaches ``_MAX_OPEN_FILES`` still sorts its remaining rows.
    """
    return with_session_conf(
        rows, {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    )


def _range_partition_by_time(rows: DataFrame, files: int) -> DataFrame:
    """Range-partition and sort ``rows`` by time so that lookback queries can skip most files."""
    return rows.repartitionByRange(files, "term_time", "term").sortWithinPartitions(
        "term_time"
    )
