"""Queries that backfill term tables and report history from posts, and process report logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, unix_micros

from trendstream.functions.times import micros_to_datetime
from trendstream.operators import terms, trends
from trendstream.operators.posts import filter_dated_posts
from trendstream.reports import HASHTAGS_REPORT
from trendstream.scratch import materialize, resolve_output_dir
from trendstream.sources.tables import read_table, read_vocabulary
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.report_history import ReportHistory
from trendstream.stores.report_logs import ReportLog, parse_log_entries
from trendstream.stores.results import save_result
from trendstream.stores.term_tables import TermTables, get_arrival_dates
from trendstream.stores.term_views import create_views


def backfill_term_tables(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill the term tables from posts one day at a time and summarize each load.

    The earliest load is run twice and must be idempotent.
    """
    tables = TermTables(spark, f"{resolve_output_dir(spark, out_dir)}/terms")
    posts = read_table(spark, data_dir, "posts")
    vocabulary = read_vocabulary(spark, data_dir)
    arrival_dates = get_arrival_dates(posts)
    tables.backfill(posts, vocabulary, arrival_dates)
    tables.backfill(posts, vocabulary, arrival_dates[:1])
    return (
        tables.read()
        .groupBy(
            "report", col("load_id").try_cast("date").alias("load_date"), "term_date"
        )
        .agg(
            count("*").alias("occurrences"),
            count_distinct("term").alias("distinct_terms"),
            F.min("term_time").alias("first_time"),
            F.max("term_time").alias("last_time"),
        )
    )


def reports_as_of(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill the term tables, then compute all four reports as of the latest arrival time."""
    out_dir = resolve_output_dir(spark, out_dir)
    tables = TermTables(spark, f"{out_dir}/terms")
    history = ReportHistory(spark, f"{out_dir}/history")
    posts = read_table(spark, data_dir, "posts")
    tables.backfill(posts, read_vocabulary(spark, data_dir), get_arrival_dates(posts))
    create_views(tables)
    as_of = micros_to_datetime(
        posts.agg(unix_micros(F.max("received_at"))).first()[0] or 0
    )
    history.write(tables.snapshots_as_of(as_of))
    return history.snapshots().filter(col("report_time") == lit(as_of))


def restate_report_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the initial hashtag reports, restate them for late data, and compare both versions.

    Only changed snapshots are overwritten, each in full.
    """
    history = ReportHistory(spark, f"{resolve_output_dir(spark, out_dir)}/history")
    tags = terms.extract_hashtag_terms(
        filter_dated_posts(read_table(spark, data_dir, "posts"))
    )
    initial = materialize(
        trends.compute_initial_snapshots(
            tags, HASHTAGS_REPORT, "posted_at", "received_at"
        )
    )
    history.write_missing(initial)
    history.correct(trends.snapshots(tags, HASHTAGS_REPORT, "posted_at"))
    return trends.compare_snapshot_versions(
        initial, history.snapshots(HASHTAGS_REPORT)
    ).drop("report")


def write_report_logs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Log the hashtag reports by arrival time, one line per snapshot, and read them back."""
    log = ReportLog(
        spark, f"{resolve_output_dir(spark, out_dir)}/hashtags_log", HASHTAGS_REPORT
    )
    tags = terms.extract_hashtag_terms(read_table(spark, data_dir, "posts"))
    log.extend(trends.snapshots(tags, HASHTAGS_REPORT, "received_at"))
    return log.lines()


def scan_report_logs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the saved report logs into a history table, with one row per ranked entry."""
    out_dir = resolve_output_dir(spark, out_dir)
    return save_result(
        _load_saved_entries(spark, data_dir, out_dir), f"{out_dir}/logged_history"
    )


def report_logs_to_series(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Convert each saved report log into one time series per term for charting."""
    out_dir = resolve_output_dir(spark, out_dir)
    series = trends.build_term_series(
        _load_saved_entries(spark, data_dir, out_dir), chart="file_name"
    )
    return save_result(series, f"{out_dir}/logged_series")


def _load_saved_entries(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "saved_lines").filter(
        col("folder") == "reports"
    )
    return parse_log_entries(lines, Quarantine(spark, f"{out_dir}/quarantine"))
