"""Commands for the trend pipeline: feed ingestion, reporting and store maintenance."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendstream.cli import options
from trendstream.cli.options import (
    CommandGroup,
    resolve_reports,
    resolve_topic,
    resolve_vocabulary,
    option,
)
from trendstream.operators.offsets import EARLIEST, LATEST
from trendstream.operators.trends import build_term_series
from trendstream.operators.word_lists import create_word_table
from trendstream.plans.trends import queries
from trendstream.reports import (
    KEYWORDS_REPORT,
    STANDARD_REPORTS,
    build_standard_reports,
)
from trendstream.sources.tables import read_table, read_vocabulary
from trendstream.sources.text_files import read_feed_files, read_lines
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.report_logs import (
    ReportLog,
    filter_finalized_snapshots,
    parse_log_entries,
)
from trendstream.stores.results import save_result
from trendstream.stores.retention import list_obsolete_paths
from trendstream.stores.term_tables import get_arrival_dates
from trendstream.stores.term_views import create_views
from trendstream.stores.trend_store import TrendStore
from trendstream.streaming.feed import publish_feed
from trendstream.streaming.trends import analyse_topic, run_trends_pipeline

COMMANDS = CommandGroup()

_FEED_OPTIONS = (
    option("--feed", "folder that receives files of JSON lines", required=True),
    option(
        "--by-creation",
        "time posts by created_at, not by their file",
        action="store_true",
    ),
)
_STORE = option(
    "--store", "folder of the term tables and report history", required=True
)
_REPORTS = {report.name: report for report in STANDARD_REPORTS}


@COMMANDS.add(
    "run",
    *_FEED_OPTIONS,
    *options.TOPIC_OPTIONS,
    *options.VOCABULARY_OPTIONS,
    options.REPORT_SETTINGS,
    _STORE,
    options.CHECKPOINT_DIR,
)
def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Take new feed files through all stages: topic, term tables, history and chart series."""
    vocabulary = resolve_vocabulary(spark, args)
    run_trends_pipeline(
        _read_feed_stream(spark, args),
        resolve_topic(spark, args),
        vocabulary,
        TrendStore(spark, args.store),
        args.progress,
        resolve_reports(args, build_standard_reports(vocabulary.watch_words.count())),
    )


@COMMANDS.add(
    "publish-feed",
    *_FEED_OPTIONS,
    *options.TOPIC_OPTIONS,
    _STORE,
    options.CHECKPOINT_DIR,
    options.INTERVAL,
)
def _publish_feed(spark: SparkSession, args: Namespace) -> None:
    """Copy a captured feed into the post topic."""
    publish_feed(
        _read_feed_stream(spark, args),
        resolve_topic(spark, args),
        TrendStore(spark, args.store).quarantine,
        args.progress,
        args.interval,
    ).awaitTermination()


@COMMANDS.add(
    "analyse",
    *options.TOPIC_OPTIONS,
    *options.VOCABULARY_OPTIONS,
    options.REPORT_SETTINGS,
    _STORE,
    options.CHECKPOINT_DIR,
    options.INTERVAL,
    option("--terms-only", "keep the term tables but no reports", action="store_true"),
    option(
        "--from-latest",
        "on the first run, skip the present records",
        action="store_true",
    ),
    option(
        "--wall-clock",
        "time terms by their batch, not their record",
        action="store_true",
    ),
)
def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Turn the post topic into term tables and the history of the four reports."""
    vocabulary = resolve_vocabulary(spark, args)
    reports = resolve_reports(
        args, build_standard_reports(vocabulary.watch_words.count())
    )
    analyse_topic(
        resolve_topic(spark, args).stream(
            args.progress, LATEST if args.from_latest else EARLIEST
        ),
        vocabulary,
        TrendStore(spark, args.store),
        args.progress,
        args.interval,
        reports=() if args.terms_only else reports,
        wall_clock=args.wall_clock,
    )


@COMMANDS.add("series", _STORE)
def _rebuild_series(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the chart series from the report history."""
    TrendStore(spark, args.store).refresh_series()


@COMMANDS.add(
    "report",
    option("name", "which terms to rank", choices=_REPORTS),
    options.DATA,
    _STORE,
    option("--lookback", "time that a snapshot covers (1h)", type=options.duration),
    option("--every", "time between snapshots (10m)", type=options.duration),
    option("--size", "number of terms in a snapshot", type=int),
    options.WATCH,
)
def _compute_report(spark: SparkSession, args: Namespace) -> None:
    """Compute one report's whole history from the stored posts."""
    overrides = {name: getattr(args, name) for name in ("lookback", "every", "size")}
    watch_words_df = None
    if args.name == KEYWORDS_REPORT.name:
        cli_words_df = create_word_table(spark, args.watch) if args.watch else None
        watch_words_df = cli_words_df or read_vocabulary(spark, args.data).watch_words
        overrides["size"] = args.size or max(watch_words_df.count(), 1)
    report = replace(
        _REPORTS[args.name], **{k: v for k, v in overrides.items() if v is not None}
    )
    query = {
        "hashtags": queries.trending_hashtags,
        "words": queries.trending_words,
        "participants": queries.top_participants,
        "keywords": partial(queries.keyword_counts, watch_words=watch_words_df),
    }[args.name]
    query(spark, args.data, out_dir=args.store, report=report)


@COMMANDS.add(
    "backfill",
    options.DATA,
    *options.VOCABULARY_OPTIONS,
    _STORE,
    option(
        "--days",
        "UTC dates of arrival (default: all)",
        nargs="+",
        type=date.fromisoformat,
    ),
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load stored posts into the term tables; a repeated day replaces itself."""
    posts_df = read_table(spark, args.data, "posts")
    arrival_dates = args.days or get_arrival_dates(posts_df)
    TrendStore(spark, args.store).terms.backfill(
        posts_df, resolve_vocabulary(spark, args), arrival_dates
    )


@COMMANDS.add(
    "as-of",
    _STORE,
    options.REPORT_SETTINGS,
    option("--time", "ISO time, UTC by default", type=options.moment, required=True),
)
def _compute_reports_as_of(spark: SparkSession, args: Namespace) -> None:
    """Answer the four reports for one moment from the term tables, and add them to the history."""
    store = TrendStore(spark, args.store)
    (keywords_report,) = resolve_reports(args, [KEYWORDS_REPORT])
    keyword_count = (
        store.terms.terms_before(args.time, keywords_report)
        .select("term")
        .distinct()
        .count()
    )
    reports = resolve_reports(args, build_standard_reports(keyword_count))
    store.history.write(store.terms.snapshots_as_of(args.time, reports))
    snapshots_df = store.history.snapshots()
    as_of_df = snapshots_df.filter(snapshots_df.report_time == args.time).orderBy(
        "report", "rank"
    )
    as_of_df.show(sum(report.size for report in reports), truncate=False)


@COMMANDS.add(
    "views", _STORE, option("--database", "in Spark's catalog", required=True)
)
def _create_views(spark: SparkSession, args: Namespace) -> None:
    """Offer the term tables to SQL clients, as views that show every later load too."""
    create_views(TrendStore(spark, args.store).terms, args.database)


@COMMANDS.add("compact", _STORE)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the term tables' closed dates."""
    TrendStore(spark, args.store).terms.compact()


@COMMANDS.add(
    "retired", option("--store", "folder that any job stores under", required=True)
)
def _list_obsolete_dirs(spark: SparkSession, args: Namespace) -> None:
    """List the stored folders that are no longer read, for a retention job to remove."""
    for path in list_obsolete_paths(spark, args.store):
        print(path)


@COMMANDS.add(
    "write-logs",
    _STORE,
    options.OUT,
    options.REPORT_SETTINGS,
    option(
        "--lateness",
        "wait this long for late posts",
        type=options.duration,
        default=timedelta(),
    ),
    option(
        "--final", "also log the look-backs that are still filling", action="store_true"
    ),
)
def _write_logs(spark: SparkSession, args: Namespace) -> None:
    """Append the history's newly closed snapshots to one text log per report."""
    snapshots_df = TrendStore(spark, args.store).history.snapshots()
    for report in resolve_reports(args):
        eligible_df = (
            snapshots_df
            if args.final
            else filter_finalized_snapshots(snapshots_df, report, args.lateness)
        )
        ReportLog(spark, f"{args.out}/{report.name}", report).extend(eligible_df)


@COMMANDS.add(
    "read-logs", option("--logs", "folder of report logs", required=True), options.OUT
)
def _read_logs(spark: SparkSession, args: Namespace) -> None:
    """Load report logs into a history table and a table of chart series."""
    entries_df = parse_log_entries(
        read_lines(spark, args.logs), Quarantine(spark, f"{args.out}/quarantine")
    )
    save_result(
        build_term_series(save_result(entries_df, f"{args.out}/history")),
        f"{args.out}/series",
    )


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_feed_files(
        spark, args.feed, streaming=True, by_creation=args.by_creation
    )
