"""Streaming trend analysis: from the post topic to term tables, report history and chart series.

One streaming query writes terms in micro-batches. Each report runs as a separate query that reads
the stored terms on its own trigger interval, so a twelve-hour lookback is not re-ranked every 30
seconds, and a slow or failed report blocks neither the other reports nor ingestion.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from trendstream.operators.messages import (
    BATCH_INTERVAL,
    is_malformed,
    with_record_message,
)
from trendstream.operators.offsets import LATEST
from trendstream.operators.terms import extract_all_terms
from trendstream.operators.word_lists import Vocabulary
from trendstream.reports import STANDARD_REPORTS, Report, build_standard_reports
from trendstream.scratch import cached
from trendstream.sources.topics import Topic
from trendstream.stores.trend_store import TrendStore
from trendstream.streaming.batches import BATCH_LABEL_PREFIX, await_all, for_each_batch
from trendstream.streaming.feed import publish_feed


def store_terms(
    records: DataFrame,
    vocabulary: Vocabulary,
    store: TrendStore,
    progress: str,
    interval: timedelta | None = None,
    wall_clock: bool = False,
) -> StreamingQuery:
    """Append the terms of every message in ``records`` to the term tables.

    Terms use the record timestamp or, with ``wall_clock``, the batch's processing time; Spark
    reuses the original timestamp when it replays a batch. Posts are not deduplicated, and delete
    notices do not retract terms.
    """
    timestamp = current_timestamp() if wall_clock else col("record_time")
    batch_time = col("term_time") if wall_clock else None
    handler = partial(
        store_batch, vocabulary, store, clock="clock", batch_time=batch_time
    )
    return for_each_batch(
        records.withColumn("clock", timestamp), handler, progress, interval
    )


def store_batch(
    vocabulary: Vocabulary,
    store: TrendStore,
    records: DataFrame,
    label: str,
    clock: str = "record_time",
    batch_time: Column | None = None,
) -> None:
    """Append the terms from one batch of ``records``. Idempotent per ``label``."""
    if store.terms.has(label):
        return
    with cached(with_record_message(records, ["text", "entities", "user"])) as parsed:
        store.quarantine.hold_records(parsed.filter(is_malformed()), label)
        posts = parsed.select(
            clock, "message.text", "message.entities", "message.user.screen_name"
        )
        store.terms.load(extract_all_terms(posts, vocabulary, clock), label, batch_time)


def keep_report(
    store: TrendStore, report: Report, progress: str, interval: timedelta | None = None
) -> StreamingQuery:
    """Keep the history of one report up to date with the terms that ``store_terms`` appends."""
    terms = store.terms.stream_appends(BATCH_LABEL_PREFIX, within=(report.name,))
    refresh = partial(store.refresh_report, report)
    return for_each_batch(
        terms.select("term_time", "term"), refresh, progress, interval
    )


def analyse_topic(
    records: DataFrame,
    vocabulary: Vocabulary,
    store: TrendStore,
    progress: str,
    interval: timedelta | None = None,
    reports: Sequence[Report] = STANDARD_REPORTS,
    wall_clock: bool = False,
) -> None:
    """Run ``store_terms`` and, for each of the ``reports``, ``keep_report``.

    With a trigger ``interval`` for term ingestion, all queries run concurrently until one fails.
    Without one, this returns once the report history has caught up with the available records.
    """
    terms_query = store_terms(
        records, vocabulary, store, f"{progress}/terms", interval, wall_clock
    )
    if interval is None:
        terms_query.awaitTermination()
    report_queries = [
        keep_report(
            store,
            report,
            f"{progress}/reports/{report.name}",
            interval and report.every,
        )
        for report in reports
    ]
    await_all([terms_query, *report_queries])


def stream_topic_terms(
    topic: Topic,
    vocabulary: Vocabulary,
    store: TrendStore,
    progress: str,
    interval: timedelta | None = BATCH_INTERVAL,
) -> None:
    """Analyse a live topic from its latest offset, stamping terms with batch processing time."""
    records = topic.stream(progress, start=LATEST)
    reports = build_standard_reports(vocabulary.watch_words.count())
    analyse_topic(
        records, vocabulary, store, progress, interval, reports, wall_clock=True
    )


def run_trends_pipeline(
    lines: DataFrame,
    topic: Topic,
    vocabulary: Vocabulary,
    store: TrendStore,
    progress: str,
    reports: Sequence[Report] = STANDARD_REPORTS,
) -> None:
    """Process the available feed lines through every stage, ending with the chart series.

    Each stage has its own checkpoint, so rerunning after an interruption resumes where it stopped.
    """
    feed_checkpoint = f"{progress}/feed"
    analysis_checkpoint = f"{progress}/analysis"
    publish_feed(
        lines, topic, store.quarantine, feed_checkpoint, ascii_only=False
    ).awaitTermination()
    analyse_topic(
        topic.stream(analysis_checkpoint),
        vocabulary,
        store,
        analysis_checkpoint,
        reports=reports,
    )
    store.refresh_series()
