"""Top-k term reports over sliding windows, computed from one row per ``term`` occurrence.

A naive sliding window would replicate every occurrence into each window that contains it. Instead,
occurrences are pre-aggregated per *pane*, and only those counts are replicated (Li et al., "No
Pane, No Gain", 2005). Partial aggregation before the first shuffle limits skew from hot terms.

A *snapshot* is one report at one time: rows of ``(report, report_time, rank, term, count)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    lag,
    lit,
    size,
    sort_array,
    struct,
    timestamp_seconds,
)

from trendstream.functions.times import (
    floor_time,
    sliding_window_ends,
    next_window_boundary,
    shift_time,
)
from trendstream.operators.ranking import top_k
from trendstream.operators.sizing import (
    broadcast_if_small,
    estimate_input_bytes,
    repartition_by_keys,
)
from trendstream.reports import Report
from trendstream.scratch import materialize

SNAPSHOT_KEY = ("report", "report_time")

# Minimum size of the stored pane counts at which pruning to top-k candidates pays off.
PRUNE_THRESHOLD_BYTES = 4 << 20
# Smaller inputs rarely produce enough pane counts to reach the pruning threshold.
_MATERIALIZE_THRESHOLD_BYTES = 4 * PRUNE_THRESHOLD_BYTES


def snapshots(terms: DataFrame, report: Report, time_col: str) -> DataFrame:
    """Compute every non-empty snapshot of ``report``, including partial windows at both ends."""
    panes = count_terms_by_pane(terms, report, time_col)
    if estimate_input_bytes(terms) < _MATERIALIZE_THRESHOLD_BYTES:
        return rank_terms(count_terms_by_window(panes, report), report)
    return rank_panes(materialize(panes), report)


def compute_snapshot_as_of(
    terms: DataFrame, report: Report, time_col: str, as_of: datetime
) -> DataFrame:
    """Compute the snapshot at ``as_of``, which need not align with the report's slide interval."""
    start = lit(as_of - report.lookback)
    end = lit(as_of)
    window_terms = terms.filter((col(time_col) >= start) & (col(time_col) < end))
    top_terms = (
        window_terms.groupBy("term")
        .count()
        .orderBy(desc("count"), "term")
        .limit(report.size)
    )
    return rank_terms(top_terms.withColumn("report_time", end), report)


def count_terms_by_pane(terms: DataFrame, report: Report, time_col: str) -> DataFrame:
    """Return ``(pane, term, count)`` rows, where ``pane`` is the start time of the pane."""
    return terms.groupBy(
        floor_time(time_col, report.pane).alias("pane"), "term"
    ).count()


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum ``count``, grouping by all other columns."""
    return counts.groupBy(*counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def with_report_times(panes: DataFrame, report: Report) -> DataFrame:
    """Explode each row into one row per ``report_time`` whose window contains its ``pane``."""
    window_ends = sliding_window_ends("pane", report.lookback, report.every)
    exploded = panes.withColumn("report_time", explode(window_ends))
    return exploded.withColumn("report_time", timestamp_seconds("report_time"))


def expand_panes_to_windows(panes: DataFrame, report: Report) -> DataFrame:
    """Repartition pane counts by term, then explode them into their windows.

    Rows are replicated after the shuffle, and aggregating by term needs no further shuffle.
    Hot terms cause no skew here, since each term has at most one row per pane.
    """
    return with_report_times(repartition_by_keys(panes, "term"), report)


def count_terms_by_window(panes: DataFrame, report: Report) -> DataFrame:
    """Return ``(report_time, term, count)`` rows with each term's total count per window."""
    return add_counts(
        expand_panes_to_windows(panes, report).select("report_time", "term", "count")
    )


def rank_terms(counts: DataFrame, report: Report) -> DataFrame:
    """Rank window totals into snapshots of at most ``report.size`` rows, breaking ties by term."""
    ranked = top_k(counts, report.size, ["report_time"], [desc("count"), "term"])
    labeled = ranked.withColumn("report", lit(report.name))
    return labeled.select(*SNAPSHOT_KEY, "rank", "term", "count")


def rank_panes(
    panes: DataFrame, report: Report, prune_threshold_bytes: int = PRUNE_THRESHOLD_BYTES
) -> DataFrame:
    """Compute snapshots from stored pane counts, which must have one row per pane and term."""
    if estimate_input_bytes(panes) >= prune_threshold_bytes:
        panes = prune_to_top_k_candidates(panes, report)
    return rank_terms(count_terms_by_window(panes, report), report)


def prune_to_top_k_candidates(panes: DataFrame, report: Report) -> DataFrame:
    """Filter pane counts to the terms that could reach the top k of some snapshot.

    Ranking only each pane's top terms gives a lower bound on a snapshot's k-th count. To reach it,
    a term needs a count of at least ``bound / number of panes`` in some pane. Most terms in a
    long-tailed vocabulary never qualify and can be pruned without changing any snapshot (Cao and
    Wang, "Efficient Top-K Query Calculation in Distributed Networks", 2004).
    """
    top_terms = top_k(panes, report.size, ["pane"], [desc("count"), "term"])
    windowed = with_report_times(top_terms, report).repartition("report_time")
    partial_sums = windowed.groupBy("report_time", "term").agg(
        F.sum("count").alias("count"), collect_set("pane").alias("panes")
    )
    kth_count = get(sort_array(collect_list("count"), asc=False), report.size - 1)
    lower_bounds = partial_sums.groupBy("report_time").agg(
        coalesce(kth_count, lit(0)).alias("bar"),
        array_distinct(flatten(collect_list("panes"))).alias("panes"),
    )
    thresholds = (
        lower_bounds.withColumn("pane", explode("panes"))
        .groupBy("pane")
        .agg(F.min(col("bar") / size("panes")).alias("share"))
    )
    # Materialize both lookups so their sizes are known; if small, pane counts are not shuffled.
    candidates = panes.join(broadcast_if_small(materialize(thresholds)), "pane").filter(
        "count >= share"
    )
    return panes.join(
        materialize(candidates.select("term").distinct()), "term", "left_semi"
    )


def compute_initial_snapshots(
    terms: DataFrame, report: Report, time_col: str, arrival_col: str
) -> DataFrame:
    """Compute snapshots as first published, excluding terms that arrived after the report time."""
    panes = terms.groupBy(
        floor_time(time_col, report.pane).alias("pane"),
        next_window_boundary(arrival_col, report.every).alias("known_at"),
        "term",
    ).count()
    on_time = expand_panes_to_windows(panes, report).filter(
        col("known_at") <= col("report_time")
    )
    return rank_terms(
        add_counts(on_time.select("report_time", "term", "count")), report
    )


def compute_window_totals(
    df: DataFrame,
    report: Report,
    time_col: str,
    key: str,
    user: str,
    least: Sequence[str] = (),
) -> DataFrame:
    """Compute the row ``count`` and exact distinct ``users`` per ``report_time`` and ``key``.

    Also returns the minimum of each column in ``least``. A user is counted only in their first
    pane of each window, i.e. when their previous pane, if any, precedes the window. This avoids
    replicating user ids across windows.
    """
    min_aggs = [F.min(name).alias(name) for name in least]
    panes = df.groupBy(key, user, floor_time(time_col, report.pane).alias("pane")).agg(
        count("*").alias("count"), *min_aggs
    )
    previous_pane = lag("pane").over(Window.partitionBy(key, user).orderBy("pane"))
    seen_in_window = col("previous") >= shift_time("report_time", -report.lookback)
    return (
        with_report_times(panes.withColumn("previous", previous_pane), report)
        .groupBy("report_time", key)
        .agg(
            F.sum("count").alias("count"),
            (count("*") - count_if(seen_in_window)).alias("users"),
            *min_aggs,
        )
    )


def find_changed_snapshots(current: DataFrame, published: DataFrame) -> DataFrame:
    """Return all rows of each ``current`` snapshot that differs from its ``published`` version."""
    combined = current.unionByName(published)
    changed_rows = (
        combined.groupBy(*combined.columns)
        .agg(count("*").alias("sides"))
        .filter("sides = 1")
    )
    return current.join(changed_rows, list(SNAPSHOT_KEY), "left_semi")


def compare_snapshot_versions(initial: DataFrame, final: DataFrame) -> DataFrame:
    """Return each term's rank and count in both snapshot versions, or null where it is absent."""

    def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {"rank": f"{prefix}_rank", "count": f"{prefix}_count"}
        )

    return prefix_columns(initial, "first").join(
        prefix_columns(final, "final"), [*SNAPSHOT_KEY, "term"], "full"
    )


def build_term_series(entries: DataFrame, chart: str = "report") -> DataFrame:
    """Collect a time-ordered array of ``(report_time, count)`` points per ``chart`` and term.

    Snapshots that do not contain the term are omitted rather than zero-filled. Array size is
    bounded by the length of the history, regardless of the number of posts.
    """
    points = sort_array(collect_list(struct("report_time", "count")))
    return entries.groupBy(chart, "term").agg(points.alias("points"))
