"""Tests for term extraction and ranking."""

import random
from collections import Counter
from datetime import timezone

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    create_input_df,
    create_occurrences_df,
    post,
)
from trendstream.functions.times import DAY, HOUR, MINUTE, SECOND
from trendstream.operators import terms, trend_analysis, trends
from trendstream.operators.posts import filter_dated_posts
from trendstream.operators.word_lists import Vocabulary, create_word_table
from trendstream.reports import HASHTAGS_REPORT, Report


@pytest.fixture
def vocabulary(spark):
    stop_words = create_word_table(spark, ["rt", "the", "the"])
    return Vocabulary(
        stop_words, watch_words=create_word_table(spark, ["cat", "the"] * 2)
    )


def test_extracts_only_first_hashtag_unless_all_tags_is_set(spark):
    tag_lists = [["Spark", "Data", "data"], [None, "later"], ["", "later"], [], None]
    posts = create_input_df(spark, "posts", [post(1, tags=tags) for tags in tag_lists])
    assert_rows_equal(terms.extract_hashtag_terms(posts).select("term"), [["spark"]])
    tag_counts = (
        terms.extract_hashtag_terms(posts, all_tags=True).groupBy("term").count()
    )
    assert_rows_equal(tag_counts, [("spark", 1), ("data", 2), ("later", 2)])


def test_extracts_terms_for_all_reports_in_one_pass(spark, vocabulary):
    rows = [
        post(1, tags=["The"], screen_name="cat", text="RT The cat\xa0 cat, CAT #cat"),
        post(2, screen_name="Cat"),
        post(3, screen_name="", text=" "),
    ]
    occurrences = terms.extract_all_terms(
        create_input_df(spark, "posts", rows), vocabulary, "received_at"
    )
    assert_rows_equal(
        occurrences.groupBy("report", "term").count(),
        [
            ("hashtags", "the", 1),
            ("participants", "cat", 1),
            ("participants", "Cat", 1),
            ("words", "cat", 2),
            ("words", "cat,", 1),
            ("words", "#cat", 1),
            ("keywords", "cat", 2),
            ("keywords", "the", 1),
        ],
    )


@pytest.mark.parametrize("unused_words", [0, 100], ids=["short list", "long list"])
def test_keywords_match_whole_tokens_only(spark, unused_words):
    posts = create_input_df(
        spark, "posts", [post(1, text="C++ c++, c++\n#c++ a.b axb Big big")]
    )
    keywords = [*map(str, range(unused_words)), "c++", "a.b", "Big", "a.b axb"]
    occurrences = terms.extract_keyword_terms(posts, create_word_table(spark, keywords))
    assert_rows_equal(occurrences.groupBy("term").count(), [("c++", 2), ("a.b", 1)])
    assert terms.extract_keyword_terms(posts, create_word_table(spark, [])).isEmpty()


def test_ties_are_broken_by_code_point_order(spark):
    tied_terms = ["z", "é", "😀", "￮", "Z", "a"]
    report = Report("hashtags", HOUR, HOUR, size=5)
    occurrences = create_occurrences_df(spark, [(at(0), term) for term in tied_terms])
    snapshots = trends.snapshots(occurrences, report, "term_time")
    assert_rows_equal(
        snapshots.select("rank", "term"), enumerate(sorted(tied_terms)[:5], start=1)
    )


@pytest.mark.parametrize(
    ("lookback", "every"),
    [(HOUR, 10 * MINUTE), (25 * MINUTE, 10 * MINUTE), (HOUR, DAY)],
)
@pytest.mark.parametrize("prune_from", [0, 2**80], ids=["pruned", "unpruned"])
def test_pane_ranking_matches_brute_force_window_counts(
    spark, lookback, every, prune_from
):
    rng = random.Random(2)
    minutes = [round(rng.gauss(1400, 120)) for _ in range(6000)]
    rows = [
        (at(minutes=minute), str(int(rng.paretovariate(0.5)))) for minute in minutes
    ]
    expected = []
    for window_end in (at(0) + every * step for step in range(3 * DAY // every)):
        counts = Counter(
            term for time, term in rows if window_end - lookback <= time < window_end
        )
        ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:3]
        expected += [
            ("hashtags", window_end, rank, *item)
            for rank, item in enumerate(ranked, start=1)
        ]
    report = Report("hashtags", lookback, every, size=3)
    panes = trends.count_terms_by_pane(
        create_occurrences_df(spark, rows), report, "term_time"
    )
    assert_rows_equal(trends.rank_panes(panes, report, prune_from), expected)


def test_top_k_pruning_keeps_frequent_term_that_never_ranks_first_in_a_pane(spark):
    report = Report("hashtags", HOUR, 10 * MINUTE, size=1)
    counts = [(pane, f"brief{pane}", 12) for pane in range(6)] + [(0, "rare", 1)]
    counts += [(pane, "steady", 3) for pane in range(6)]
    rows = [(at(600 * pane), term) for pane, term, n in counts for _ in range(n)]
    panes = trends.count_terms_by_pane(
        create_occurrences_df(spark, rows), report, "term_time"
    )
    candidates = trends.prune_to_top_k_candidates(panes, report).select(panes.columns)
    assert_rows_equal(candidates, panes.filter("term != 'rare'"))


def test_as_of_snapshot_covers_preceding_lookback_window(spark):
    window_end = at(7.5, hours=2)
    times = {
        "early": window_end - HOUR - SECOND / 1e6,
        "start": window_end - HOUR,
        "end": window_end,
    }
    occurrences = create_occurrences_df(
        spark, [(time, term) for term, time in times.items()]
    )
    as_of = window_end.replace(tzinfo=timezone.utc)
    snapshot = trends.compute_snapshot_as_of(
        occurrences, HASHTAGS_REPORT, "term_time", as_of
    )
    assert_rows_equal(snapshot, [("hashtags", window_end, 1, "start", 1)])


def test_empty_report_ends_streak(spark):
    occurrences = create_occurrences_df(
        spark, [(at(minutes=minute), "a") for minute in (0, 20, 95)]
    )
    streaks = trend_analysis.find_streaks(
        trends.snapshots(occurrences, HASHTAGS_REPORT, "term_time"), HASHTAGS_REPORT
    )
    assert_rows_equal(
        streaks.select("first_report", "reports", "peak_count", "peak_time"),
        [
            (at(minutes=10), 8, 2, at(minutes=30)),
            (at(minutes=100), 6, 1, at(minutes=100)),
        ],
    )


def test_token_totals_count_distinct_posts_across_redeliveries(spark):
    texts = [
        (1, "a b a"),
        (2, "a"),
        (2, "a"),
        (2, "A c"),
        (3, None),
        (4, " "),
        (5, "b"),
    ]
    posts = create_input_df(
        spark, "posts", [post(post_id, text=text) for post_id, text in texts]
    )
    assert_rows_equal(
        trend_analysis.compute_token_totals(posts),
        [("a", 5, 2), ("b", 2, 2), ("c", 1, 1)],
    )


def test_lateness_is_measured_against_earlier_arrivals_only(spark):
    times = [(500, 0), (100, 0), (470, 1), (469, 2)]
    rows = [
        post(1, at(created), received_at=at(received)) for created, received in times
    ]
    audit = trend_analysis.audit_late_arrivals(
        filter_dated_posts(create_input_df(spark, "posts", rows)), [30 * SECOND]
    )
    assert_rows_equal(audit, [(at(0), 30, 4, 1, 31)])


@pytest.mark.parametrize("settings", [{"name": "a/b"}, {"size": 0}])
def test_report_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Report(**{"name": "tags", "lookback": HOUR, "every": HOUR} | settings)
