"""End-to-end query tests on small synthetic datasets with hand-computed expected results."""

from datetime import date

import pytest

from tests.support import assert_rows_equal, at, post, write_tables
from trendstream.plans.catalogue import discover_queries

FIRST_DAY = date(2024, 3, 9)
ACCOUNTS = [{"user_id": 1, "screen_name": "Ann"}, {"user_id": 2, "screen_name": "Bo"}]
WORD_LISTS = [
    {"list_name": "english", "lang": "en", "entry": " the "},
    {"list_name": "spanish", "lang": "es", "entry": "el"},
    {"list_name": "watch", "entry": "drain"},
    {"list_name": "watch", "entry": "swamp"},
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given input tables and runs a query by name."""

    def run_query(name: str, settings: dict | None = None, **tables: list[dict]):
        data_dir = write_tables(
            tmp_path, accounts=ACCOUNTS, word_lists=WORD_LISTS, **tables
        )
        return discover_queries()[name](spark, data_dir, **settings or {})

    return run_query


def records(*rows: tuple) -> list[dict]:
    columns = [
        "topic",
        "partition_id",
        "offset_no",
        "record_time",
        "record_key",
        "record_value",
    ]
    return [{"record_time": at(0)} | dict(zip(columns, row)) for row in rows]


def test_rising_hashtags_require_growth_over_previous_hour(run):
    posts = [
        post(1, at(0), ["A"]),
        *[post(2, at(hours=1), ["a"])] * 3,
        post(3, at(hours=2), ["a"]),
    ]
    first_hour = [(at(minutes=m), 1, "a", 1, 0, 1) for m in range(10, 61, 10)]
    second_hour = [(at(minutes=m), 1, "a", 3, 1, 2) for m in range(70, 121, 10)]
    assert_rows_equal(run("rising_hashtags", posts=posts), first_hour + second_hour)


def test_all_hashtags_counts_occurrences_and_distinct_authors(run):
    posts = [
        post(1, tags=["b", "B", "", None]),
        post(2, tags=["c", "a", "b"], user_id=2),
    ]
    ranked = [(1, "b", 3, 2), (2, "a", 1, 1), (3, "c", 1, 1)]
    expected = [(at(minutes=m), *row) for m in range(10, 61, 10) for row in ranked]
    assert_rows_equal(run("trending_all_hashtags", posts=posts), expected)


def test_top_retweeted_posts_ranks_by_distinct_retweeters(run):
    same_user = [post(n, retweeted_id=70, retweeted_user_id=9) for n in (1, 2, 3, 3)]
    distinct_users = [
        post(10 + n, user_id=n, retweeted_id=80, retweeted_user_id=n) for n in (2, 3)
    ]
    ranked = [(1, 80, 2, 2, "Bo"), (2, 70, 1, 3, None)]
    expected = [(at(hours=hour), *row) for hour in range(1, 13) for row in ranked]
    assert_rows_equal(
        run("top_retweeted_posts", posts=[*same_user, *distinct_users, post(20)]),
        expected,
    )


def test_hashtag_pair_lift_counts_each_tagged_post_once(run):
    tag_lists = [["b", "A", "a"], ["a"], ["c"], ["c"], []]
    posts = [
        post(0, at(-1), ["gone", "a"]),
        *(post(n, tags=tags) for n, tags in enumerate(tag_lists)),
    ]
    assert_rows_equal(run("hashtag_pairs", posts=posts), [("a", "b", 1, 2, 1, 2.0)])


def test_context_words_count_posts_and_include_other_watch_words(run):
    posts = [post(1, text="RT drain the SWAMP now now"), post(2, text="swamp now el")]
    expected = [
        (FIRST_DAY, "drain", 1, "now", 1),
        (FIRST_DAY, "drain", 2, "swamp", 1),
        (FIRST_DAY, "swamp", 1, "now", 2),
        (FIRST_DAY, "swamp", 2, "drain", 1),
    ]
    assert_rows_equal(run("keyword_context_words", posts=posts), expected)


def test_daily_snapshot_ranks_only_last_hour(run):
    posts = [
        post(1, at(hours=22.9), text="drain swamp"),
        post(2, at(hours=23), text="swamp swamp"),
    ]
    expected = [(at(days=1), "swamp", 1, 2, 3), (at(days=1), "drain", None, 0, 1)]
    assert_rows_equal(run("keyword_daily_snapshot", posts=posts), expected)


def test_stop_words_are_filtered_per_language(run):
    posts = [
        post(n, lang=lang, text="rt the the el")
        for n, lang in enumerate(["en", "es", None])
    ]
    ranked = [
        ("en", 1, "el", 1),
        ("es", 1, "the", 2),
        ("und", 1, "the", 2),
        ("und", 2, "el", 1),
    ]
    assert_rows_equal(
        run("top_words_by_language", posts=posts), [(FIRST_DAY, *row) for row in ranked]
    )


def test_link_hosts_are_counted_after_resolving_redirects(run):
    texts = [
        "(http://s.example/1) http://news.example?x",
        "http://s.example/2 http:///nowhere",
    ]
    posts = [post(n, text=text) for n, text in enumerate(texts)]
    redirects = [
        {"url": "http://s.example/1", "target_url": "https://NEWS.example:8/a"}
    ]
    expected = [(FIRST_DAY, 1, "news.example", 2, 1), (FIRST_DAY, 2, "s.example", 1, 1)]
    assert_rows_equal(run("top_link_hosts", posts=posts, redirects=redirects), expected)


def test_late_posts_restate_only_reports_that_missed_them(run):
    posts = [
        post(1, tags=["a"]),
        *[post(2, tags=["b"], received_at=at(minutes=50))] * 2,
    ]
    restated = [("a", 1, 1, 2, 1), ("b", None, None, 1, 2)]
    unchanged = [("a", 2, 1, 2, 1), ("b", 1, 2, 1, 2)]
    expected = [
        (at(minutes=m), *row)
        for m in range(10, 61, 10)
        for row in (restated if m < 60 else unchanged)
    ]
    assert_rows_equal(run("restate_report_history", posts=posts), expected)


def test_consumer_lag_uses_highest_committed_offset_or_earliest_offset(run):
    log = records(("t", 0, 10), ("t", 0, 19), ("t", 1, 5), ("t", 1, 7), ("t", 2, 1))
    committed_offsets = [("t", 0, 14), ("t", 0, 11), ("t", 2, 3), ("gone", 0, 1)]
    commits = [commit | {"group_name": "g"} for commit in records(*committed_offsets)]
    expected_lags = [(0, 20, 15, 5), (1, 8, None, 3), (2, 2, 4, -2)]
    result_df = run("consumer_lag", topic_records=log, consumer_marks=commits)
    assert_rows_equal(result_df, [("g", "t", *lag, 6, 5) for lag in expected_lags])


def test_throughput_is_aggregated_per_topic_and_overall(run):
    log = records(
        ("a", 0, 0, at(0), b"k" * 10, b"v" * 50), ("b", 0, 0, at(29), None, None)
    )
    expected = [
        (at(0), "a", 1, 1 / 30, 2.0, 60.0, 60),
        (at(0), "b", 1, 1 / 30, 0.0, 0.0, 0),
        (at(0), None, 2, 2 / 30, 2.0, 30.0, 60),
    ]
    assert_rows_equal(run("topic_throughput", topic_records=log), expected)


def test_replay_seeks_by_offset_not_record_count(run):
    result_df = run(
        "topic_seek_replay",
        topic_records=records(*[("t", 0, n) for n in (10, 59, 110, 158)]),
    )
    expected = [
        *(("head", n, 110) for n in (110, 158)),
        *(("tail", n, 59) for n in (59, 110, 158)),
    ]
    assert_rows_equal(result_df.select("whence", "offset_no", "start_offset"), expected)


def test_home_timeline_merges_latest_followee_posts(run):
    posts = [post(n, user_id=n % 3, text="hi") for n in range(45)]
    edges = [{"follower_id": 0, "followee_id": followee} for followee in (1, 2, 2)]
    expected_ids = [n for n in range(15, 45) if n % 3]
    expected = [
        (0, position, n, n % 3, "hi")
        for position, n in enumerate(expected_ids, start=1)
    ]
    assert_rows_equal(run("home_timelines", posts=posts, follow_edges=edges), expected)


def test_only_missing_screen_names_are_filled_from_accounts(run):
    posts = [
        post(1, screen_name="Own", text="plain", retweeted_user_id=2),
        post(
            2,
            screen_name="",
            retweeted_user_id=2,
            retweeted_status={"screen_name": "Kept"},
        ),
        post(
            3,
            screen_name="Own",
            retweeted_user_id=2,
            retweeted_status={"text": "whole"},
        ),
        post(4, user_id=9, retweeted_status={"screen_name": "", "text": "whole"}),
    ]
    expected = [
        (1, "Own", None, "plain"),
        (2, "Ann", "Kept", None),
        (3, "Own", "Bo", "RT @Bo: whole"),
        (4, None, None, "RT @: whole"),
    ]
    assert_rows_equal(
        run("resolve_screen_names", posts=posts).drop("received_at"), expected
    )


def test_reused_screen_name_starts_new_validity_period(run):
    names = ["Ann", "", "Ann", "ann", "Ann"]
    posts = [
        post(n, at(min(n, 3)), screen_name=name) for n, name in enumerate(names)
    ] * 2
    expected = [
        (1, 1, "Ann", None, at(0), at(3), 2),
        (1, 2, "ann", "Ann", at(3), at(3), 1),
        (1, 3, "Ann", "ann", at(3), None, 1),
    ]
    assert_rows_equal(run("screen_name_history", posts=posts), expected)


def test_render_posts_supports_timestamp_prefix(run):
    posts = [
        post(1, screen_name="Ann", text="hi"),
        post(2, screen_name="Bo", text="hi", created_at=""),
    ]
    result_df = run(
        "render_posts", {"stamp": "date_time", "zone": "Asia/Tokyo"}, posts=posts
    )
    assert_rows_equal(
        result_df.select("default_text"), [["2024-03-09 09:00:00 Ann hi"], ["Bo hi"]]
    )


def test_cycles_and_rejected_readings_are_saved_as_tables(spark, run, tmp_path):
    hierarchy = {"a": ["b"], "b": ["c"], "c": ["b"], "d": ["d"]}
    sensors = [
        {"sensor_name": name, "parents": parents} for name, parents in hierarchy.items()
    ]
    readings = [
        {"sensor_name": "a", "recorded_at": at(0), "reading": x}
        for x in (-2.0, -1.0, 0.0)
    ]
    for name in ("sensor_rollup", "metric_histogram"):
        run(
            name,
            {"out_dir": f"{tmp_path}/out"},
            sensors=sensors,
            sensor_readings=readings,
        )
    cyclic_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/out/{table}").drop("load")
        for table in ("cyclic_sensors", "rejected_readings")
    )
    assert_rows_equal(cyclic_df, [["b"], ["c"], ["d"]])
    assert_rows_equal(rejected_df, [("a", "linear", 2)])
