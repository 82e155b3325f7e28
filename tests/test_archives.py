"""Tests for archive lines, the archive store, post logs and timelines."""

from itertools import groupby

import pytest

from tests.support import (
    Stopped,
    assert_rows_equal,
    at,
    configured,
    format_created_at,
    create_input_df,
    post,
    read_text,
    stop_at_commit,
    write_tables,
)
from trendstream.operators import archives, timelines
from trendstream.operators.redirects import build_redirect_paths
from trendstream.plans.archives.queries import archive_favorites, export_post_log
from trendstream.stores.archives import ArchiveStore, load_entries, read_archive_files
from trendstream.stores.quarantine import Quarantine


@pytest.fixture
def entries(spark):
    return lambda *rows: spark.createDataFrame(
        rows, "archive string, item_id bigint, rest string"
    )


@pytest.fixture
def store(spark, tmp_path):
    return ArchiveStore(spark, str(tmp_path / "store"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "quarantine"))


def test_archive_files_are_loaded_and_invalid_lines_quarantined(
    spark, tmp_path, quarantine
):
    archive_dir = tmp_path / "old files"
    archive_dir.mkdir()
    # Synthetic lines that are intentionally invalid.
    invalid_lines = ["x1 a", "12", "12\ta", "9223372036854775808 a", "+1 a"]
    duplicates = [f"7 version {version}" for version in range(400)]
    (archive_dir / "A+n n%").write_text(
        "\n".join([*duplicates, " 008  padded\t", *invalid_lines])
    )
    (archive_dir / "wide").write_text("-9223372036854775808 least")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded_df = load_entries(
            read_archive_files(spark, str(archive_dir)), quarantine
        )
        expected = [("A+n n%", 7, "version 399"), ("A+n n%", 8, " padded")]
        assert_rows_equal(loaded_df, [*expected, ("wide", -(2**63), "least")])
    assert_rows_equal(
        quarantine.read().select("raw"), [[line.encode()] for line in invalid_lines]
    )


def test_missing_archive_directory_returns_no_entries(spark, tmp_path, quarantine):
    assert load_entries(
        read_archive_files(spark, str(tmp_path / "none")), quarantine
    ).isEmpty()


def test_line_header_requires_valid_utc_timestamp_and_name(entries):
    cases = {
        "2024-03-09 00:00:07 UTC <Ann>  a > b": (at(7), "Ann", " a > b"),
        "2024-03-09T00:00:07+00:00 <>": (at(7), "", ""),
        "2024-02-30 00:00:07 UTC <Ann> a": (None, None, None),
        "2024-03-09 00:00:07 EST <Ann> a": (None, None, None),
        "2024-03-09 00:00:07 UTC Ann": (None, None, None),
    }
    parsed_df = archives.with_line_fields(entries(*[("a", 1, rest) for rest in cases]))
    assert {row.rest: row[3:] for row in parsed_df.collect()} == cases


def test_upsert_prefers_incoming_then_stored_then_imported(store, entries):
    store.upsert(entries(("a", 1, "stored"), ("a", 2, "stored")))
    imported_df = entries(*[("a", item_id, "imported") for item_id in (1, 2, 3)])
    with stop_at_commit(), pytest.raises(Stopped):
        store.upsert(entries(("a", 1, "incoming")), imported_df)
    assert store.entries().count() == 2
    for _ in range(2):
        store.upsert(entries(("a", 1, "incoming")), imported_df)
    assert_rows_equal(
        store.entries(),
        [("a", 1, "incoming"), ("a", 2, "stored"), ("a", 3, "imported")],
    )


def test_upsert_rewrites_only_affected_partitions(store, entries, tmp_path):
    old_id, recent_id = 5 << 54, 6 << 54
    store.upsert(entries(("a", old_id, "old"), ("a", recent_id, "recent")))
    files_before = set(store.lines().inputFiles())
    store.upsert(entries(("a", recent_id + 1, "new")))

    (unchanged_file,) = files_before & set(store.lines().inputFiles())
    assert "id_range=5" in unchanged_file
    store.export(str(tmp_path / "export"))
    assert read_text(tmp_path / "export").split()[1::2] == ["old", "recent", "new"]


def test_store_preserves_special_characters(store, entries):
    rows = [
        ("a\tb/%+é\n", 2**63 - 1, "<x\ny> 100%"),
        ("", -1, "\r\ttrailing "),
        ("﻿", 1, ""),
    ]
    store.upsert(entries(*rows))
    store.upsert(entries())
    assert_rows_equal(store.entries(), rows)


@pytest.mark.usefixtures("many_slices")
def test_archives_are_saved_in_ascending_id_order(
    spark, store, entries, tmp_path, quarantine
):
    rows = [("hot:one", item_id, "text") for item_id in range(200, 0, -1)] + [
        ("cold", 5, "text")
    ]
    store.upsert(entries(*rows))
    store.export(str(tmp_path / "export"))

    lines = [f"{item_id} text" for item_id in range(1, 201)]
    stored_lines = ["cold\t5 text", *(f"hot%3Aone\t{line}" for line in lines)]
    assert read_text(tmp_path / "store").splitlines() == stored_lines
    assert read_text(tmp_path / "export/archive=hot%3Aone").splitlines() == lines
    assert len(list(tmp_path.glob("export/archive=hot*/part-*"))) > 1
    assert_rows_equal(
        load_entries(read_archive_files(spark, str(tmp_path / "export")), quarantine),
        rows,
    )


def test_line_style_sets_timezone_date_format_and_link_expansion(spark):
    original = {"screen_name": "", "text": " see\nhttp://s.example/1 "}
    retweet = post(7, text="cut", retweeted_user_id=2, retweeted_status=original)
    posts_df = create_input_df(spark, "posts", [retweet])
    accounts = [
        {"user_id": 1, "screen_name": "Ann"},
        {"user_id": 2, "screen_name": "Bo"},
    ]
    redirect = {"url": "http://s.example/1", "target_url": "http://long.example/$1"}
    paths_df = build_redirect_paths(create_input_df(spark, "redirects", [redirect]))
    style = archives.LineStyle("Europe/Paris", iso_dates=True, link_paths=paths_df)
    assert_rows_equal(
        archives.timeline_entries(
            posts_df, create_input_df(spark, "accounts", accounts), style
        ),
        [
            (
                "Ann",
                7,
                r"2024-03-09T01:00:00+01:00 <Ann> RT @Bo:  see\nhttp://long.example/$1",
            )
        ],
    )


def test_message_deduplication_prefers_valid_sent_copy(spark):
    # Synthetic direct messages.
    messages = [
        (1, "received", "in"),
        (1, "sent", "out"),
        (2, "received", "in"),
        (2, "sent", None),
    ]
    common_fields = {"owner_name": "Ann", "created_at": format_created_at(at(0))}
    rows = [
        common_fields | {"message_id": message_id, "box": box, "text": text}
        for message_id, box, text in [*messages, (3, "drafts", "unsent")]
    ]
    assert_rows_equal(
        archives.message_entries(create_input_df(spark, "direct_messages", rows)).drop(
            "archive"
        ),
        [
            (1, "2024-03-09 00:00:00 UTC <> @ out"),
            (2, "2024-03-09 00:00:00 UTC <> @ in"),
        ],
    )


def test_post_log_can_be_partitioned_by_author(spark, tiny_dir, tmp_path):
    log_rows = export_post_log(
        spark, tiny_dir, out_dir=str(tmp_path), by_author=True
    ).collect()
    top_author_id = max(log_rows, key=lambda row: row.position).user_id
    author_entries = sorted(
        (row.position, row.entry) for row in log_rows if row.user_id == top_author_id
    )
    log_text = read_text(tmp_path / f"post_log/run-000001/logs/user_id={top_author_id}")
    assert log_text == "".join(f"{entry}\n\n\n" for _, entry in author_entries)


def test_merge_stats_grand_total_is_zero_for_empty_input(entries):
    assert_rows_equal(
        archives.compute_merge_stats(entries(), entries()), [(None, 0, 0, 0)]
    )


def test_cursor_pagination_returns_next_page(spark):
    posts_df = create_input_df(spark, "posts", [post(3 * n) for n in range(8)])
    columns = ["post_id", "position", "next_max_id"]
    cursor = None
    pages_df = timelines.paginate_timelines(posts_df, size=3)
    for page_no in (1, 2, 3):
        page_df = timelines.get_timeline_page(posts_df, size=3, max_id=cursor).select(
            columns
        )
        assert_rows_equal(
            page_df, pages_df.filter(pages_df.page_no == page_no).select(columns)
        )
        cursor = page_df.first().next_max_id
    assert timelines.get_timeline_page(posts_df, size=3, max_id=cursor).isEmpty()


def test_mention_matches_each_account_with_same_name_once(spark):
    texts = [
        "@ann @ANN",
        "mail@ann",
        None,
        "@Bo and @ann_",
        "hello @Ann!",
        "@nobody @ann",
    ]
    posts_df = create_input_df(
        spark, "posts", [post(n, text=text) for n, text in enumerate(texts)]
    )
    accounts = [
        {"user_id": n, "screen_name": name}
        for n, name in enumerate(["Ann", "aNN", "bo"])
    ]
    pages_df = timelines.build_mention_timelines(
        posts_df, create_input_df(spark, "accounts", accounts), size=3
    )
    ann_rows = [
        (user_id, *item) for user_id in (0, 1) for item in enumerate([0, 4, 5], start=1)
    ]
    assert_rows_equal(
        pages_df.select("mentioned_id", "position", "post_id"), [*ann_rows, (2, 1, 3)]
    )


def test_search_requires_whole_token_match_for_every_term(spark):
    texts = [
        "Drain the swamp",
        "swamp\xa0DRAIN drain",
        "drain swamp,",
        "swamp",
        None,
        "",
    ]
    posts_df = create_input_df(
        spark, "posts", [post(n, text=text) for n, text in enumerate(texts)]
    )
    searches = ["swamp Drain", "swamp Drain", "swamp", "absent", " ", None]
    searches_df = spark.createDataFrame(
        [[search] for search in searches], "search string"
    )
    assert_rows_equal(
        timelines.build_search_timelines(posts_df, searches_df, size=2).select(
            "search", "post_id"
        ),
        [("swamp Drain", 0), ("swamp Drain", 1), ("swamp", 1), ("swamp", 3)],
    )


@pytest.mark.usefixtures("many_slices")
def test_post_log_is_written_newest_first_with_blank_line_separators(
    spark, tiny_dir, tmp_path
):
    log_rows = (
        export_post_log(spark, tiny_dir, out_dir=str(tmp_path))
        .sort("user_id", "position")
        .collect()
    )
    log_text = read_text(tmp_path / "post_log/run-000001/logs")
    assert log_text == "".join(f"{row.entry}\n\n\n" for row in log_rows)
    index = spark.read.parquet(str(tmp_path / "post_log/run-000001/index")).collect()
    logs_by_user = {
        user_id: log_text.encode()[start : start + size].decode()
        for user_id, start, size in index
    }
    assert logs_by_user == {
        user_id: "".join(f"{row.entry}\n\n\n" for row in user_rows)
        for user_id, user_rows in groupby(log_rows, lambda row: row.user_id)
    }


def test_archive_favorites_merges_incrementally_and_writes_stats(spark, tmp_path):
    tables = {
        "posts": [post(n, text="hi", screen_name="Bo") for n in (1, 2)],
        "accounts": [{"user_id": 5, "screen_name": "Ann"}],
    }
    for favorited_id in (1, 2):
        favorites = [
            {"user_id": user_id, "post_id": post_id}
            for user_id in (5, 5, 6)
            for post_id in (favorited_id, 9)
        ]
        tables_dir = write_tables(tmp_path, favorites=favorites, **tables)
        lines_df = archive_favorites(spark, tables_dir, out_dir=f"{tables_dir}/out")
    assert_rows_equal(
        lines_df,
        [("Ann-favorites", n, f"{n} 2024-03-09 00:00:00 UTC <Bo> hi") for n in (1, 2)],
    )
    stats_df = spark.read.parquet(
        f"{tables_dir}/out/favorites_stats/load=edition-00000002"
    )
    assert_rows_equal(stats_df, [("Ann-favorites", 2, 1, 1), (None, 2, 1, 1)])
