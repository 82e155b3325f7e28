"""End-to-end CLI tests using realistic file layouts."""

import json
import os
import re

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    configured,
    format_created_at,
    expected_rows,
    create_input_df,
    post,
    read_text,
    write_tables,
)
from trendstream import cli
from trendstream.plans.streams import queries
from trendstream.sources.avro import write_avro
from trendstream.sources.topics import LogTopic
from trendstream.stores.trend_store import TrendStore


@pytest.fixture
def run(spark, tmp_path, tiny_dir):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and ``DATA`` to ``tiny_dir``."""

    def run_command(command: str) -> None:
        argv = [
            arg.replace("~", str(tmp_path)).replace("DATA", tiny_dir)
            for arg in command.split()
        ]
        cli.main(argv, spark)

    return run_command


def write_feed_file(tmp_path, name: str, minute: int, *texts: str) -> None:
    """Write a feed file with synthetic posts, a keep-alive and an intentionally malformed line."""
    lines = [
        json.dumps({"text": text, "user": {"screen_name": "Ann"}}) for text in texts
    ]
    path = tmp_path / "feed" / name
    path.parent.mkdir(exist_ok=True)
    path.write_text("\r\n".join([*lines, "", "{bad"]))
    os.utime(path, (at(minutes=minute).timestamp(),) * 2)


def test_run_ingests_new_feed_files(spark, tmp_path, run):
    command = "run --feed ~/feed --topics ~/topics --store ~/store --progress ~/place --watch cat"
    write_feed_file(tmp_path, "first", 1, "The cat", "RT cat")
    run(command)
    write_feed_file(tmp_path, "second", 61, "cat")
    run(command)
    run("write-logs --store ~/store --out ~/logs --final")
    run("read-logs --logs ~/logs --out ~/loaded")

    store = TrendStore(spark, str(tmp_path / "store"))
    series_df = store.series.read()
    assert_rows_equal(series_df.select("term").distinct(), [["cat"], ["Ann"]])
    (keyword_row,) = series_df.filter("report = 'keywords'").collect()
    assert keyword_row.points == [(at(hours=1), 2), (at(hours=2), 1)]
    assert store.quarantine.read().count() == 2
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "loaded/series")).select(series_df.columns),
        series_df,
    )


def test_write_logs_includes_only_finalized_snapshots_and_all_keywords(
    spark, tmp_path, run
):
    keywords = "q r s t u v w x"
    for name, minute in {"first": 1, "second": 21, "third": 61}.items():
        write_feed_file(tmp_path, name, minute, keywords)
        run(
            "run --feed ~/feed --topics ~/topics --store ~/store --progress ~/place "
            f"--watch {keywords} --set words.size=1 words.every=30m"
        )
        run("write-logs --store ~/store --out ~/logs")
    run("read-logs --logs ~/logs --out ~/loaded")

    logged_df = spark.read.parquet(str(tmp_path / "loaded/history"))
    snapshots_df = TrendStore(spark, str(tmp_path / "store")).history.snapshots()
    assert_rows_equal(
        logged_df.select(snapshots_df.columns),
        snapshots_df.filter(snapshots_df.report_time <= at(hours=1)),
    )
    words_df = logged_df.filter("report = 'words'").select("report_time", "count")
    assert_rows_equal(words_df, [(at(minutes=30), 2), (at(hours=1), 2)])
    assert logged_df.filter("report = 'keywords'").count() == 8


def test_keyword_report_does_not_truncate_long_watch_list(spark, tmp_path, run):
    write_tables(tmp_path, posts=[post(1, text="a b c d e f g h")])
    run("report keywords --data ~ --store ~/store --watch a b c d e f g h")
    assert TrendStore(spark, str(tmp_path / "store")).history.snapshots().count() == 8


def test_publish_feed_preserves_event_times_and_line_numbers(spark, tmp_path, run):
    lines = [
        json.dumps({"created_at": format_created_at(at(n))}) for n in range(1, 101)
    ]
    # Inject two malformed lines and a keep-alive.
    lines[2], lines[40], lines[89] = "{bad", "", "{worse"
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/day").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        run(
            "publish-feed --feed ~/feed --by-creation --topics ~ --store ~/store --progress ~/place"
        )
    quarantined_rows = (
        TrendStore(spark, str(tmp_path / "store")).quarantine.read().collect()
    )
    assert sorted(row.origin.rpartition("/feed/")[2] for row in quarantined_rows) == [
        "day/3",
        "day/90",
    ]
    times_df = LogTopic(spark, str(tmp_path), "posts").read().select("record_time")
    assert_rows_equal(
        times_df, [[at(n)] for n in range(1, 101) if n not in (3, 41, 90)]
    )


def test_post_log_filters_by_author_and_max_id(tmp_path, run):
    write_tables(
        tmp_path, posts=[post(n, user_id=n % 2, text=f"text-{n}") for n in range(6)]
    )
    run("post-log --data ~ --out ~/out --authors 1 --max-id 4")
    assert re.findall(r"text-\d", read_text(tmp_path / "out")) == ["text-3", "text-1"]


def test_json_export_supports_sampling_and_limit(spark, tmp_path, run):
    write_avro(spark.range(1000), str(tmp_path / "avro"))
    run("to-jsonl ~/avro ~/sample --fraction 0.1")
    run("to-jsonl ~/avro ~/capped --limit 7")
    assert 50 < read_text(tmp_path / "sample").count("\n") < 150
    assert read_text(tmp_path / "capped").count("\n") == 7


def test_pipeline_stages_can_run_separately(spark, tmp_path, run):
    write_feed_file(tmp_path, "first", 1, "swamp")
    run(
        "publish-feed --feed ~/feed --topics ~/topics --store ~/store --progress ~/feed-progress"
    )
    run(
        "analyse --topics ~/topics --word-lists DATA/word_lists.parquet --store ~/store "
        "--progress ~/progress --terms-only"
    )
    store = TrendStore(spark, str(tmp_path / "store"))
    assert_rows_equal(
        store.terms.read().select("report"), [["words"], ["keywords"], ["participants"]]
    )
    assert store.history.snapshots().isEmpty()


@pytest.mark.parametrize(
    ("bounds", "minutes"),
    [
        ("--start head+1", [2]),
        ("--end tail-1", [1]),
        ("--start 0 --end 2024-03-09T00:02", [1]),
    ],
)
def test_replay_respects_start_and_end_positions(spark, tmp_path, run, bounds, minutes):
    rows = [
        {"partition_id": 0, "offset_no": n, "record_time": at(minutes=n + 1)}
        for n in (0, 1)
    ]
    LogTopic(spark, str(tmp_path), "posts").mirror(
        create_input_df(spark, "topic_records", rows), "batch"
    )
    run(f"replay --topics ~ {bounds} --save ~/replayed")
    replayed_rows = spark.read.parquet(str(tmp_path / "replayed")).collect()
    assert [row.record_time.minute for row in replayed_rows] == minutes


def test_report_accepts_lookback_interval_and_size(spark, tmp_path, run):
    run("report hashtags --data DATA --store ~/store --lookback 2d --every 1d --size 2")
    snapshots = TrendStore(spark, str(tmp_path / "store")).history.snapshots().collect()
    assert {(row.report_time.hour, row.rank) for row in snapshots} == {(0, 1), (0, 2)}


def test_unknown_stop_word_list_raises(run):
    with pytest.raises(LookupError, match="xx"):
        run("backfill --data DATA --store ~/store --stop-lists en xx")


@pytest.mark.parametrize(
    ("job", "query"),
    [
        ("keyword-counts", queries.stream_keyword_counts),
        ("sessions", queries.stream_idle_periods),
    ],
)
def test_follow_streams_all_available_data(spark, tmp_path, tiny_dir, run, job, query):
    run(f"follow {job} --data DATA --out ~/kept --progress ~/progress --save ~/result")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")), expected_rows(query, tiny_dir)
    )


def test_term_tables_are_loaded_queried_and_compacted(run, capsys):
    for _ in range(2):
        run("backfill --data DATA --store ~/store --days 2024-03-09")
    run("compact --store ~/store")
    run("as-of --store ~/store --time 2024-03-09T20:00")
    assert "participants" in capsys.readouterr().out
    run("retired --store ~/store")
    assert (
        "terms/report=words/term_date=2024-03-09/load=2024-03-09"
        in capsys.readouterr().out
    )


def test_legacy_archive_files_are_imported_and_exported(tmp_path, run):
    (tmp_path / "old").mkdir()
    (tmp_path / "old/Gone").write_text("2 second\n1 first\n")
    run(
        "archive timelines --data DATA --archives ~/archives --import-from ~/old --export-to ~/new "
        "--zone Asia/Tokyo --iso --expand-links s.example"
    )
    assert read_text(tmp_path / "new/archive=Gone") == "1 first\n2 second\n"
    assert "+09:00 <" in read_text(tmp_path / "new")


def test_json_lines_round_trip_through_avro(tmp_path, run, capsys):
    write_feed_file(tmp_path, "first", 1, "é")
    run("to-avro ~/feed ~/avro/one --quarantine ~/held")
    run("to-jsonl ~/avro/#LATEST ~/json")
    assert json.loads(read_text(tmp_path / "json")) == {
        "text": "é",
        "user": {"screen_name": "Ann"},
    }
    run("inventory ~/avro --depth 1")
    assert "one" in capsys.readouterr().out
    run("schema ~/avro/one")
    assert "screen_name: string" in capsys.readouterr().out


def test_query_runs_by_name(spark, tmp_path, run):
    run("query follow_counts --data DATA --save ~/result")
    run("follow-lists --data DATA --out ~/lists --directions following")
    counts_df = (
        spark.read.parquet(str(tmp_path / "result"))
        .dropna()
        .select("user_id", "followees")
    )
    totals_df = spark.read.parquet(
        str(tmp_path / "lists/follow_lists/run-000001/totals")
    )
    assert_rows_equal(totals_df.select("user_id", "total"), counts_df)
