"""Streaming jobs produce the same result regardless of batch boundaries and restarts."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from pathlib import Path
from time import monotonic, sleep

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, xxhash64

from tests import plain
from tests.support import (
    assert_rows_equal,
    at,
    format_created_at,
    expected_rows,
    create_input_df,
    create_occurrences_df,
    replay,
    fetch_sql_rows,
    stop_at_commit,
    read_table_rows,
)
from trendstream.functions.times import DAY, MINUTE, SECOND
from trendstream.operators.word_lists import Vocabulary, create_word_table
from trendstream.plans.streams import queries
from trendstream.reports import STANDARD_REPORTS, Report
from trendstream.sources.tables import read_table, read_vocabulary, stream_table
from trendstream.sources.topics import LogTopic
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.trend_store import TrendStore
from trendstream.streaming.batches import await_all, for_each_batch
from trendstream.streaming.counts import KeywordCounts, SlidingCounts
from trendstream.streaming.current_posts import CurrentPosts
from trendstream.streaming.feed import publish_feed
from trendstream.streaming.reader_group import ConsumerGroup
from trendstream.streaming.relay import Relay
from trendstream.streaming.samples import SensorSamples
from trendstream.streaming.sessions import ConnectionSessions
from trendstream.streaming.trends import (
    analyse_topic,
    stream_topic_terms,
    keep_report,
    store_terms,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


@pytest.fixture
def post_records(spark, tiny_dir):
    return read_table(spark, tiny_dir, "topic_records").filter("topic = 'posts'")


def with_crash_after_commit(start_job):
    """Wrap a job so that it crashes after every commit and restarts until it completes."""

    def run_with_restarts(*args):
        for _ in range(12):
            with stop_at_commit(after=True):
                query = start_job(*args)
                try:
                    query.awaitTermination()
                    return query
                except StreamingQueryException as exc:
                    assert "Stopped" in str(exc)
        pytest.fail("the job keeps committing the same batch")

    return run_with_restarts


def messages(spark, *payloads: dict):
    """Build records for the posts topic from JSON payloads, timestamped one second apart."""
    rows = [
        {
            "offset_no": offset,
            "record_time": at(offset),
            "record_value": json.dumps(payload).encode(),
        }
        for offset, payload in enumerate(payloads)
    ]
    return create_input_df(
        spark,
        "topic_records",
        [r | {"topic": "posts", "partition_id": 0} for r in rows],
    )


def test_feed_to_topic_query(spark, data_dir, folder):
    lines = [
        row["line"]
        for row in read_table_rows(data_dir, "feed_lines")
        if row["line"].strip()
    ]
    escape_overheads = [
        sum(11 if c > "\uffff" else 5 for c in line if c > "\x7f") for line in lines
    ]
    within_limit = [
        line
        for line, overhead in zip(lines, escape_overheads)
        if len(line) + overhead + 34 <= 1_048_576
    ]
    accepted = [
        value for value in map(plain.message, within_limit) if value is not None
    ]
    queries.feed_to_topic(spark, data_dir, out_dir=folder)
    records = queries.feed_to_topic(spark, data_dir, out_dir=folder).collect()

    assert all(row.message.isascii() for row in records)
    assert len({(row.partition_id, row.offset_no) for row in records}) == len(records)
    assert_rows_equal(
        [(*row[:2], json.dumps(json.loads(row.message)), *row[3:5]) for row in records],
        [("posts", None, json.dumps(v), v.get("id"), v.get("text")) for v in accepted],
    )
    quarantined = Quarantine(spark, f"{folder}/quarantine").read().collect()
    assert Counter(row.reason for row in quarantined) == Counter(
        too_large=len(lines) - len(within_limit),
        malformed_json=len(within_limit) - len(accepted),
    )


def test_publish_feed_recovers_from_crashes(spark, folder, progress):
    texts = ['{"id":1}', "{bad", '{"id":1}', "", '{"id":22}', '{"id":3}', '{"é":3}']
    rows = [
        {"line_id": n, "received_at": at(n), "line": text}
        for n, text in enumerate(texts)
    ]
    topic = LogTopic(spark, folder, "t", partitions=1)
    quarantine = Quarantine(spark, f"{folder}/q")
    job = partial(
        publish_feed,
        topic=topic,
        quarantine=quarantine,
        progress=progress,
        max_bytes=42,
    )
    replay(
        create_input_df(spark, "feed_lines", rows),
        "line_id",
        with_crash_after_commit(job),
        2,
    )
    assert_rows_equal(
        topic.read().select("offset_no", "record_time"),
        [(0, at(0)), (1, at(2)), (2, at(5))],
    )
    assert_rows_equal(
        quarantine.read().select("reason"), [["malformed_json"], *[["too_large"]] * 2]
    )


def test_reports_handle_crashes_and_out_of_order_input(
    spark, tiny_dir, post_records, folder, progress
):
    store = TrendStore(spark, folder)
    vocabulary = read_vocabulary(spark, tiny_dir)

    def analyse(records):
        terms_query = with_crash_after_commit(store_terms)(
            records, vocabulary, store, f"{progress}/terms"
        )
        for report in STANDARD_REPORTS:
            with_crash_after_commit(keep_report)(
                store, report, f"{progress}/{report.name}"
            )
        return terms_query

    replay(post_records, xxhash64("offset_no"), analyse, 2)
    assert_rows_equal(
        store.history.snapshots(), expected_rows(queries.topic_to_reports, tiny_dir)
    )
    assert_rows_equal(
        store.terms.read().groupBy("report", "batch_time", "term").count(),
        expected_rows(queries.topic_to_term_tables, tiny_dir),
    )


def test_reports_ignore_compacted_copies_and_backfills(spark, folder, progress):
    store = TrendStore(spark, folder)
    empty_words = create_word_table(spark, [])
    report = Report("words", lookback=DAY, every=DAY)

    def analyse(records):
        terms_query = store_terms(
            records, Vocabulary(empty_words, empty_words), store, f"{progress}/terms"
        )
        terms_query.awaitTermination()
        store.terms.compact([at(0).date()])
        return keep_report(store, report, f"{progress}/report")

    backfilled = create_occurrences_df(spark, [(at(0), "old")]).withColumn(
        "report", lit("words")
    )
    store.terms.load(backfilled, "2024-03-09")
    replay(messages(spark, {"text": "new"}, {"text": "new"}), "offset_no", analyse, 2)
    assert_rows_equal(store.history.snapshots(), [("words", at(days=1), 1, "new", 2)])


def test_analyse_topic_updates_reports_as_records_arrive(spark, folder, progress):
    topic = LogTopic(spark, folder, "posts")
    store = TrendStore(spark, folder)
    vocabulary = Vocabulary(create_word_table(spark, []), create_word_table(spark, []))
    report = Report("words", lookback=2 * SECOND, every=2 * SECOND)
    records = messages(spark, {"text": "a"}, {"text": "b b"})

    def wait_for_ranking(*expected: tuple) -> None:
        deadline = monotonic() + 120
        while sorted(
            store.history.snapshots().select("rank", "term").collect()
        ) != list(expected):
            assert monotonic() < deadline and not future.done()
            sleep(0.5)

    with ThreadPoolExecutor() as pool:
        stream = topic.stream(progress)
        future = pool.submit(
            analyse_topic, stream, vocabulary, store, progress, SECOND, [report]
        )
        try:
            topic.mirror(records.filter("offset_no = 0"), "first")
            wait_for_ranking((1, "a"))
            topic.mirror(records.filter("offset_no = 1"), "second")
            wait_for_ranking((1, "b"), (2, "a"))
        finally:
            for query in spark.streams.active:
                query.stop()


def test_await_all_stops_other_queries_on_first_failure(spark, tiny_dir, progress):
    def fail_batch(batch, label):
        raise ValueError("made to fail")

    accounts = stream_table(spark, tiny_dir, "accounts")
    healthy_query = for_each_batch(
        accounts, lambda batch, label: None, f"{progress}/a", SECOND
    )
    with pytest.raises(StreamingQueryException, match="made to fail"):
        await_all(
            [
                healthy_query,
                for_each_batch(accounts, fail_batch, f"{progress}/b", SECOND),
            ]
        )
    assert not healthy_query.isActive


def test_stream_topic_terms_skips_only_initial_backlog(spark, folder, progress):
    topic = LogTopic(spark, folder, "posts")
    store = TrendStore(spark, folder)
    vocabulary = Vocabulary(create_word_table(spark, []), create_word_table(spark, []))
    records = messages(spark, {"text": "backlog"}, {"limit": {}}, {"text": "live"})
    start_time = datetime.now()
    for offset in range(3):
        topic.mirror(records.filter(col("offset_no") == offset), f"batch-{offset}")
        stream_topic_terms(topic, vocabulary, store, progress, interval=None)

    (row,) = store.terms.read().collect()
    assert row.term == "live" and start_time <= row.batch_time <= datetime.now()
    assert len(store.terms.folders()) == 1
    assert store.history.snapshots().count() == 6


def test_consumer_group_commits_only_delivered_offsets(
    spark, tiny_dir, post_records, folder, progress
):
    group = ConsumerGroup(spark, folder, "trends")
    initial_offsets = read_table(spark, tiny_dir, "consumer_marks")

    def job(stream):
        delivered = group.delivered.read().select("partition_id", "offset_no")
        assert (
            group.marks.read().join(delivered, delivered.columns, "left_anti").isEmpty()
        )
        return group.resume(stream, post_records, initial_offsets, "earliest", progress)

    replay(post_records, "record_time", with_crash_after_commit(job), 2)
    both_policies = expected_rows(queries.resume_from_marks, tiny_dir)
    delivered = group.delivered.read().drop("topic", "record_key")
    assert_rows_equal(
        delivered, [row[1:] for row in both_policies if row[0] == "earliest"]
    )
    committed = group.marks.read().groupBy("partition_id").max("offset_no")
    assert_rows_equal(committed, delivered.groupBy("partition_id").max("offset_no"))


def test_sliding_counts_handle_crashes_and_out_of_order_input(
    spark, tiny_dir, folder, progress
):
    table = SlidingCounts(spark, folder)
    job = with_crash_after_commit(partial(table.follow, progress=progress))
    replay(read_table(spark, tiny_dir, "posts"), xxhash64("post_id"), job)
    assert_rows_equal(
        table.result(), expected_rows(queries.stream_sliding_counts, tiny_dir)
    )


def test_keyword_counts_detect_redelivered_posts_across_batches(
    spark, folder, progress
):
    payload = {"created_at": format_created_at(at(0)), "text": "Swamp swamp"}
    records = messages(
        spark, payload | {"id": 1}, payload, payload | {"id": 2}, payload | {"id": 1}
    )
    table = KeywordCounts(spark, folder, create_word_table(spark, ["swamp"]))
    replay(
        records,
        "offset_no",
        with_crash_after_commit(partial(table.follow, progress=progress)),
        2,
    )
    assert_rows_equal(table.result(), [(at(0), "swamp", 8, 2)])


def test_delete_notices_apply_regardless_of_arrival_order(spark, folder, progress):
    def make_delete_notice(post_id):
        return {"delete": {"status": {"id": post_id}}}

    records = messages(
        spark,
        *[make_delete_notice(1), {"id": 2, "text": "gone"}, {"id": 3, "text": "old"}],
        *[
            {"id": 1, "text": "gone"},
            {"id": 3, "text": "new"} | make_delete_notice(2),
            {"id": 3, "text": ""},
        ],
    )
    table = CurrentPosts(spark, folder, fold_after=2)
    replay(
        records,
        -col("offset_no"),
        with_crash_after_commit(partial(table.follow, progress=progress)),
    )
    assert_rows_equal(table.result(), [(3, 2, at(2), at(4), None, "new")])


def test_late_lines_extend_and_merge_sessions(spark, tiny_dir, folder, progress):
    table = ConnectionSessions(spark, folder)
    job = with_crash_after_commit(partial(table.follow, progress=progress))
    replay(read_table(spark, tiny_dir, "feed_lines"), xxhash64("line_id"), job)
    assert_rows_equal(
        table.result(), expected_rows(queries.stream_idle_periods, tiny_dir)
    )


@pytest.mark.usefixtures("many_slices")
def test_open_samples_recover_from_crashes(spark, folder, progress):
    times = [5, 34, 35, 36, 37, 38, 39, 70, 130]
    base_row = {"client_id": 1, "sensor_name": "s", "reading": 1.0}
    rows = [base_row | {"reading_id": time, "recorded_at": at(time)} for time in times]
    table = SensorSamples(spark, folder, max_count=3)
    job = with_crash_after_commit(partial(table.follow, progress=progress))
    replay(create_input_df(spark, "sensor_readings", rows), "recorded_at", job)
    assert_rows_equal(
        table.result().select("sample_no", "opened_at", "count", "live"),
        [
            (1, at(5), 2, False),
            (2, at(35), 3, False),
            (3, at(38), 2, False),
            (4, at(70), 1, False),
            (5, at(130), 1, True),
        ],
    )


def reference_relayed_rows(data_dir: str) -> list[tuple]:
    watermarks, relayed = {}, []
    lines = fetch_sql_rows(data_dir, "SELECT * EXCLUDE (message) FROM feed")
    for line_id, connection_id, received_at, line in sorted(lines):
        watermark = watermarks.setdefault(connection_id, received_at - 10 * MINUTE)
        post = plain.message(line) or {}
        event_time = plain.created_at(post.get("created_at"))
        if post.get("text") is not None and event_time and event_time > watermark:
            watermarks[connection_id] = event_time
            text = plain.decode_entities(post["text"].replace("\n", " "), numeric=False)
            if not text.startswith("@"):
                screen_name = (post.get("user") or {}).get("screen_name")
                relayed.append(
                    (
                        line_id,
                        connection_id,
                        post.get("id"),
                        event_time,
                        screen_name,
                        text,
                    )
                )
    return relayed


def test_relay_new_posts_query(spark, data_dir):
    assert_rows_equal(
        queries.relay_new_posts(spark, data_dir), reference_relayed_rows(data_dir)
    )


def test_relay_watermarks_recover_from_crashes(spark, tiny_dir, folder, progress):
    relay = Relay(spark, folder)
    job = with_crash_after_commit(partial(relay.follow, progress=progress))
    replay(read_table(spark, tiny_dir, "feed_lines"), "line_id", job, 2)
    assert_rows_equal(relay.result(), reference_relayed_rows(tiny_dir))


@pytest.mark.parametrize(
    ("kind", "table", "order"),
    [
        (Relay, "feed_lines", "line_id"),
        (SensorSamples, "sensor_readings", "reading_id"),
    ],
)
def test_unordered_files_produce_same_rows_for_any_batch_size(
    spark, tiny_dir, tmp_path, kind, table, order
):
    input_df = read_table(spark, tiny_dir, table)
    input_df.repartition(3, order).write.parquet(f"{tmp_path}/{table}.parquet")
    single_batch = kind(spark, f"{tmp_path}/whole")
    multi_batch = kind(spark, f"{tmp_path}/parts")
    stream = stream_table(spark, str(tmp_path), table, batch_bytes=None)
    single_batch.follow(stream, f"{tmp_path}/a").awaitTermination()
    with stop_at_commit(after=True), pytest.raises(StreamingQueryException):
        multi_batch.follow(
            stream, f"{tmp_path}/b", batch_rows=input_df.count() // 3 + 1
        ).awaitTermination()
    multi_batch.follow(stream, f"{tmp_path}/b").awaitTermination()
    assert_rows_equal(multi_batch.result(), single_batch.result())
    assert len({path.name for path in tmp_path.glob("parts/*/_loads/*")}) == 3


def test_out_of_order_lines_are_quarantined_per_connection(spark, folder, progress):
    def make_line(line_id: int, connection_id: int, arrival_seconds: int) -> dict:
        text = json.dumps({"created_at": format_created_at(at(line_id)), "text": "hi"})
        return {
            "line_id": line_id,
            "connection_id": connection_id,
            "received_at": at(arrival_seconds),
            "line": text,
        }

    relay = Relay(spark, folder)
    lines = [
        make_line(5, 1, 0),
        make_line(6, 1, 0),
        make_line(3, 1, 1),
        make_line(4, 2, 1),
    ]
    replay(
        create_input_df(spark, "feed_lines", lines),
        "received_at",
        partial(relay.follow, progress=progress),
        2,
    )
    assert_rows_equal(relay.result().select("line_id"), [[4], [5], [6]])
    assert_rows_equal(relay.quarantine.read().drop("raw"), [("1/3", "late_line")])


def test_late_reading_is_stored_separately_with_original_timestamp(
    spark, folder, progress
):
    base_row = {"client_id": 1, "sensor_name": "s", "reading": 1.0}
    rows = [
        base_row | {"reading_id": n, "recorded_at": at(t)}
        for n, t in enumerate([100, 110, 5, 110])
    ]
    table = SensorSamples(spark, folder)
    replay(
        create_input_df(spark, "sensor_readings", rows),
        "reading_id",
        partial(table.follow, progress=progress),
        2,
    )
    assert_rows_equal(table.result().select("opened_at", "count"), [(at(100), 3)])
    assert_rows_equal(
        table.late.read().select("reading_id", "recorded_at"), [(2, at(5))]
    )


def test_keyword_counts_prune_seen_post_partitions_by_hour(spark, folder, progress):
    payloads = [
        {"id": hour, "created_at": format_created_at(at(hours=hour)), "text": "swamp"}
        for hour in (0, 1)
    ]
    table = KeywordCounts(spark, folder, create_word_table(spark, ["swamp"]))

    def job(records):
        # Corrupt the existing partitions so that reading an earlier hour would fail the batch.
        for path in Path(folder).glob("seen/hour=*/*/*.parquet"):
            path.write_text("not Parquet")
        return table.follow(records, progress)

    replay(messages(spark, *payloads), "offset_no", job, 2)
    assert_rows_equal(
        table.result(), [(at(hours=hour), "swamp", 1, 1) for hour in (0, 1)]
    )
