"""Tests for publishing, replaying and decoding topic records."""

from collections import defaultdict
from datetime import timezone

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, pandas_udf, struct

from tests.support import (
    assert_rows_equal,
    at,
    evaluate,
    create_input_df,
    fetch_sql_rows,
    read_table_rows,
)
from trendstream.functions.codecs import decode_int64, encode_int64
from trendstream.functions.times import shift_time
from trendstream.operators import offsets, records, running
from trendstream.operators.offsets import (
    AtOffset,
    AtTime,
    FromHead,
    FromTail,
    TopicSelector,
)
from trendstream.plans.topics import queries
from trendstream.sources import kafka, topics
from trendstream.stores.quarantine import Quarantine


def time_position(seconds: int) -> AtTime:
    return AtTime(at(seconds).replace(tzinfo=timezone.utc))


@pytest.fixture
def log(spark):
    """A single-partition log with offset gaps and an out-of-order timestamp."""
    times = {10: 0, 11: 50, 15: 20, 19: 90}
    rows = [
        {"offset_no": offset, "record_time": at(time)} for offset, time in times.items()
    ]
    return create_input_df(
        spark,
        "topic_records",
        [row | {"topic": "t", "partition_id": 0} for row in rows],
    )


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (offsets.EARLIEST, offsets.LATEST, [10, 11, 15, 19]),
        (offsets.LATEST, offsets.LATEST, []),
        (FromHead(2), FromTail(1), [15]),
        (FromTail(100), AtOffset(15), [10, 11]),
        (time_position(30), time_position(90), [11, 15]),
        (time_position(91), offsets.LATEST, []),
    ],
)
def test_scan_range_is_bounded_by_offsets(log, start, end, expected):
    assert (
        sorted(r.offset_no for r in offsets.scan_range(log, start, end).collect())
        == expected
    )


@pytest.mark.parametrize(
    ("mark", "latest", "earliest"),
    [(8, 20, 10), (9, 10, 10), (19, 20, 20), (20, 20, 10)],
)
def test_out_of_range_offset_falls_back_to_reset_policy(
    spark, log, mark, latest, earliest
):
    row = {"group_name": "g", "topic": "t", "partition_id": 0, "offset_no": mark}
    committed = create_input_df(
        spark, "consumer_marks", [row, row | {"group_name": "other", "offset_no": 14}]
    )
    resume_offsets = [
        offsets.get_resume_offsets(log, committed, "g", policy)
        for policy in ("latest", "earliest")
    ]
    assert [df.first().start_offset for df in resume_offsets] == [latest, earliest]


@pytest.mark.parametrize(
    ("choice", "expected", "option"),
    [
        (
            TopicSelector(["a", "b.a"]),
            ["a0", "a1", "b.a0", "b.a1"],
            {"subscribe": "a,b.a"},
        ),
        (
            TopicSelector(pattern="x|a"),
            ["a.b0", "a.b1", "a0", "a1"],
            {"subscribePattern": "(?:x|a).*"},
        ),
        (TopicSelector(partitions={"a": [1]}), ["a1"], {"assign": '{"a": [1]}'}),
    ],
)
def test_topics_are_selected_by_list_pattern_or_partition(
    spark, choice, expected, option
):
    rows = [
        {"topic": t, "partition_id": p} for t in ("a", "a.b", "b.a") for p in (0, 1)
    ]
    selected = (
        create_input_df(spark, "topic_records", rows).where(choice.includes()).collect()
    )
    assert sorted(f"{row.topic}{row.partition_id}" for row in selected) == expected
    assert (
        option.items()
        <= kafka.build_kafka_options("broker.example:9092", choice).items()
    )


def test_publish_continues_offsets_and_skips_duplicate_batches(spark, tmp_path):
    topic = topics.LogTopic(spark, str(tmp_path), "t", partitions=3, compression="gzip")

    def publish(label: str, *partitions: int) -> None:
        input_df = spark.createDataFrame(
            [(at(0), p) for p in partitions], "time timestamp, p int"
        )
        topic.publish(
            records.to_json_records(input_df, "time", key=lit("k"), partition="p"),
            label,
        )

    publish("first", 0, 0, 2)
    publish("second", 0)
    publish("second", 1)
    publish("third", 0, 2)
    with pytest.raises(Exception, match="only 3 partitions"):
        publish("fourth", 3)
    partition_offsets = topic.read().select("partition_id", "offset_no")
    assert_rows_equal(
        partition_offsets, [(0, 0), (0, 1), (0, 2), (0, 3), (2, 0), (2, 1)]
    )
    assert all(path.endswith(".gz.parquet") for path in partition_offsets.inputFiles())


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("send", [topics.LogTopic.publish, topics.LogTopic.deal])
def test_task_retries_leave_no_offset_gaps_or_duplicates(spark, tmp_path, send):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    input_df = spark.range(0, 400, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    record_time = shift_time(lit(at(0)), col("id"))
    outgoing = records.to_json_records(input_df, record_time, key=col("id") % 3)
    topic = topics.LogTopic(spark, str(tmp_path), "t", partitions=1)
    send(topic, outgoing, "batch")
    assert_rows_equal(
        topic.read().select("offset_no", "record_time"),
        [(n, at(n)) for n in range(400)],
    )


@pytest.mark.usefixtures("many_slices")
def test_row_numbering_does_not_double_count_retried_tasks(spark, monkeypatch):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made to fail")

    def number_with_failure(df, *order_by, original=running._numbered_in_tasks):
        numbered = original(df, *order_by)
        return numbered.mapInArrow(fail_first_attempt, numbered.schema)

    monkeypatch.setattr(running, "_numbered_in_tasks", number_with_failure)
    input_df = spark.range(400).withColumn("part", col("id") % 3)
    numbered = running.with_row_numbers(input_df, "part", "id")
    assert_rows_equal(
        numbered.select("id", "row_no"), [(n, n // 3) for n in range(400)]
    )


@pytest.mark.usefixtures("many_slices")
def test_offsets_are_contiguous_with_skew_nulls_duplicates_and_empty_batch(
    spark, tmp_path
):
    rows = [(at(n // 4), "hot" if n % 2 else f"key {n}") for n in range(300)]
    rows += [(at(0), None), (None, "hot"), (None, None), (at(1), "")] * 5
    input_df = spark.createDataFrame(rows, "time timestamp, key string")
    outgoing = records.to_json_records(input_df, "time", key="key")
    topic = topics.LogTopic(spark, str(tmp_path), "t")
    topic.publish(outgoing.limit(0), "none")
    topic.publish(outgoing, "all")
    assert_rows_equal(
        topic.read().select("record_time", col("record_key").cast("string")), rows
    )

    times_by_partition = defaultdict(list)
    for record in topic.read().orderBy("offset_no").collect():
        assert record.offset_no == len(times_by_partition[record.partition_id])
        times_by_partition[record.partition_id].append(record.record_time or at(-1))
    assert all(times == sorted(times) for times in times_by_partition.values())


def test_record_exactly_at_size_limit_is_accepted(spark):
    key_value_pairs = [(None, None), (b"", None), (b"ab", b"cdef"), (b"ab", b"cdefg")]
    input_df = create_input_df(
        spark,
        "topic_records",
        [{"record_key": k, "record_value": v} for k, v in key_value_pairs],
    )
    assert_rows_equal(
        records.with_validation_result(input_df, max_bytes=40).select(
            "record_bytes", "reject_reason"
        ),
        [(34, "no_key_or_value"), (34, None), (40, None), (41, "too_large")],
    )


def test_int64_codec_round_trips(spark):
    numbers = [0, -1, 258, 2**63 - 1, -(2**63)]
    result_col = struct(encode_int64("value"), decode_int64(encode_int64("value")))
    expected = [
        (number.to_bytes(8, "big", signed=True), str(number)) for number in numbers
    ]
    assert evaluate(spark, numbers, result_col, "bigint") == expected


def test_pandas_udf_value_codec_leaves_key_unchanged(spark):
    @pandas_udf("string")
    def to_prefixed_hex(topic: pd.Series, data: pd.Series) -> pd.Series:
        return topic + ":" + data.map(bytes.hex)

    row = {"topic": "t", "record_key": b"\xff", "record_value": b"\x01"}
    decoded = records.apply_codecs(
        create_input_df(spark, "topic_records", [row]), value=to_prefixed_hex
    )
    assert_rows_equal(
        decoded.select("record_key", "record_value", "failed"),
        [(b"\xff", "t:01", False)],
    )


def test_decode_topic_records_query(spark, data_dir):
    def try_decode(data: bytes | None, encoding: str = "utf-8") -> str | None:
        try:
            return None if data is None else data.decode(encoding)
        except UnicodeDecodeError:
            return None

    expected = []
    for row in read_table_rows(data_dir, "topic_records"):
        topic, partition, offset, _, key, value = row.values()
        key_text = try_decode(key)
        value_text = try_decode(value, "latin-1" if topic == "old.posts" else "utf-8")
        if topic == "profiles":
            key_text = (
                str(int.from_bytes(key, "big", signed=True))
                if len(key or "") == 8
                else None
            )
        failed = (key is None) != (key_text is None) or (value is None) != (
            value_text is None
        )
        expected.append((topic, partition, offset, key_text, value_text, failed))
    assert_rows_equal(queries.decode_topic_records(spark, data_dir), expected)


def test_publish_keyed_posts_query(spark, data_dir):
    published = (
        queries.publish_keyed_posts(spark, data_dir).orderBy("offset_no").collect()
    )
    expected_sql = """SELECT user_id::VARCHAR,
        row_number() OVER (PARTITION BY user_id ORDER BY received_at, post_id),
        received_at, post_id, text FROM deliveries"""
    assert_rows_equal(
        [row[:5] for row in published], fetch_sql_rows(data_dir, expected_sql)
    )

    by_partition = defaultdict(list)
    by_key = defaultdict(list)
    for row in published:
        by_partition[row.partition_id].append(row.offset_no)
        by_key[row.key_text, row.partition_id].append(row.key_position - 1)
    for positions in [*by_partition.values(), *by_key.values()]:
        assert positions == list(range(len(positions)))


def test_parsing_quarantines_malformed_records_with_raw_bytes(
    spark, data_dir, tmp_path
):
    queries.parse_topic_posts(spark, data_dir, out_dir=str(tmp_path))
    malformed_sql = """SELECT concat_ws('/', topic, partition_id, offset_no), record_value
        FROM post_records WHERE message IS NULL"""
    quarantined = Quarantine(spark, f"{tmp_path}/quarantine").read()
    assert_rows_equal(
        quarantined.select("origin", "raw"), fetch_sql_rows(data_dir, malformed_sql)
    )
