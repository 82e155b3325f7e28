"""Tests for Kafka connector options and row conversion. No broker is used."""

from datetime import timezone
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import lit, monotonically_increasing_id, now
from pyspark.sql.streaming import DataStreamReader

from tests.support import at, create_input_df
from trendstream.operators import records
from trendstream.operators.offsets import LATEST, AtTime, FromTail
from trendstream.sources import kafka
from trendstream.sources.topics import open_topic

CONNECTOR_SCHEMA = """
    topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary
"""


@pytest.fixture
def topic(spark):
    return open_topic(spark, "kafka://broker.example:9092", "t", compression="lz4")


@pytest.fixture
def held(spark):
    """Return a DataFrame of three records in the Kafka connector's schema."""
    rows = [("t", 0, offset, at(offset), None, b"{}") for offset in range(3)]
    return spark.createDataFrame(rows, CONNECTOR_SCHEMA)


def test_timestamp_bounds_are_pushed_down_to_kafka(topic, held):
    start, end = (
        AtTime(at(seconds).replace(tzinfo=timezone.utc)) for seconds in (0, 1)
    )
    with patch.object(DataFrameReader, "load", return_value=held) as mock_load:
        topic.read(start, end)
    options = mock_load.call_args.kwargs
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert options["startingTimestamp"] == "1709942400000"
    assert options["endingTimestamp"] == "1709942401000"


def test_positions_unsupported_by_kafka_are_applied_in_spark(topic, held):
    with patch.object(DataFrameReader, "load", return_value=held):
        assert sorted(row.offset_no for row in topic.read(FromTail(2)).collect()) == [
            1,
            2,
        ]


def test_stream_can_start_from_latest_offset(topic, held):
    with patch.object(DataStreamReader, "load", return_value=held) as mock_load:
        topic.stream("progress", LATEST)
    assert mock_load.call_args.kwargs["startingOffsets"] == "latest"
    with pytest.raises(ValueError, match="earliest or latest"):
        topic.stream("progress", FromTail(2))


def test_records_are_sent_with_configured_compression(topic, held):
    with patch.object(DataFrameWriter, "save") as mock_save:
        topic.deal(kafka.from_kafka_rows(held), "batch")
    expected = {"format": "kafka", "topic": "t", "kafka.compression.type": "lz4"}
    assert expected.items() <= mock_save.call_args.kwargs.items()


def test_kafka_row_round_trip_preserves_order_and_content(spark):
    df = spark.createDataFrame(
        [(at(n), 7) for n in range(20, 0, -1)], "time timestamp, user int"
    )
    outgoing_df = records.to_json_records(df, "time", key="user")
    metadata_cols = {
        "topic": lit("t"),
        "offset": monotonically_increasing_id(),
        "timestamp": now(),
    }
    received_df = kafka.from_kafka_rows(
        kafka.to_kafka_rows(outgoing_df).withColumns(metadata_cols)
    )
    assert received_df.dtypes == create_input_df(spark, "topic_records", []).dtypes
    sent_rows = (
        outgoing_df.orderBy("sequence").select("record_key", "record_value").collect()
    )
    assert (
        received_df.orderBy("offset_no").select("record_key", "record_value").collect()
        == sent_rows
    )
