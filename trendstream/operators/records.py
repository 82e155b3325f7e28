"""Serialization, validation, decoding and throughput metrics for topic records."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from trendstream.functions.codecs import encode_utf8
from trendstream.functions.columns import ColumnOrName, as_column
from trendstream.functions.json_text import LOSSLESS_JSON_OPTIONS
from trendstream.functions.times import SECOND, floor_time, in_seconds

# The broker's per-record overhead and default maximum record size.
HEADER_BYTES = 34
MAX_RECORD_BYTES = 1_048_576

# Takes the topic and a key or value, and returns it encoded or decoded. May wrap a pandas UDF.
Codec = Callable[[Column, Column], Column]


def to_json_records(
    df: DataFrame,
    timestamp: ColumnOrName,
    key: ColumnOrName | None = None,
    partition: ColumnOrName | None = None,
    sequence: ColumnOrName | None = None,
) -> DataFrame:
    """Convert each row to a producer record whose value is the whole row serialized as JSON.

    ``partition`` overrides key-based partitioning. Records are sent in ``sequence`` order, which
    defaults to ``timestamp``.
    """
    null_lit = lit(None)
    return df.select(
        as_column(timestamp).alias("record_time"),
        encode_utf8(null_lit if key is None else key).alias("record_key"),
        encode_utf8(to_json(struct("*"), LOSSLESS_JSON_OPTIONS)).alias("record_value"),
        as_column(null_lit if partition is None else partition)
        .cast("bigint")
        .alias("partition_id"),
        as_column(timestamp if sequence is None else sequence).alias("sequence"),
    )


def payload_bytes() -> Column:
    """Return the combined size in bytes of a record's key and value, counting nulls as 0."""
    key_bytes, value_bytes = (
        coalesce(octet_length(c), lit(0)) for c in ("record_key", "record_value")
    )
    return key_bytes.cast("bigint") + value_bytes


def with_validation_result(
    records: DataFrame, max_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Add ``record_bytes`` and a ``reject_reason`` for records that a broker would reject."""
    has_no_payload = col("record_key").isNull() & col("record_value").isNull()
    reason = when(has_no_payload, "no_key_or_value").when(
        col("record_bytes") > max_bytes, "too_large"
    )
    with_size = records.withColumn("record_bytes", HEADER_BYTES + payload_bytes())
    return with_size.withColumn("reject_reason", reason)


def make_topic_codec(
    overrides: Mapping[str, Callable[[Column], Column]],
    default: Callable[[Column], Column],
) -> Codec:
    """Build a codec that applies per-topic ``overrides`` and falls back to ``default``."""

    def codec(topic: Column, data: Column) -> Column:
        result = default(data)
        for topic_name, convert in overrides.items():
            result = when(topic == topic_name, convert(data)).otherwise(result)
        return result

    return codec


def apply_codecs(
    records: DataFrame, key: Codec | None = None, value: Codec | None = None
) -> DataFrame:
    """Encode or decode keys and values. A column without a codec passes through unchanged.

    Adds a ``failed`` flag, set when a codec returns null for non-null input.
    """
    converted, failed = {}, lit(False)
    for name, codec in (("record_key", key), ("record_value", value)):
        if codec is not None:
            converted[name] = codec(col("topic"), col(name))
            failed |= col(name).isNotNull() & converted[name].isNull()
    return records.withColumns({**converted, "failed": failed})


def compute_throughput(
    records: DataFrame, window: timedelta = 30 * SECOND
) -> DataFrame:
    """Compute record rates and sizes per window and topic, plus a rollup with a null topic."""
    record_sizes = records.select(
        floor_time("record_time", window).alias("window_start"),
        "topic",
        payload_bytes().alias("size"),
    )
    grouping_sets = [["window_start", "topic"], ["window_start"]]
    return record_sizes.groupingSets(grouping_sets, "window_start", "topic").agg(
        count("*").alias("records"),
        (count("*") / in_seconds(window)).alias("records_per_second"),
        (F.sum("size") / in_seconds(window)).alias("bytes_per_second"),
        avg("size").alias("avg_bytes"),
        F.max("size").alias("max_bytes"),
    )
