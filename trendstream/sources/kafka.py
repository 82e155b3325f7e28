"""Read and write Kafka topics using Spark's ``spark-sql-kafka-0-10`` connector."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when, xxhash64

from trendstream.operators import offsets
from trendstream.operators.offsets import (
    EARLIEST,
    LATEST,
    AtTime,
    Position,
    TopicSelector,
)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster.

    Spark's Kafka sink is not transactional, so a replayed batch may be published twice.
    """

    spark: SparkSession
    servers: str
    name: str
    compression: str = "snappy"
    batch_records: int = 50_000_000
    options: dict[str, str] = field(default_factory=dict)

    def read(self, start: Position = EARLIEST, end: Position = LATEST) -> DataFrame:
        """Read the retained records from ``start`` up to ``end`` in each partition."""
        selector = TopicSelector([self.name])
        return read_kafka(
            self.spark, self.servers, selector, start, end, **self.options
        )

    def stream(self, progress: str, start: Position = EARLIEST) -> DataFrame:
        """Read the topic as a stream. The connector saves ``start`` in the query's checkpoint."""
        if start not in (EARLIEST, LATEST) and not isinstance(start, AtTime):
            raise ValueError(
                "a Kafka stream starts at the earliest or latest offset, or at a time"
            )
        options = (
            build_kafka_options(self.servers, TopicSelector([self.name]), start)
            | self.options
        )
        if start == LATEST:
            options["startingOffsets"] = "latest"
        reader = self.spark.readStream.option(
            "maxOffsetsPerTrigger", self.batch_records
        )
        return from_kafka_rows(reader.load(format="kafka", **options))

    def publish(self, records: DataFrame, label: str) -> None:
        """Write ``records`` to the topic. Kafka timestamps them with the send time."""
        self._send(to_kafka_rows(records))

    def deal(self, records: DataFrame, label: str) -> None:
        """Publish unkeyed records directly from each task, without a shuffle."""
        self._send(records.select(col("record_value").alias("value")))

    def _send(self, df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.compression.type": self.compression,
            "topic": self.name,
        }
        df.write.save(format="kafka", **options | self.options)


def read_kafka(
    spark: SparkSession,
    servers: str,
    selector: TopicSelector,
    start: Position = EARLIEST,
    end: Position = LATEST,
    **options: str,
) -> DataFrame:
    """Batch-read from Kafka. Timestamp bounds are pushed down; Spark filters by other bounds."""
    seekable = (start == EARLIEST or isinstance(start, AtTime)) and (
        end == LATEST or isinstance(end, AtTime)
    )
    bounds = (start, end) if seekable else ()
    df = spark.read.load(
        format="kafka", **build_kafka_options(servers, selector, *bounds) | options
    )
    records = from_kafka_rows(df)
    return records if seekable else offsets.scan_range(records, start, end)


def build_kafka_options(
    servers: str,
    selector: TopicSelector,
    start: Position = EARLIEST,
    end: Position = LATEST,
) -> dict[str, str]:
    """Build Kafka source options for the selected topics, including any timestamp bounds."""
    options = {"kafka.bootstrap.servers": servers}
    if selector.topics is not None:
        options["subscribe"] = ",".join(selector.topics)
    elif selector.pattern is not None:
        # The connector matches the full topic name, so append ".*" for a prefix match.
        options["subscribePattern"] = f"(?:{selector.pattern}).*"
    else:
        options["assign"] = json.dumps(
            {name: list(ids) for name, ids in selector.partitions.items()}
        )
    if isinstance(start, AtTime):
        options["startingTimestamp"] = str(round(start.time.timestamp() * 1000))
        options["startingOffsetsByTimestampStrategy"] = "latest"
    else:
        options["startingOffsets"] = "earliest"
    if isinstance(end, AtTime):
        options["endingTimestamp"] = str(round(end.time.timestamp() * 1000))
    return options


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Map Kafka source columns to this library's topic record schema."""
    return df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("record_time"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Repartition and sort records for the sink, as Kafka orders a key only within one producer."""
    has_key = col("record_key").isNotNull()
    shuffle_key = coalesce(
        "partition_id", when(has_key, xxhash64("record_key")), xxhash64("sequence")
    )
    sorted_df = records.repartition(shuffle_key).sortWithinPartitions("sequence")
    return sorted_df.select(
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        col("partition_id").cast("int").alias("partition"),
    )
