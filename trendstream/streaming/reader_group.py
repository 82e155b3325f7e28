"""A consumer group that resumes from its committed offsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from trendstream.operators.offsets import (
    PARTITION_KEY,
    filter_from_offsets,
    get_resume_offsets,
)
from trendstream.schemas import CONSUMER_OFFSETS_SCHEMA, TOPIC_RECORDS_SCHEMA
from trendstream.stores.load_table import LoadTable
from trendstream.stores.results import write_if_absent
from trendstream.streaming.batches import for_each_batch


class ConsumerGroup:
    """Writes records unchanged to the ``delivered`` table and commits offsets to ``marks``."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.name = name
        self.delivered = LoadTable(spark, f"{folder}/delivered", TOPIC_RECORDS_SCHEMA)
        self.marks = LoadTable(spark, f"{folder}/marks", CONSUMER_OFFSETS_SCHEMA)

    def resume(
        self,
        stream: DataFrame,
        available_records: DataFrame,
        previous_offsets: DataFrame,
        reset_policy: str,
        progress: str,
        interval: timedelta | None = None,
    ) -> StreamingQuery:
        """Consume ``stream`` starting from the group's committed offsets.

        ``reset_policy`` applies when an offset is out of range for its partition's
        ``available_records``. The first run persists the starting offsets, so a restart never
        skips records.
        """
        committed_offsets = previous_offsets.unionByName(self.marks.read())
        starting_offsets = get_resume_offsets(
            available_records, committed_offsets, self.name, reset_policy
        )
        pending_records = filter_from_offsets(
            stream, write_if_absent(starting_offsets, f"{progress}/resume")
        )
        return for_each_batch(pending_records, self._deliver, progress, interval)

    def _deliver(self, records: DataFrame, label: str) -> None:
        self.delivered.append(records, label)
        records_by_partition = self.delivered.read_label(label).groupBy(*PARTITION_KEY)
        offsets = records_by_partition.agg(
            F.max("offset_no").alias("offset_no"),
            lit(self.name).alias("group_name"),
            current_timestamp().alias("marked_at"),
        )
        self.marks.append(offsets, label)
