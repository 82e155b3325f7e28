"""Topic offset operations: bounded replay, consumer resumption and consumer lag.

Offsets may have gaps, and record timestamps may be out of order. A partition's *head* is its
lowest offset, and its *tail* (log end offset) is its highest offset plus 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from trendstream.operators.sizing import broadcast_if_small
from trendstream.scratch import materialize

PARTITION_KEY = ["topic", "partition_id"]
RESET_POLICIES = ("latest", "earliest")


@dataclass(frozen=True)
class TopicSelector:
    """Selects topics by name, regex or partition list. ``pattern`` is anchored at the start."""

    topics: Sequence[str] | None = None
    pattern: str | None = None
    partitions: Mapping[str, Sequence[int]] | None = None

    def __post_init__(self) -> None:
        if (
            sum(
                option is not None
                for option in (self.topics, self.pattern, self.partitions)
            )
            != 1
        ):
            raise ValueError("choose by exactly one of topics, pattern and partitions")

    def includes(self) -> Column:
        """Return a predicate that matches records in the selected topics or partitions."""
        topic = col("topic")
        if self.topics is not None:
            return topic.isin(*self.topics)
        if self.pattern is not None:
            return topic.rlike(f"^(?:{self.pattern})")
        predicate = lit(False)
        for topic_name, partition_ids in self.partitions.items():
            predicate |= (topic == topic_name) & col("partition_id").isin(
                *partition_ids
            )
        return predicate


@dataclass(frozen=True)
class FromHead:
    """The position ``distance`` offsets after each partition's head."""

    distance: int = 0

    def offset(self) -> Column:
        return F.min("offset_no") + self.distance


@dataclass(frozen=True)
class FromTail:
    """The position ``distance`` offsets before each partition's tail."""

    distance: int = 0

    def offset(self) -> Column:
        return F.max("offset_no") + 1 - self.distance


@dataclass(frozen=True)
class AtOffset:
    """The same absolute offset in each selected partition."""

    offset_no: int

    def offset(self) -> Column:
        return lit(self.offset_no).cast("bigint")


@dataclass(frozen=True)
class AtTime:
    """The lowest offset with a timestamp at or after ``time``, or the tail if there is none."""

    time: datetime

    def offset(self) -> Column:
        matching_offset = when(col("record_time") >= lit(self.time), col("offset_no"))
        return coalesce(F.min(matching_offset), LATEST.offset())


# ``offset()`` returns an aggregate expression that resolves the position within one partition.
Position = FromHead | FromTail | AtOffset | AtTime
EARLIEST = FromHead()
LATEST = FromTail()


def resolve_partition_offsets(records: DataFrame, **positions: Position) -> DataFrame:
    """Return one row per partition, with an offset column for each named position."""
    offsets = [position.offset().alias(name) for name, position in positions.items()]
    return records.groupBy(*PARTITION_KEY).agg(*offsets)


def scan_range(
    records: DataFrame, start: Position = EARLIEST, end: Position = LATEST
) -> DataFrame:
    """Return each partition's records from ``start`` (inclusive) to ``end`` (exclusive)."""
    # Materialize the bounds so their size is known; broadcasting them avoids shuffling the records.
    bounds = materialize(
        resolve_partition_offsets(records, start_offset=start, end_offset=end)
    )
    in_range = col("offset_no").between(col("start_offset"), col("end_offset") - 1)
    return (
        records.join(broadcast_if_small(bounds), PARTITION_KEY)
        .filter(in_range)
        .select(records.columns)
    )


def replay_from(
    records: DataFrame, start_positions: Mapping[str, Position]
) -> DataFrame:
    """Replay from each start position to the end in one pass; ``whence`` holds the start's name."""
    bounds = resolve_partition_offsets(records, **start_positions).unpivot(
        PARTITION_KEY, None, "whence", "start_offset"
    )
    joined = records.join(broadcast_if_small(materialize(bounds)), PARTITION_KEY)
    return joined.filter(col("offset_no") >= col("start_offset"))


def get_committed_positions(commits: DataFrame) -> DataFrame:
    """Return each consumer group's ``position`` per partition.

    The position is the highest committed offset plus 1, regardless of commit time.
    """
    position = F.max("offset_no") + 1
    return commits.groupBy("group_name", *PARTITION_KEY).agg(position.alias("position"))


def get_resume_offsets(
    records: DataFrame, commits: DataFrame, group_name: str, reset_policy: str
) -> DataFrame:
    """Return the ``start_offset`` at which a consumer group resumes each partition.

    Uses the committed position if it is in range, and otherwise resets to the head (policy
    ``earliest``) or the tail (``latest``).
    """
    if reset_policy not in RESET_POLICIES:
        raise ValueError(
            f"the reset policy is one of {RESET_POLICIES}, got {reset_policy!r}"
        )
    positions = get_committed_positions(commits.filter(col("group_name") == group_name))
    bounds = resolve_partition_offsets(records, earliest=EARLIEST, latest=LATEST)
    in_range = col("position").between(col("earliest"), col("latest"))
    start = when(in_range, col("position")).otherwise(col(reset_policy))
    return bounds.join(positions, PARTITION_KEY, "left").select(
        *PARTITION_KEY, start.alias("start_offset")
    )


def filter_from_offsets(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Drop records before their partition's ``start_offset``, leaving unlisted partitions as is."""
    in_range = coalesce(col("offset_no") >= col("start_offset"), lit(True))
    joined = records.join(broadcast_if_small(start_offsets), PARTITION_KEY, "left")
    return joined.filter(in_range).drop("start_offset")


def compute_consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag in every partition of the topics it has commits for.

    Without a commit, lag is measured from the partition's head. A commit beyond the end of the
    log gives a negative lag.
    """
    positions = get_committed_positions(commits)
    subscriptions = positions.select("group_name", "topic").distinct()
    bounds = resolve_partition_offsets(records, head=EARLIEST, high_water=LATEST)
    topic_window = Window.partitionBy("group_name", "topic")
    return (
        subscriptions.join(bounds, "topic")
        .join(positions, ["group_name", *PARTITION_KEY], "left")
        .withColumn("lag", col("high_water") - coalesce("position", "head"))
        .withColumn("topic_lag", F.sum("lag").over(topic_window))
        .withColumn("topic_max_lag", F.max("lag").over(topic_window))
        .drop("head")
    )
