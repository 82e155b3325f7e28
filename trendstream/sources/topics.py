"""Topics backed by a Kafka cluster or a file-based record log.

Both backends read records with the ``topic_records`` schema and publish rows of
``(record_time, record_key, record_value, partition_id, sequence)``, as built by
``operators.records.to_json_records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, pmod, raise_error, when, xxhash64

from trendstream.operators import offsets
from trendstream.operators.offsets import EARLIEST, LATEST, Position
from trendstream.operators.running import numbered_by_task, with_row_numbers
from trendstream.schemas import TOPIC_RECORDS_SCHEMA
from trendstream.sources.kafka import KafkaTopic
from trendstream.sources.tables import MAX_BATCH_BYTES
from trendstream.stores.load_table import PartitionDirectory, LoadTable
from trendstream.stores.results import write_if_absent

POST_TOPIC = "posts"
COMPRESSION_CODECS = ("none", "gzip", "snappy", "lz4", "zstd")
KAFKA_SCHEME = "kafka://"

_SEGMENT_PREFIX = "segment-"


class LogTopic:
    """A topic stored in ``<folder>/<name>``. Each batch is written once, as a numbered segment."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        partitions: int = 64,
        compression: str = "snappy",
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> None:
        self.spark = spark
        self.name = name
        self.partitions = partitions
        self._batch_bytes = batch_bytes
        options = {"compression": _validate_compression(compression)}
        self._log = LoadTable(
            spark, f"{folder}/{name}", TOPIC_RECORDS_SCHEMA, options=options
        )
        self._segments: int | None = None
        self._segments_read = 0
        self._known_tails: dict[int, int] = {}

    def read(self, start: Position = EARLIEST, end: Position = LATEST) -> DataFrame:
        """Read the published records from ``start`` up to ``end`` in each partition."""
        records = self._log.read()
        if (start, end) == (EARLIEST, LATEST):
            return records
        return offsets.scan_range(records, start, end)

    def stream(self, progress: str, start: Position = EARLIEST) -> DataFrame:
        """Read the topic as a stream. The first run saves its start offsets under ``progress``."""
        records = self._log.stream_appends(
            _SEGMENT_PREFIX, batch_bytes=self._batch_bytes
        )
        if start == EARLIEST:
            return records
        start_offsets = offsets.resolve_partition_offsets(
            self.read(), start_offset=start
        )
        return offsets.filter_from_offsets(
            records, write_if_absent(start_offsets, f"{progress}/start")
        )

    def publish(self, records: DataFrame, label: str) -> None:
        """Append ``records`` at the next offsets, unless ``label`` is already committed.

        Unless ``partition_id`` is set, records are hash-partitioned by key, and unkeyed records
        are distributed evenly.
        """
        if self._log.has(label):
            return
        has_key = col("record_key").isNotNull()
        explicit_partition = col("partition_id")
        record_hash = when(has_key, xxhash64("record_key")).otherwise(
            xxhash64("sequence")
        )
        partition = (
            when(explicit_partition.isNull(), pmod(record_hash, self.partitions))
            .when(
                explicit_partition.between(0, self.partitions - 1), explicit_partition
            )
            .otherwise(
                raise_error(f"topic {self.name} has only {self.partitions} partitions")
            )
        )
        assigned_df = records.withColumn("partition_id", partition)
        self._append_after_tails(
            with_row_numbers(assigned_df, "partition_id", "sequence"), label
        )

    def deal(self, records: DataFrame, label: str) -> None:
        """Publish unkeyed ``(record_time, record_value)`` rows, once per ``label``.

        Partitions are assigned round-robin to avoid a shuffle. Offsets follow time order only to
        the extent that input tasks cover disjoint time ranges, as they do for feed files.
        """
        if self._log.has(label):
            return
        with numbered_by_task(records, "record_time") as numbered_df:
            assignments = {
                "partition_id": col("row_no") % self.partitions,
                "row_no": expr(f"row_no div {self.partitions}"),
                "record_key": lit(None).cast("binary"),
            }
            self._append_after_tails(numbered_df.withColumns(assignments), label)

    def mirror(self, records: DataFrame, label: str) -> None:
        """Append records with their existing partitions and offsets, once per ``label``."""
        segment = self._segment(self._count_segments())
        self._log.append(
            records.withColumn("topic", lit(self.name)), label, segment.name
        )

    def _append_after_tails(self, numbered_df: DataFrame, label: str) -> None:
        next_offset = get(lit(self._tails()), col("partition_id").cast("int"))
        self.mirror(
            numbered_df.withColumn("offset_no", next_offset + col("row_no")), label
        )

    def _tails(self) -> list[int]:
        """Return each partition's next offset. A multi-segment scan is only needed on startup."""
        count = self._count_segments()
        if count > self._segments_read:
            end_offsets = self._tails_in([self._segment(count - 1)])
            if len(end_offsets) < self.partitions and count - 1 > self._segments_read:
                end_offsets = self._tails_in(self._log.folders())
            self._known_tails, self._segments_read = (
                self._known_tails | end_offsets,
                count,
            )
        return [
            self._known_tails.get(partition, 0) for partition in range(self.partitions)
        ]

    def _tails_in(self, segments: list[PartitionDirectory]) -> dict[int, int]:
        offsets_df = offsets.resolve_partition_offsets(
            self._log.read_folders(segments), tail=LATEST
        )
        return dict(offsets_df.select("partition_id", "tail").collect())

    def _count_segments(self) -> int:
        """Count segments. The first call lists the log; later calls only probe for new segments."""
        if self._segments is None:
            segment_ids = (
                int(f.name.removeprefix(_SEGMENT_PREFIX)) for f in self._log.folders()
            )
            self._segments = max(segment_ids, default=0)
        while self._log.files.exists(self._segment(self._segments).path):
            self._segments += 1
        return self._segments

    def _segment(self, segment_id: int) -> PartitionDirectory:
        return self._log.folder((), f"{_SEGMENT_PREFIX}{segment_id:010d}")


Topic = LogTopic | KafkaTopic


def open_topic(
    spark: SparkSession, location: str, name: str, compression: str = "snappy"
) -> Topic:
    """Open topic ``name`` at ``location``: ``kafka://host:port[,host:port]`` or a directory."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(
            spark,
            location.removeprefix(KAFKA_SCHEME),
            name,
            _validate_compression(compression),
        )
    return LogTopic(spark, location, name, compression=compression)


def _validate_compression(compression: str) -> str:
    if compression not in COMPRESSION_CODECS:
        raise ValueError(
            f"compression is one of {COMPRESSION_CODECS}, got {compression!r}"
        )
    return compression
