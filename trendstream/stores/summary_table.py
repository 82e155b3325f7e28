"""Incremental stream aggregates, such as counts, stored as partial results appended per batch."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from trendstream.stores.load_table import LoadTable, Partition

# Compaction rewrites a partition. Frequent compaction pays off for a table that every batch reads,
# but for a large table that batches only append to, once per hour of 30-second batches is enough.
MIN_COMPACTION_PARTS = 20
MAX_UNCOMPACTED_PARTS = 120


class SummaryTable(LoadTable):
    """A table of partial aggregates that ``merge`` combines into one row per key.

    ``merge`` must be associative and commutative, and a key must always map to the same partition.
    Each update then appends only its own partial aggregates, regardless of table size or how late
    its rows arrive. A partition is compacted once it has ``max_parts`` parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
        max_parts: int = MIN_COMPACTION_PARTS,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.merge = merge
        self.max_parts = max_parts

    def add(self, partial_aggregates: DataFrame, label: str) -> None:
        """Append ``partial_aggregates`` at most once per ``label``, compacting as needed."""
        self.append(partial_aggregates, label)
        # Exclude the new parts from compaction, since a replayed batch may read them by label.
        affected_partitions = {
            directory.partition for directory in self.folders_of(label)
        }
        older_dirs = [
            directory
            for directory in self.folders(affected_partitions)
            if directory.name != label
        ]
        part_counts = Counter(directory.partition for directory in older_dirs)
        if dirs_to_compact := [
            directory
            for directory in older_dirs
            if part_counts[directory.partition] >= self.max_parts
        ]:
            self.replace(
                dirs_to_compact, self.merge(self.read_folders(dirs_to_compact))
            )

    def is_folded(self, partitions: Collection[Partition] | None = None) -> bool:
        """Return whether each of ``partitions`` (default: all) consists of a single part."""
        directories = self.folders(partitions)
        return len(directories) == len(
            {directory.partition for directory in directories}
        )

    def current(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self.merge(self.read())

    def current_for(self, keys: DataFrame) -> DataFrame:
        """Return one merged row for each of ``keys`` in the table, without merging other keys."""
        return self.merge(self.read().join(keys.distinct(), keys.columns, "left_semi"))
