"""Find table paths from any job that a retention job can delete. This module deletes nothing."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

from trendstream.filesystem import FileSystem
from trendstream.stores.load_table import EDITION_PREFIX, LoadTable

# Maximum depth of a partition below any job's root directory.
_MAX_PARTITION_DEPTH = 4


def list_obsolete_paths(spark: SparkSession, root: str) -> list[str]:
    """List the paths that new readers will not open, across all tables at or below ``root``."""
    fs, root = FileSystem(spark, root), root.rstrip("/")
    partition_paths = {
        posixpath.dirname(f"{root}/{edition_path}")
        for depth in range(_MAX_PARTITION_DEPTH + 1)
        for edition_path in fs.glob(root, "*/" * depth + f"load={EDITION_PREFIX}*")
    }
    # A partition has the same layout as a table. No rows are read, so a placeholder schema works.
    tables = (
        LoadTable(spark, partition_path, "unread int")
        for partition_path in sorted(partition_paths)
    )
    return [path for table in tables for path in table.retired()]
