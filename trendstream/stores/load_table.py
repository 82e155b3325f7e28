"""Partitioned file-based tables that stay consistent when a job is interrupted or retried.

    <table>/<partition dirs>/load=<label>/         appended rows
    <table>/<partition dirs>/load=edition-<n>/     rows that supersede the directories it lists
    <table>/_loads/<label>/                        commit marker for a label

Spark writes to a hidden staging directory, and one rename per partition publishes the files.
Published files are immutable, so concurrent readers are safe. The library never deletes stored
data; ``retired`` lists the paths a retention job may remove. Appends can run concurrently with
each other and with a rewrite. Only one job at a time may rewrite a partition: a rewrite fails if
its input has already been replaced.
"""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat_ws

from trendstream.filesystem import FileSystem, literal_path
from trendstream.scratch import materialize_with_metrics
from trendstream.sources.tables import MAX_BATCH_BYTES, create_empty_df

_LOG = logging.getLogger(__name__)

EDITION_PREFIX = "edition-"
# Manifest in each edition, listing the directories superseded by it or by earlier editions.
REPLACED_NAMES = "_replaces/names.txt"

# Partition column values, as they appear in directory names.
Partition = tuple[str, ...]


class PartitionDirectory(NamedTuple):
    """The directory holding one load or edition within a partition."""

    partition: Partition
    name: str
    path: str

    @property
    def is_edition(self) -> bool:
        """Whether the directory was written by a replace rather than an append."""
        return self.name.startswith(EDITION_PREFIX)


class LoadTable:
    """A file-based table at ``path``. It reads as empty until the first load creates it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = FileSystem(spark, path)
        self._empty = create_empty_df(spark, schema)
        self._partition_by = tuple(partition_by)
        self._format = file_format
        self._options = dict(options or {})

    def has(self, label: str) -> bool:
        """Return whether ``label`` is committed, and finish publishing it if it was interrupted."""
        if is_committed := self.files.exists(self._marker(label)):
            self._complete(label)
        return is_committed

    def folder(self, partition: Partition, name: str) -> PartitionDirectory:
        """Return the directory for load ``name`` in ``partition``, whether or not it exists."""
        return PartitionDirectory(
            partition, name, f"{self._under(self.path, partition)}/load={name}"
        )

    def folders(
        self, partitions: Collection[Partition] | None = None
    ) -> list[PartitionDirectory]:
        """List the live directories in ``partitions`` (default: all), without scanning others."""
        existing = self._partitions_in(self.path)
        selected = (
            existing if partitions is None else [p for p in existing if p in partitions]
        )
        return [
            folder
            for partition in selected
            for folder in self._live_and_retired(partition)[0]
        ]

    def folders_of(self, label: str) -> list[PartitionDirectory]:
        """List the directories appended under ``label``, including superseded ones."""
        manifest = f"{self._marker(label)}/folders.txt"
        lines = (
            self.files.read_text(manifest).splitlines()
            if self.files.exists(manifest)
            else []
        )
        return [
            self.folder(tuple(values), name)
            for name, *values in (s.split("/") for s in lines)
        ]

    def retired(self) -> list[str]:
        """List the paths of superseded directories, which new readers will not open."""
        partitions = self._partitions_in(self.path)
        return [
            folder.path for p in partitions for folder in self._live_and_retired(p)[1]
        ]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of ``partitions`` (default: all) as of this call."""
        return self.read_folders(self.folders(partitions))

    def read_label(self, label: str) -> DataFrame:
        """Read the rows appended under ``label``, even if a rewrite has superseded them."""
        return self.read_folders(self.folders_of(label))

    def read_folders(self, folders: Sequence[PartitionDirectory]) -> DataFrame:
        """Read the rows in the given ``folders`` of this table."""
        return self._load(self.path, [folder.path for folder in folders])

    def stream_appends(
        self,
        name_prefix: str,
        within: Partition = (),
        batch_bytes: int = MAX_BATCH_BYTES,
    ) -> DataFrame:
        """Stream the loads whose names start with ``name_prefix``, without partition columns.

        ``within`` filters on the values of the leading partition columns.
        """
        partition_glob = self._under(
            literal_path(self.path), within + ("*",) * len(self._partition_by)
        )
        schema = self._empty.drop(*self._partition_by).schema
        reader = self.spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        return reader.load(
            f"{partition_glob}/load={name_prefix}*",
            self._format,
            schema,
            **self._options,
        )

    def locate(self, df: DataFrame) -> tuple[DataFrame, set[Partition]]:
        """Materialize ``df`` and collect its target partitions in a single pass."""
        partition_key = concat_ws(
            "/", *[col(name).cast("string") for name in self._partition_by]
        )
        materialized_df, metrics = materialize_with_metrics(
            df, partitions=collect_set(partition_key)
        )
        return materialized_df, {
            tuple(partition.split("/")) for partition in metrics["partitions"]
        }

    def append(
        self, df: DataFrame, label: str | None = None, name: str | None = None
    ) -> None:
        """Append ``df`` unless ``label`` is already committed, making batch replays idempotent.

        Load directories use ``name``, which defaults to the label. An empty ``df`` commits nothing.
        """
        label = label or f"append-{uuid.uuid4().hex}"
        if self.has(label):
            return
        with self.files.staging(self.path) as staging_dir:
            if count := self._write(df, f"{staging_dir}/rows"):
                self._publish_load(staging_dir, label, name or label)
                _LOG.info("appended %d rows to %s as %s", count, self.path, label)

    def append_each(self, df: DataFrame, label_col: str) -> None:
        """Write ``df`` in one pass, appending a load per ``label_col`` value. Labels must be new."""
        with self.files.staging(self.path) as staging_dir:
            count = self._write(
                df.withColumn("label", col(label_col)), staging_dir, "label"
            )
            for folder in sorted(self.files.glob(staging_dir, "label=*")):
                label = folder.removeprefix("label=")
                self._move(f"{staging_dir}/{folder}", f"{staging_dir}/{label}/rows")
                self._publish_load(f"{staging_dir}/{label}", label, label)
            _LOG.info("appended %d rows to %s by %s", count, self.path, label_col)

    def replace(
        self,
        old_folders: Sequence[PartitionDirectory],
        df: DataFrame,
        within: Collection[Partition] | None = None,
        keep_count: bool = False,
    ) -> None:
        """Replace ``old_folders`` with ``df``, whose rows must fall in the ``within`` partitions.

        Each partition is swapped atomically. With ``keep_count``, the staged files are read back
        and published only if their row count matches that of ``old_folders``.
        """
        with self.files.staging(self.path) as staging_dir:
            staged_path = f"{staging_dir}/rows"
            count = self._write(df, staged_path)
            written_partitions = (
                set(self._partitions_in(staged_path)) if count else set()
            )
            if within is not None and not written_partitions <= set(within):
                raise ValueError(
                    f"rows fell outside the partitions rewritten in {self.path}"
                )
            expected_count = (
                self.read_folders(old_folders).count() if keep_count else None
            )
            if (
                keep_count
                and self._load(staged_path, [staged_path]).count() != expected_count
            ):
                raise RuntimeError(f"rewriting {self.path} changed its number of rows")
            for partition in sorted(
                written_partitions | {folder.partition for folder in old_folders}
            ):
                replaced = [
                    folder for folder in old_folders if folder.partition == partition
                ]
                self._publish_edition(
                    self._under(staged_path, partition), partition, replaced
                )
            _LOG.info(
                "replaced %d folders of %s by %d rows",
                len(old_folders),
                self.path,
                count,
            )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace(self.folders(), df)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[Partition] | None = None,
        keep_count: bool = False,
    ) -> None:
        """Apply ``transform`` to ``partitions`` (default: all) and replace them with the result."""
        old_folders = self.folders(partitions)
        self.replace(
            old_folders,
            transform(self.read_folders(old_folders)),
            partitions,
            keep_count,
        )

    def mark_done(self, label: str) -> None:
        """Mark ``label`` as committed for a non-append operation, so that retries can skip it."""
        self.files.make_folder(self._marker(label))

    def _publish_load(self, staged_path: str, label: str, name: str) -> None:
        lines = (
            "/".join([name, *values])
            for values in self._partitions_in(f"{staged_path}/rows")
        )
        self.files.write_text(f"{staged_path}/folders.txt", "\n".join(lines))
        # This rename is the commit point: after it, an interrupted load is rolled forward.
        self._move(staged_path, self._marker(label))
        self._complete(label)

    def _complete(self, label: str) -> None:
        for folder in self.folders_of(label):
            pending_path = self._under(f"{self._marker(label)}/rows", folder.partition)
            if self.files.exists(pending_path):
                self._move(pending_path, folder.path)

    def _publish_edition(
        self,
        staged_path: str,
        partition: Partition,
        old_folders: list[PartitionDirectory],
    ) -> None:
        live, retired = self._live_and_retired(partition)
        if not set(old_folders) <= set(live):
            raise RuntimeError(
                f"another job changed the rows being rewritten in {self.path}"
            )
        versions = [
            int(f.name.removeprefix(EDITION_PREFIX)) for f in live if f.is_edition
        ]
        name = f"{EDITION_PREFIX}{max(versions, default=0) + 1:08d}"
        replaced = "\n".join(folder.name for folder in retired + old_folders)
        self.files.write_text(f"{staged_path}/{REPLACED_NAMES}", replaced)
        self._move(staged_path, self.folder(partition, name).path)

    def _live_and_retired(
        self, partition: Partition
    ) -> tuple[list[PartitionDirectory], list[PartitionDirectory]]:
        names = sorted(self.files.glob(self._under(self.path, partition), "load=*"))
        folders = [self.folder(partition, name.removeprefix("load=")) for name in names]
        replaced = set()
        if editions := [folder for folder in folders if folder.is_edition]:
            replaced = set(
                self.files.read_text(f"{editions[-1].path}/{REPLACED_NAMES}").split()
            )
        live = [folder for folder in folders if folder.name not in replaced]
        return live, [folder for folder in folders if folder.name in replaced]

    def _write(self, df: DataFrame, path: str, *outer_partition_cols: str) -> int:
        observation = Observation()
        partition_cols = [*outer_partition_cols, *self._partition_by]
        output_df = df.select(*self._empty.columns, *outer_partition_cols)
        observed_df = output_df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.save(
            path, self._format, partitionBy=partition_cols, **self._options
        )
        return observation.get["rows"]

    def _load(self, base_path: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self._empty
        reader = self.spark.read.options(basePath=base_path, **self._options)
        df = reader.load(
            list(map(literal_path, paths)), self._format, self._empty.schema
        )
        return df.select(self._empty.columns)

    def _move(self, source: str, target: str) -> None:
        self.files.make_folder(posixpath.dirname(target))
        self.files.rename(source, target)

    def _marker(self, label: str) -> str:
        if not re.fullmatch(r"\w[\w.-]*", label, re.ASCII) or label.startswith(
            EDITION_PREFIX
        ):
            raise ValueError(f"not a usable label: {label!r}")
        return f"{self.path}/_loads/{label}"

    def _partitions_in(self, root: str) -> list[Partition]:
        if not self._partition_by:
            return [()]
        paths = sorted(
            self.files.glob(root, "/".join(f"{name}=*" for name in self._partition_by))
        )
        return [
            tuple(part.partition("=")[2] for part in path.split("/")) for path in paths
        ]

    def _under(self, root: str, partition: Partition) -> str:
        segments = (
            f"{name}={value}" for name, value in zip(self._partition_by, partition)
        )
        return "/".join([root, *segments])
