"""Utilities to write, read and inspect file-based datasets in any Spark-supported format."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    least,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    split,
    substr,
)

from trendstream.filesystem import FileSystem, literal_path

# Maps this library's write modes to Spark save modes.
WRITE_MODES = {"create": "errorifexists", "append": "append", "overwrite": "overwrite"}

_PART_FILE_PATTERN = r"^part-(?:[mr]-)?([0-9]+)"
_LATEST_PATTERN = re.compile(r"#LATEST(?:\{([0-9]+)\})?")


def write_dataset(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "create",
    **options: str,
) -> None:
    """Write ``df`` to ``path``. Fails if the path exists, unless appending or overwriting."""
    if mode not in WRITE_MODES:
        raise ValueError(f"the mode is one of {tuple(WRITE_MODES)}, got {mode!r}")
    if mode == "create" and FileSystem(df.sparkSession, path).exists(path):
        raise FileExistsError(f"{path} exists; append to it, or ask to overwrite it")
    df.write.save(path, file_format, WRITE_MODES[mode], **options)


def list_part_files(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """Group ``part-N``, ``part-m-N`` and ``part-r-N`` file paths (any suffix) by part number."""
    parts = defaultdict(list)
    for entry in FileSystem(spark, folder).entries(folder):
        if not entry.is_folder and (match := re.match(_PART_FILE_PATTERN, entry.name)):
            parts[int(match[1])].append(f"{folder}/{entry.name}")
    return dict(parts)


def get_part_paths(
    spark: SparkSession, folder: str, parts: Sequence[int] | None = None
) -> list[str]:
    """Return glob-escaped paths for ``parts`` (default: all). Raises if any part is missing."""
    available = list_part_files(spark, folder)
    requested = set(available if parts is None else parts)
    if not requested:
        raise FileNotFoundError(f"no part files to read in {folder}")
    if missing := requested - set(available):
        raise FileNotFoundError(
            f"{folder} has no part {', '.join(map(str, sorted(missing)))}"
        )
    return [
        literal_path(path)
        for part_no in sorted(requested)
        for path in available[part_no]
    ]


def read_parts(
    spark: SparkSession,
    folder: str,
    parts: Sequence[int] | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the given ``parts`` (default: all) and add a ``part_no`` column."""
    df = spark.read.load(get_part_paths(spark, folder, parts), file_format, **options)
    part_no = regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, 1).cast("int")
    return df.withColumn("part_no", part_no)


def sample_part_numbers(
    spark: SparkSession, folder: str, n: int, seed: int | None = None
) -> list[int]:
    """Return ``n`` random part numbers, for sampling a large dataset without a full scan."""
    available = sorted(list_part_files(spark, folder))
    if n > len(available):
        raise ValueError(f"{folder} has only {len(available)} parts, not {n}")
    return random.Random(seed).sample(available, n)


def resolve_latest(spark: SparkSession, path: str) -> str:
    """Replace each ``#LATEST`` segment of ``path`` with the most recently modified child.

    ``#LATEST{n}`` expands to n such segments. Ties are broken by ascending name.
    """
    segments: list[str] = []
    for segment in path.split("/"):
        if match := _LATEST_PATTERN.fullmatch(segment):
            for _ in range(int(match[1] or 1)):
                segments.append(_find_latest_child(spark, "/".join([*segments, "."])))
        else:
            segments.append(segment)
    return "/".join(segments)


def read_latest(
    spark: SparkSession, path: str, file_format: str = "parquet", **options: str
) -> DataFrame:
    """Resolve the ``#LATEST`` segments in ``path`` and read that snapshot."""
    return spark.read.load(
        literal_path(resolve_latest(spark, path)), file_format, **options
    )


def list_files(
    spark: SparkSession, root: str, max_depth: int | None = None
) -> DataFrame:
    """List data files as ``(path, size, modified)``, relative to ``root``, without opening them.

    Excludes empty files, hidden files and files nested more than ``max_depth`` directories deep.
    """
    prefix = FileSystem(spark, root).qualified(root).rstrip("/")
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True).select(
        substr("path", lit(len(prefix) + 2)).alias("path"),
        col("length").alias("size"),
        col("modificationTime").alias("modified"),
    )
    data_files = files.filter((col("size") > 0) & ~col("path").rlike("(?:^|/)[_.]"))
    if max_depth is None:
        return data_files
    return data_files.filter(regexp_count("path", lit("/")) <= max_depth)


def aggregate_directory_stats(
    files: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Roll up size, file count and last modified time per ``folder``, down to ``max_depth``."""
    segments = split("path", "/")
    depth_limit = least(size(segments) - 1, lit(max_depth))
    folder = array_join(F.slice(segments, 1, col("depth")), "/")
    return (
        files.withColumn("depth", explode(sequence(lit(0), depth_limit)))
        .groupBy(folder.alias("folder"), "depth")
        .agg(
            F.sum("size").alias("total_bytes"),
            count("*").alias("files"),
            F.max("modified").alias("last_modified"),
        )
    )


def _find_latest_child(spark: SparkSession, folder: str) -> str:
    fs = FileSystem(spark, folder)
    if not fs.is_folder(folder):
        raise NotADirectoryError(f"#LATEST needs a folder, but {folder} is none")
    children = fs.entries(folder)
    if not children:
        raise FileNotFoundError(f"#LATEST found nothing in {folder}")
    return min(children, key=lambda child: (-child.modified_ms, child.name)).name
