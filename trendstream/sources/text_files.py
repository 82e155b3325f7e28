"""Text file I/O for lines, delimited records, captured feeds and exports."""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    decode,
    get_json_object,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    struct,
    url_decode,
    when,
)

from trendstream.concurrency import run_concurrently
from trendstream.filesystem import FileSystem
from trendstream.functions.columns import ColumnOrName, let
from trendstream.functions.times import parse_created_at
from trendstream.sources.tables import MAX_BATCH_BYTES, create_empty_df

_LINES_SCHEMA = (
    "file_name string, line_id struct<block: bigint, row: bigint>, line string"
)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all UTF-8 files under ``folder`` as ``(file_name, line_id, line)`` rows.

    ``file_name`` is relative to ``folder``. ``line_id`` orders the lines within a file, even when
    it is split across tasks. Returns an empty DataFrame if ``folder`` does not exist.
    """
    fs = FileSystem(spark, folder)
    if not fs.exists(folder):
        return create_empty_df(spark, _LINES_SCHEMA)
    # Spark reports the path as a URI, where "+" is a literal and must not decode to a space.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    depth = len([segment for segment in fs.qualified(folder).split("/") if segment])
    file_name = regexp_replace(path, rf"^(?:[^/]+/+){{1,{depth}}}", "")
    line_id = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(folder, recursiveFileLookup=True).select(
        file_name.alias("file_name"),
        line_id.alias("line_id"),
        col("value").alias("line"),
    )


def read_delimited(
    spark: SparkSession, path: str, delimiter: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read non-empty delimited records into a ``record`` column, treating line breaks as data."""
    raw_df = spark.read.option("encoding", encoding).text(path, lineSep=delimiter)
    # The reader applies the encoding only to the delimiter and returns the record's raw bytes.
    records = raw_df.select(col("value").cast("binary").alias("data"))
    if encoding.upper().replace("-", "") != "UTF8":
        records = _restore_leading_bytes(records)
    return records.filter(length("data") > 0).select(
        decode("data", encoding).alias("record")
    )


def read_feed_files(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    batch_bytes: int = MAX_BATCH_BYTES,
    by_creation: bool = False,
) -> DataFrame:
    """Read a captured JSON Lines feed as ``(file_name, block, received_at, line)`` rows.

    ``received_at`` is the file modification time or, with ``by_creation``, the post's
    ``created_at`` if it can be parsed. ``block`` is the starting byte offset of the file split.
    """
    reader = (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if streaming
        else spark.read
    )
    timestamp = col("_metadata.file_modification_time")
    if by_creation:
        timestamp = coalesce(
            let(get_json_object("value", "$.created_at"), parse_created_at), timestamp
        )
    return reader.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        timestamp.alias("received_at"),
        col("value").alias("line"),
    )


def with_row_positions(lines: DataFrame) -> DataFrame:
    """Add a ``row`` ID that is consecutive within each block. Expects a batch in read order."""
    return lines.withColumn("row", monotonically_increasing_id())


def with_line_numbers(subset_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the file line number as ``line_id`` to a subset of ``lines``. Requires row positions."""
    block_stats = lines.groupBy("file_name", "block").agg(
        count("*").alias("n"), F.max("row").alias("last")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = block_stats.select(
        "file_name", "block", (last_line_no - col("last")).alias("shift")
    )
    joined_df = subset_df.join(offsets_df, ["file_name", "block"])
    return joined_df.withColumn("line_id", col("row") + col("shift")).drop("shift")


def write_text(
    df: DataFrame,
    text_col: ColumnOrName,
    path: str,
    order: Sequence[ColumnOrName] = (),
    folders: Sequence[str] = (),
    line_sep: str = "\n",
) -> None:
    """Write ``text_col`` to UTF-8 files in a new directory, partitioned by the ``folders`` columns.

    The output is sorted by ``order`` when read in file name order. The sort uses range
    partitioning, so even a heavily skewed group is spread across many files.
    """
    if order:
        df = df.orderBy(*folders, *order)
    df.select(*folders, text_col).write.partitionBy(*folders).text(
        path, lineSep=line_sep
    )


def _restore_leading_bytes(records: DataFrame) -> DataFrame:
    """Restore the three leading bytes that Spark strips from a file as a UTF-8 BOM.

    In other encodings these bytes are data. No Spark reader exposes them, so each file's header
    is read directly.
    """
    spark = records.sparkSession
    uris = records.inputFiles()

    def read_header(uri: str) -> bytes:
        return FileSystem(spark, unquote(uri)).read_bytes(
            unquote(uri), len(BOM_UTF8) + 1
        )

    headers = run_concurrently(spark, read_header, uris, at_once=32)
    bom_uris = [
        uri for uri, header in zip(uris, headers) if header.startswith(BOM_UTF8)
    ]
    if not bom_uris:
        return records
    # inputFiles() and _metadata.file_path differ in the number of slashes after the URI scheme.
    uri = regexp_replace("_metadata.file_path", "/+", "/")
    has_bom = uri.isin([re.sub("/+", "/", bom_uri) for bom_uri in bom_uris])
    is_bom_block = has_bom & (col("_metadata.file_block_start") == 0)
    bom_blocks_df = with_row_positions(
        records.filter(is_bom_block).withColumn("uri", uri)
    )
    is_first = row_number().over(Window.partitionBy("uri").orderBy("row")) == 1
    restored = when(is_first, concat(lit(BOM_UTF8), "data")).otherwise(col("data"))
    # A file containing only the BOM yields no records, so add one for each such file.
    bom_only_df = spark.range(headers.count(BOM_UTF8)).select(lit(BOM_UTF8))
    return (
        records.filter(~is_bom_block)
        .union(bom_blocks_df.select(restored))
        .union(bom_only_df)
    )
