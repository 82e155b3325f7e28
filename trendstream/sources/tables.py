"""Readers for input tables, each stored as a file or directory at ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from trendstream.operators.word_lists import Vocabulary
from trendstream.schemas import TABLE_SCHEMAS

# Maximum input size per micro-batch, regardless of the streaming job's backlog.
MAX_BATCH_BYTES = 64 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """Load the standard stop words and the watch words from the ``word_lists`` table."""
    return Vocabulary.from_lists(read_table(spark, folder, "word_lists"))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream an input table's existing and new files in size-limited micro-batches.

    If ``batch_bytes`` is None, each batch holds all available data, for jobs that do their own
    batching.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # A streaming source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
