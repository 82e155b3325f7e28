"""Reader and writer for a compressed, splittable dataset of token ids.

A dataset is a directory of three Parquet tables, so Spark's committers and readers work on any
storage:

- ``frequencies``: the rANS frequency table, computed over all documents and shared by all blocks.
- ``frames``: data files in document order. Each row covers consecutive complete documents and
  stores their document ids and lengths, a checksum of that index, and the ``checkpoints`` and
  ``words`` of their encoded blocks (see ``rans``).
- ``files``: a manifest with each file's token count and starting offset.
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from trendstream.filesystem import FileSystem, literal_path
from trendstream.llm import batches
from trendstream.llm.rans import Coder, CorruptBlockError, scaled_frequencies
from trendstream.llm.tokenization import Vocabulary, tokenize
from trendstream.operators.sizing import broadcast_if_small, choose_num_partitions
from trendstream.scratch import materialize, workspace

_FREQUENCIES_SCHEMA = "token int, frequency long"
_FRAMES_SCHEMA = (
    "file int, start_in_file long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "checkpoints binary, words binary"
)
_STORED_FRAMES_SCHEMA = f"{_FRAMES_SCHEMA}, index_hash long"
_FILES_SCHEMA = "file int, size long, file_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_FRAME_BYTES = 4 << 20
# Frames are large and already compressed. Small row groups keep them cheap to split and to read.
_FRAME_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class IncompleteDatasetError(ValueError):
    """Raised when the token counts of a dataset's files do not match its manifest."""


def write_token_files(
    documents: DataFrame, path: str, vocabulary: Vocabulary, file_tokens: int = 1 << 27
) -> None:
    """Tokenize ``documents`` and write them, sorted by ``doc_id``, to the new directory ``path``.

    Files average at most ``file_tokens`` tokens. Rows with a null ``doc_id`` sort first. Rows with
    a duplicate ``doc_id`` are all written, ordered by a hash of their token ids. A null or blank
    text produces only the end-of-document token. Empty input produces a valid, empty dataset.

    The directory is committed atomically, so an interrupted job can safely be rerun.
    If it already exists, it is left unchanged and ``FileExistsError`` is raised.
    """
    spark = documents.sparkSession
    path = path.rstrip("/")
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(f"{path} already exists")
    with workspace(spark), fs.staging(
        posixpath.dirname(fs.qualified(path))
    ) as staging_dir:
        tokens = materialize(
            tokenize(documents, vocabulary).select("doc_id", "ids"), "zstd"
        )
        count_ids = partial(_count_ids, vocabulary=vocabulary)
        partial_counts = batches.map_batches(tokens, count_ids, _FREQUENCIES_SCHEMA)
        counts = _to_dense_array(partial_counts.groupBy("token").sum("frequency"))
        frequencies = scaled_frequencies(counts)
        table = {
            "token": np.arange(len(counts), dtype=np.int32),
            "frequency": frequencies,
        }
        spark.createDataFrame(pa.table(table)).coalesce(1).write.parquet(
            f"{staging_dir}/frequencies"
        )

        num_files = max(
            math.ceil(counts.sum() / file_tokens), choose_num_partitions(tokens)
        )
        frames = _build_encoded_frames(
            tokens, num_files, frequencies, vocabulary.id_type
        )
        frames.write.options(**_FRAME_OPTIONS).parquet(f"{staging_dir}/frames")

        # An unpartitioned window is safe here because there is only one row per file.
        file_start = F.sum("size").over(Window.orderBy("file")) - col("size")
        manifest = _file_sizes(spark, staging_dir).withColumn("file_start", file_start)
        manifest.write.parquet(f"{staging_dir}/files")
        fs.rename(staging_dir, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the dataset, and ``ids`` holds little-endian 32-bit
    integers. A missing or duplicated file raises ``IncompleteDatasetError`` immediately. A corrupt
    block or index fails the job that reads it.
    """
    manifest = _read_table(spark, path, "files", _FILES_SCHEMA)
    sizes = manifest.join(
        _file_sizes(spark, path).toDF("file", "found"), "file", "full"
    )
    if mismatch := sizes.filter("NOT size <=> found").first():
        raise IncompleteDatasetError(
            f"file {mismatch.file} of {path} holds {mismatch.found or 0} ids, not {mismatch.size or 0}"
        )
    frequencies = _to_dense_array(
        _read_table(spark, path, "frequencies", _FREQUENCIES_SCHEMA)
    )
    decode = partial(
        _decode_frames, frequencies=spark.sparkContext.broadcast(frequencies)
    )
    frames = _read_table(spark, path, "frames", _STORED_FRAMES_SCHEMA).join(
        broadcast_if_small(manifest), "file"
    )
    checked_frames = frames.withColumn("is_intact", col("index_hash") == _index_hash())
    return batches.map_batches(checked_frames, decode, _DOCUMENTS_SCHEMA)


def _build_encoded_frames(
    tokens: DataFrame, files: int, frequencies: np.ndarray, id_type: str
) -> DataFrame:
    """Encode ``tokens`` into frames in document order, with one partition per output file."""
    # The row index acts as a salt, so heavily duplicated rows can spread across several files.
    range_keys = ["doc_id", xxhash64("ids"), "row"]
    indexed_df = tokens.withColumn("row", col("_metadata.row_index"))
    sorted_df = indexed_df.repartitionByRange(files, *range_keys).sortWithinPartitions(
        *range_keys[:2]
    )
    broadcast_frequencies = tokens.sparkSession.sparkContext.broadcast(frequencies)
    encode = partial(_encode_frames, frequencies=broadcast_frequencies, id_type=id_type)
    return batches.map_batches(sorted_df, encode, _FRAMES_SCHEMA).withColumn(
        "index_hash", _index_hash()
    )


def _index_hash() -> Column:
    """Return a checksum of a frame's document index; block checks cover only the token ids."""
    return xxhash64("file", "start_in_file", "doc_ids", "doc_tokens")


def _file_sizes(spark: SparkSession, path: str) -> DataFrame:
    frames = _read_table(spark, path, "frames", _STORED_FRAMES_SCHEMA)
    return frames.groupBy("file").agg(F.sum("n_tokens").alias("size"))


def _read_table(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(literal_path(f"{path}/{table}"))


def _to_dense_array(df: DataFrame) -> np.ndarray:
    """Collect ``(token id, value)`` rows, at most one per id, into an array indexed by id."""
    tokens, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(tokens.max(initial=0) + 1, np.int64)
    dense[tokens] = values
    return dense


def _count_ids(
    tokens: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[batches.Columns]:
    counts = np.zeros(vocabulary.size, np.int64)
    for batch in batches.chunk_batches(tokens, "ids"):
        ids, _ = batches.from_byte_strings(batch["ids"], vocabulary.id_type)
        counts += np.bincount(ids, minlength=vocabulary.size)
    yield np.flatnonzero(counts), counts[counts > 0]


def _encode_frames(
    tokens: Iterator[pa.RecordBatch], frequencies: Broadcast, id_type: str
) -> Iterator[batches.Columns]:
    coder, file_id, start = Coder(frequencies.value), TaskContext.get().partitionId(), 0
    for frame in batches.chunk_batches(tokens, "ids", _FRAME_BYTES):
        ids, offsets = batches.from_byte_strings(frame["ids"], id_type)
        doc_index = frame["doc_id"].to_pylist(), np.diff(offsets)
        yield [
            [value]
            for value in (file_id, start, len(ids), *doc_index, *coder.encode(ids))
        ]
        start += len(ids)


def _decode_frames(
    frames: Iterator[pa.RecordBatch], frequencies: Broadcast
) -> Iterator[batches.Columns]:
    coder = Coder(frequencies.value)
    for frame in (row.as_py() for batch in frames for row in batch.to_struct_array()):
        if not frame["is_intact"]:
            raise CorruptBlockError(f"an index in file {frame['file']} is damaged")
        ids = coder.decode(frame["checkpoints"], frame["words"], frame["n_tokens"])
        offsets = batches.lengths_to_offsets(frame["doc_tokens"])
        starts = frame["file_start"] + frame["start_in_file"] + offsets[:-1]
        yield frame["doc_ids"], starts, frame["doc_tokens"], batches.to_byte_strings(
            ids, offsets
        )
