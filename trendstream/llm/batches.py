"""Utilities for running NumPy code over Arrow batches on executors with bounded memory."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import trendstream
from trendstream.filesystem import FileSystem
from trendstream.functions.columns import ColumnOrName
from trendstream.scratch import get_app_scratch_dir

# Text is processed in chunks of about this size, regardless of Spark's batch size.
CHUNK_BYTES = 3 << 20

Columns = Sequence[pa.Array | np.ndarray | list]

_LIBRARY_FILE = "trendstream-modules.zip"


def with_computed_columns(
    rows: DataFrame,
    source: ColumnOrName,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of ``source``.

    Only ``source`` is serialized to Python workers. Existing columns with the same names are
    replaced.
    """
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_releasing_memory(chunk_array(batch, chunk_bytes)):
                yield _to_record_batch(compute(chunk), arrow_schema).to_struct_array()

    results = arrow_udf(process_batches, spark_schema)(source)
    output_names = {name.lower() for name in spark_schema.names}
    passthrough_columns = [
        quote_identifier(name)
        for name in rows.columns
        if name.lower() not in output_names
    ]
    # Wrap the UDF in a generator (inline) so it is not re-evaluated for each filter on its output.
    return rows.select(*passthrough_columns, inline(array(results)))


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's batches. It must yield columns matching ``schema``."""
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(
            batch for batch in _iter_releasing_memory(batches) if batch.num_rows
        ):
            yield _to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)


def chunk_array(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``limit`` bytes. An oversized value is yielded alone."""
    if pa.types.is_nested(values.type):
        sizes = np.full(len(values), values.nbytes // max(len(values), 1))
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(values):
        end = max(
            np.searchsorted(offsets, offsets[start] + limit, "right") - 1, start + 1
        )
        yield values[start:end]
        start = end


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` at the boundaries that ``chunk_array`` produces for ``column``."""
    for batch in batches:
        start = 0
        for chunk in chunk_array(batch[column], limit):
            yield batch[start : start + len(chunk)]
            start += len(chunk)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``keys`` so that no group spans multiple batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = group_offsets(batch, keys)[-2]
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset.

    Key columns must be numeric and non-null.
    """
    columns = [batch[key].to_numpy() for key in keys]
    key_changed = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(np.r_[True, key_changed, True])


def rows_to_columns(rows: Iterator[tuple], at_once: int = 10_000) -> Iterator[Columns]:
    """Transpose ``rows`` into columnar batches of up to ``at_once`` rows for ``map_batches``."""
    while batch := list(islice(rows, at_once)):
        yield list(zip(*batch))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert ``lengths`` to cumulative offsets, starting at 0 and ending at the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lists(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_strings(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values``, split at element ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_byte_strings(strings: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``to_byte_strings``, returning the values as NumPy ``dtype`` and their offsets."""
    strings = strings.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // itemsize,
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert ``texts`` to UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def as_strings(texts: pa.Array) -> list[str]:
    """Decode ``texts``, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [data.decode(errors="replace") for data in as_bytes(texts)]


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors via shared scratch storage, once per application."""
    if any(path.endswith(_LIBRARY_FILE) for path in spark.sparkContext.listFiles):
        return
    root = Path(trendstream.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(root.rglob("*.py")):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_app_scratch_dir(spark)}/{_LIBRARY_FILE}"
    FileSystem(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(FileSystem(spark, path).qualified(path))


def _iter_releasing_memory(inputs: Iterable) -> Iterator:
    """Iterate over ``inputs``, releasing unused Arrow memory after each item.

    Otherwise the memory pool retains hundreds of megabytes, even in an idle worker.
    """
    for item in inputs:
        yield item
        pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
