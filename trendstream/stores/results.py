"""Helpers for writing batch job results so that jobs are safe to rerun."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trendstream.filesystem import FileSystem, literal_path
from trendstream.stores.load_table import LoadTable


def save_result(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    table = LoadTable(df.sparkSession, path, schema)
    table.overwrite(df)
    return table.read()


@contextmanager
def new_export(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path, then rename it to the next ``<path>/run-<n>`` on success."""
    fs = FileSystem(spark, path)
    with fs.staging(path) as staging_dir:
        yield f"{staging_dir}/run"
        run_numbers = [
            int(name.removeprefix("run-")) for name in fs.glob(path, "run-*")
        ]
        fs.rename(
            f"{staging_dir}/run", f"{path}/run-{max(run_numbers, default=0) + 1:06d}"
        )


def write_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless the path already exists, and return the stored data."""
    fs = FileSystem(df.sparkSession, path)
    if not fs.exists(path):
        with fs.staging(posixpath.dirname(path)) as staging_dir:
            df.write.parquet(staging_dir)
            fs.rename(staging_dir, path)
    return df.sparkSession.read.schema(df.schema).parquet(literal_path(path))
