"""Test helpers for building inputs, reading sample tables without Spark, and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import ceil, col, cume_dist
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendstream.filesystem import FileSystem
from trendstream.plans.sql import get_equivalent_sql, with_shared_views
from trendstream.schemas import TABLE_SCHEMAS
from trendstream.scratch import materialize, new_scratch_path

T0 = datetime(2024, 3, 9)


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from ``T0``, the start time of the sample tables."""
    return T0 + timedelta(seconds=seconds, **timedelta_kwargs)


def format_created_at(timestamp: datetime) -> str:
    """Format ``timestamp`` as a post's ``created_at`` string."""
    return timestamp.strftime("%a %b %d %H:%M:%S +0000 %Y")


def create_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[table])
    return spark.createDataFrame(
        [[row.get(name) for name in schema.names] for row in rows], schema
    )


def post(
    post_id: int, timestamp: datetime = T0, tags: list | None = None, **overrides
) -> dict:
    """Build a synthetic row for the posts table, created and received at ``timestamp``."""
    entities = None if tags is None else {"hashtags": [{"text": tag} for tag in tags]}
    defaults = {
        "post_id": post_id,
        "received_at": timestamp,
        "created_at": format_created_at(timestamp),
        "user_id": 1,
    }
    return defaults | {"entities": entities} | overrides


def create_occurrences_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of hashtag occurrences from ``(timestamp, term)`` pairs."""
    schema = "report string, term_time timestamp, term string"
    return spark.createDataFrame([("hashtags", *row) for row in rows], schema)


def evaluate(
    spark: SparkSession, values: list, expression: Column, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` on a ``value`` column built from ``values``, preserving order."""
    df = spark.createDataFrame([[value] for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def read_text(folder: Path) -> str:
    """Read and concatenate all part files under ``folder``, sorted by path."""
    return b"".join(
        path.read_bytes() for path in sorted(folder.rglob("part-*"))
    ).decode()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final plan once ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(after: bool = False) -> Iterator[None]:
    """Raise ``Stopped`` just before any table's next commit, or just after if ``after`` is set."""
    original_rename = FileSystem.rename

    def rename_with_failure(fs: FileSystem, source: str, target: str) -> None:
        is_commit = "/_loads/" in target or "/load=edition-" in target
        if after or not is_commit:
            original_rename(fs, source, target)
        if is_commit:
            raise Stopped

    with patch.object(FileSystem, "rename", rename_with_failure):
        yield


def replay(
    df: DataFrame,
    order_by: Column | str,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Stream ``df`` in batches of ascending ``order_by``, running the job after each batch."""
    spark = df.sparkSession
    source_dir = new_scratch_path(df.sparkSession, "inbox")
    cumulative_fraction = cume_dist().over(Window.orderBy(order_by))
    batched_df = materialize(
        df.withColumn("instalment", ceil(cumulative_fraction * num_batches - 1e-9))
    )
    for batch_number in range(1, num_batches + 1):
        batch_df = batched_df.where(col("instalment") == batch_number).drop(
            "instalment"
        )
        batch_df.write.parquet(source_dir, mode="append")
        start_job(
            spark.readStream.schema(df.schema).parquet(source_dir)
        ).awaitTermination()


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each input table to ``folder`` as Parquet and return the folder path."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read an input table as a list of dicts with timezone-naive UTC timestamps."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [
        {
            k: v.replace(tzinfo=None) if isinstance(v, datetime) else v
            for k, v in row.items()
        }
        for row in rows
    ]


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB with the shared views available and return its rows."""
    return _execute_sql(data_dir, with_shared_views(statement))[1]


def expected_rows(query: Callable, data_dir: str) -> list[tuple]:
    """Return the rows produced by the query's equivalent SQL."""
    return _execute_sql(data_dir, get_equivalent_sql(query))[1]


def assert_matches_sql(query: Callable, spark: SparkSession, data_dir: str) -> None:
    """Assert that the query returns the same columns and rows as its equivalent SQL."""
    columns, expected = _execute_sql(data_dir, get_equivalent_sql(query))
    result = query(spark, data_dir)
    assert result.columns == columns
    assert_rows_equal(result, expected)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a small tolerance.
    """
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _execute_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def _sorted_rows(rows: DataFrame | Iterable) -> list:
    def floats_last_sort_key(row: tuple) -> tuple[str, str]:
        return repr([value for value in row if type(value) is not float]), repr(row)

    normalised_rows = map(
        _normalise_value, rows.collect() if isinstance(rows, DataFrame) else rows
    )
    return sorted(normalised_rows, key=floats_last_sort_key)


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalise_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
