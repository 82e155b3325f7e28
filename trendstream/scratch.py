"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from trendstream.filesystem import FileSystem

_WORKSPACE: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendstream-"))
    return sc.getCheckpointDir()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope scratch data to a new directory that is deleted on exit.

    DataFrames that read this data must not be used after the block. Scratch data written outside
    a workspace is not cleaned up, since a caller may still be reading it.
    """
    parent_dir = get_app_scratch_dir(spark)
    with FileSystem(spark, parent_dir).staging(parent_dir) as workspace_dir:
        token = _WORKSPACE.set(workspace_dir)
        try:
            yield
        finally:
            _WORKSPACE.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active workspace or the application's scratch directory."""
    return (
        f"{_WORKSPACE.get() or get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch path for the job's output."""
    return out_dir or new_scratch_path(spark, "output")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to scratch storage as Parquet and reading them back.

    This truncates the lineage and freezes non-deterministic values. It also gives the planner
    the table's actual size, so a join broadcasts it only if it is under the threshold.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_counting(
    rows: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them, or only those matching ``where``, in the same pass."""
    count = F.count("*") if where is None else F.count(when(where, 1))
    materialized, metrics = materialize_with_metrics(rows, count=count)
    return materialized, metrics["count"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across several outputs, and unpersist on exit.

    The lineage is preserved, so blocks lost with an executor are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory, which outlives individual workspaces."""
    return f"{get_scratch_root(spark)}/trendstream-{spark.sparkContext.applicationId}"
