"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task, which is fine except for hot groups.
Those are split into slices. Each slice is windowed independently, then combined with the aggregate
carried over from the group's earlier slices.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    from_json,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    split,
    struct,
    when,
)

from trendstream.functions.columns import ColumnOrName, as_column
from trendstream.operators.sizing import repartition_by_keys
from trendstream.operators.skew import SLICE_COLUMN, split_hot_groups, with_slices
from trendstream.scratch import cached, materialize

_GROUP_COLUMN = "_group"
# In each partition, ``monotonically_increasing_id`` starts at the partition ID times this value.
_IDS_PER_TASK = 2**33
# Spark's limit on values tracked by ``approx_top_k``. Counts are exact while all are tracked.
_TRACKED_VALUES = 1_000_000


class RunningAggregate(NamedTuple):
    """An associative ``aggregate`` of ``value``; ``combine`` merges two partial results."""

    value: Column
    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]
    includes_own_row: bool

    def over(self, window: WindowSpec, name: str) -> Column:
        """Return the running aggregate of column ``name`` over an ordered ``window``."""
        frame_end = Window.currentRow if self.includes_own_row else -1
        return self.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum of ``value``, including the current row."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b), True
    )


def row_position() -> RunningAggregate:
    """Return the 1-based row number within each group."""
    return running_sum(lit(1))


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum ``value`` over all preceding rows; null for a group's first row."""
    return RunningAggregate(as_column(value), F.max, greatest, False)


def with_running(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group, sorted by ``order``. An empty ``by`` means one group."""
    if not by:
        return with_running_in_slices(
            with_slices(rows, order), by, order, SLICE_COLUMN, **columns
        )
    small_groups, hot_groups, _ = split_hot_groups(rows, by)
    window = Window.partitionBy(*by).orderBy(*order)
    result = _with_values(small_groups, columns).withColumns(
        {name: agg.over(window, name) for name, agg in columns.items()}
    )
    if hot_groups is None:
        return result
    sliced = with_slices(hot_groups, [*by, *order])
    return result.unionByName(
        with_running_in_slices(sliced, by, order, SLICE_COLUMN, **columns)
    )


def with_running_in_slices(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    slices: ColumnOrName,
    **columns: RunningAggregate,
) -> DataFrame:
    """Like ``with_running``, but with caller-supplied ``slices``, such as offset ranges.

    ``slices`` must be non-decreasing along ``order``, and each slice of a group must be small.
    """
    # Wrap the group key in a struct to make the join null-safe.
    key_columns = {
        SLICE_COLUMN: as_column(slices),
        _GROUP_COLUMN: struct(*by or [lit(0)]),
    }
    sliced = _with_values(rows, columns).withColumns(key_columns)
    window = Window.partitionBy(SLICE_COLUMN, _GROUP_COLUMN).orderBy(*order)
    results = {
        name: agg.combine(col("_carried")[name], agg.over(window, name))
        for name, agg in columns.items()
    }
    carryover = _compute_slice_carryover(sliced, columns)
    # The join and the window share one shuffle.
    joined = repartition_by_keys(sliced, SLICE_COLUMN, _GROUP_COLUMN).join(
        carryover, [SLICE_COLUMN, _GROUP_COLUMN], "left"
    )
    return joined.withColumns(results).drop(SLICE_COLUMN, _GROUP_COLUMN, "_carried")


def with_row_numbers(rows: DataFrame, by: str, order: str) -> DataFrame:
    """Add a 0-based ``row_no`` within each group, sorted by ``order``.

    Uses a single range shuffle regardless of group size. The number of groups must be bounded,
    and the ``by`` column must not contain nulls.
    """
    with_partition_id = rows.withColumn("_task", spark_partition_id())
    range_partitioned = with_partition_id.repartitionByRange(by, order, "_task")
    materialized, task_stats = _materialize_with_sizes(
        _numbered_in_tasks(range_partitioned, by, order), by
    )
    first_row_no = col("_task") * _IDS_PER_TASK + _preceding_row_count(["_task"], by)
    return _renumber_contiguously(
        materialized, task_stats.withColumn("first_no", first_row_no), [by], "_task"
    )


@contextmanager
def numbered_by_task(rows: DataFrame, order: str) -> Iterator[DataFrame]:
    """Yield ``rows`` with a contiguous 0-based ``row_no``, without shuffling them.

    Each task numbers its own rows by ``order``, and tasks are ordered by their first row. The
    result is only valid inside the ``with`` block.
    """
    with cached(_numbered_in_tasks(rows, order)) as numbered:
        task_stats = numbered.groupBy("_task").agg(
            count("*").alias("size"),
            F.min("row_no").alias("first_no"),
            F.min(order).alias("at"),
        )
        yield _renumber_contiguously(numbered, task_stats, [], "at", "_task")


def _numbered_in_tasks(rows: DataFrame, *order: str) -> DataFrame:
    return rows.sortWithinPartitions(*order).withColumns(
        {"_task": spark_partition_id(), "row_no": monotonically_increasing_id()}
    )


def _materialize_with_sizes(
    numbered: DataFrame, by: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``numbered`` and count rows (``size``) per task and group in the same pass."""
    observation = Observation()
    max_tracked = lit(_TRACKED_VALUES)
    counts = call_function(
        "approx_top_k", concat_ws("/", "_task", by), max_tracked, max_tracked
    )
    materialized = materialize(
        numbered.observe(observation, counts.alias("sizes"), count("*").alias("total"))
    )
    sizes = dict(observation.get["sizes"])
    if sum(sizes.values()) != observation.get["total"]:
        raise RuntimeError(
            f"cannot number rows in more than {_TRACKED_VALUES} tasks and groups"
        )
    size_entries = explode(from_json(lit(json.dumps(sizes)), "map<string, bigint>"))
    task_stats = numbered.sparkSession.range(1, numPartitions=1).select(
        size_entries.alias("place", "size")
    )
    key_parts = split("place", "/", 2)
    group_type = numbered.schema[by].dataType
    task = key_parts[0].cast("int").alias("_task")
    group = key_parts[1].cast(group_type).alias(by)
    return materialized, task_stats.select(task, group, "size")


def _preceding_row_count(by: Sequence[str], *order: str) -> Column:
    return F.sum("size").over(Window.partitionBy(*by).orderBy(*order)) - col("size")


def _renumber_contiguously(
    numbered: DataFrame, task_stats: DataFrame, by: Sequence[str], *task_order: str
) -> DataFrame:
    """Offset each task's row numbers so that they are contiguous within each group.

    ``task_stats`` holds the ``size`` and ``first_no`` for each task and group.
    """
    preceding_count = _preceding_row_count(by, *task_order)
    # Safe to broadcast: at most one row per task plus one per group, regardless of input size.
    offsets = task_stats.select(
        "_task", *by, (preceding_count - col("first_no")).alias("_shift")
    )
    joined = numbered.join(broadcast(offsets), ["_task", *by])
    return joined.withColumn("row_no", col("row_no") + col("_shift")).drop(
        "_task", "_shift"
    )


def _with_values(rows: DataFrame, columns: Mapping[str, RunningAggregate]) -> DataFrame:
    return rows.withColumns({name: agg.value for name, agg in columns.items()})


def _compute_slice_carryover(
    sliced: DataFrame, columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each slice after a group's first, aggregate all of the group's preceding slices."""
    totals = sliced.groupBy(SLICE_COLUMN, _GROUP_COLUMN).agg(
        *[agg.aggregate(name).alias(name) for name, agg in columns.items()]
    )
    preceding_window = (
        Window.partitionBy(_GROUP_COLUMN)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = [
        agg.aggregate(name).over(preceding_window).alias(name)
        for name, agg in columns.items()
    ]
    has_preceding = count("*").over(preceding_window) > 0
    return totals.select(
        SLICE_COLUMN,
        _GROUP_COLUMN,
        when(has_preceding, struct(*carryover)).alias("_carried"),
    ).filter(col("_carried").isNotNull())
