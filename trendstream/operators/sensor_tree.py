"""Sensor hierarchy rollups, in which a reading also counts toward all ancestors of its sensor."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    when,
)

from trendstream.scratch import materialize_counting


class Hierarchy(NamedTuple):
    """The distinct ``(sensor_name, ancestor)`` pairs, and the sensors that are part of a cycle."""

    ancestors: DataFrame
    cyclic: DataFrame


def build_sensor_hierarchy(sensors: DataFrame) -> Hierarchy:
    """Resolve each sensor's ancestors by following ``parents`` transitively.

    A sensor in a cycle has its parent edges removed, but can still be an ancestor of other sensors.
    """
    edges = sensors.select("sensor_name", explode("parents").alias("ancestor")).dropna()
    closure = _compute_transitive_closure(edges)
    cyclic = closure.filter(col("sensor_name") == col("ancestor")).select("sensor_name")
    if not cyclic.isEmpty():
        closure = _compute_transitive_closure(
            edges.join(cyclic, "sensor_name", "left_anti")
        )
    return Hierarchy(closure, cyclic)


def roll_up(stats: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Roll up each sensor's ``compute_window_stats`` output into its ancestors.

    Only aggregated statistics are propagated, never raw readings. ``own_count`` is the number of
    readings recorded directly on the target sensor.
    """
    ancestor_lists = ancestors.groupBy("sensor_name").agg(
        collect_list("ancestor").alias("ancestors")
    )
    self_and_ancestors = concat(array("sensor_name"), coalesce("ancestors", array()))
    is_self = col("receiver") == col("sensor_name")
    return (
        stats.join(ancestor_lists, "sensor_name", "left")
        .withColumn("receiver", explode(self_and_ancestors))
        .groupBy("receiver", "window_end")
        .agg(
            F.sum("count").alias("count"),
            F.sum("total").alias("total"),
            (F.sum("total") / F.sum("count")).alias("mean"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
            F.sum(when(is_self, col("count")).otherwise(0)).alias("own_count"),
        )
        .withColumnRenamed("receiver", "sensor_name")
    )


def _compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs connected by a path. Each iteration doubles the path length covered."""
    closure, previous_count = edges.distinct(), None
    while True:
        paths = closure.toDF("sensor_name", "via").join(
            closure.toDF("via", "ancestor"), "via"
        )
        closure, current_count = materialize_counting(
            closure.union(paths.drop("via")).distinct()
        )
        if current_count == previous_count:
            return closure
        previous_count = current_count
