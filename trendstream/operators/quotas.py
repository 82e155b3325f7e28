"""Check each client's windowed metrics against sensor quotas."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    unix_micros,
    when,
)

from trendstream.functions.columns import is_finite
from trendstream.functions.times import MINUTE, to_micros
from trendstream.operators.metrics import SERIES_KEY
from trendstream.operators.sizing import broadcast_if_small
from trendstream.operators.skew import join_skewed

QUOTA_COLUMNS = ["quota_stat", "quota_bound", "quota_is_upper"]
STATS = ("avg", "count", "max", "min", "sum")


def compute_trailing_stats(readings: DataFrame, span: timedelta = MINUTE) -> DataFrame:
    """Compute ``STATS`` over ``(t - span, t]`` for every distinct timestamp t in each series.

    Spark recomputes a sliding range frame for every row, which is quadratic for bursty data.
    Instead, time is bucketed into panes of length ``span``, so each range is a prefix of t's pane
    plus a suffix of the previous pane. Both are running aggregates, and a task processes two panes
    of distinct timestamps at a time.
    """
    timestamp_stats = readings.groupBy(*SERIES_KEY, "recorded_at").agg(
        count("*").alias("count"),
        F.sum("reading").alias("sum"),
        F.min("reading").alias("min"),
        F.max("reading").alias("max"),
    )
    micros = unix_micros("recorded_at")
    pane_width = to_micros(span)
    is_own_pane = col("is_own")
    exploded = (
        timestamp_stats.withColumn("is_own", explode(lit([True, False])))
        .withColumn("phase", pmod(micros, pane_width))
        .withColumn(
            "pane", micros - col("phase") + when(is_own_pane, 0).otherwise(pane_width)
        )
    )
    pane_window = Window.partitionBy(*SERIES_KEY, "pane").rowsBetween(
        Window.unboundedPreceding, 0
    )
    asc_window = pane_window.orderBy("phase")
    desc_window = pane_window.orderBy(desc("phase"), desc("is_own"))

    def aggregate_panes(
        aggregate: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        prefix = aggregate(when(is_own_pane, col(name))).over(asc_window)
        suffix = aggregate(when(~is_own_pane, col(name))).over(desc_window)
        return prefix, suffix

    def sum_panes(name: str) -> Column:
        prefix, suffix = aggregate_panes(F.sum, name)
        return prefix + coalesce(suffix, lit(0))

    stats = {
        "count": sum_panes("count"),
        "sum": sum_panes("sum"),
        "min": least(*aggregate_panes(F.min, "min")),
        "max": greatest(*aggregate_panes(F.max, "max")),
    }
    return (
        exploded.withColumns(stats)
        .filter(is_own_pane)
        .withColumn("avg", col("sum") / col("count"))
        .select(*SERIES_KEY, "recorded_at", *STATS)
    )


def find_violations(
    readings: DataFrame, sensors: DataFrame, span: timedelta = MINUTE
) -> DataFrame:
    """Return readings whose trailing ``observed`` statistic violates the sensor's quota.

    A statistic equal to its bound is not a violation. Incomplete quotas are ignored.
    """
    is_valid = col("quota_stat").isin(*STATS) & is_finite("quota_bound")
    quotas = broadcast_if_small(
        sensors.select("sensor_name", *QUOTA_COLUMNS).filter(is_valid).dropna()
    )
    readings_with_quota = readings.join(quotas, "sensor_name", "left_semi")
    selected_stat = coalesce(
        *[when(col("quota_stat") == name, col(name)) for name in STATS]
    )
    observed = col("observed")
    bound = col("quota_bound")
    violations = (
        compute_trailing_stats(readings_with_quota, span)
        .join(quotas, "sensor_name")
        .select(
            *SERIES_KEY, "recorded_at", *QUOTA_COLUMNS, selected_stat.alias("observed")
        )
        .filter(
            when(col("quota_is_upper"), observed > bound).otherwise(observed < bound)
        )
    )
    return join_skewed(readings_with_quota, violations, [*SERIES_KEY, "recorded_at"])
