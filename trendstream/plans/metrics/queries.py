"""Sensor statistics. Non-finite readings are ignored, but count as activity for sensor expiry.

Windows are 60 seconds long and slide every 30 seconds, aligned to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, max_by, sqrt

from trendstream.functions.times import HOUR, floor_time
from trendstream.operators import (
    histograms,
    metrics,
    quotas,
    samples,
    sensor_tree,
    sessions,
)
from trendstream.operators.metrics import SERIES_KEY
from trendstream.scratch import materialize, resolve_output_dir
from trendstream.sources.tables import read_table
from trendstream.stores.results import save_result

BIN_SCHEMES = (
    histograms.ConstantBins(12, 0.0, 100.0),
    histograms.LinearBins(11, 110.0),
)


def metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the windowed count, sum, mean, minimum and maximum per sensor and tag set."""
    tagged = metrics.with_tag_set(_read_finite_readings(spark, data_dir))
    return metrics.compute_window_stats(tagged, ["sensor_name", "tag_set"])


def metric_rate(
    spark: SparkSession, data_dir: str, *, unit: str = "second"
) -> DataFrame:
    """Compute the rate per client and sensor every 30 seconds, over unexpired samples."""
    return samples.compute_sampled_rates(
        _read_finite_readings(spark, data_dir), unit=unit
    )


def metric_histogram(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute each sensor's histograms with constant and linearly increasing bin widths.

    Linear bins reject negative readings; the rejected count per sensor is saved as a table.
    """
    readings = _read_finite_readings(spark, data_dir)
    bins = materialize(
        histograms.compute_histogram(readings, ["sensor_name"], BIN_SCHEMES)
    )
    rejected = bins.filter(col("bin").isNull()).select("sensor_name", "scheme", "count")
    save_result(rejected, f"{resolve_output_dir(spark, out_dir)}/rejected_readings")
    return bins.filter(col("bin").isNotNull()).drop("overflows")


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's hourly 50th, 90th and 99th percentiles from its histograms."""
    group_cols = ["sensor_name", "hour_start"]
    hourly = _read_finite_readings(spark, data_dir).withColumn(
        group_cols[1], floor_time("recorded_at", HOUR)
    )
    bins = histograms.compute_histogram(hourly, group_cols, BIN_SCHEMES)
    return histograms.estimate_percentiles(bins, group_cols, [50, 90, 99])


def sensor_rollup(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute windowed statistics per sensor and roll them up to its ancestors.

    Sensors that are part of a cycle are saved as a table.
    """
    hierarchy = sensor_tree.build_sensor_hierarchy(
        read_table(spark, data_dir, "sensors")
    )
    save_result(
        hierarchy.cyclic, f"{resolve_output_dir(spark, out_dir)}/cyclic_sensors"
    )
    stats = metrics.compute_window_stats(
        _read_finite_readings(spark, data_dir), ["sensor_name"]
    )
    return sensor_tree.roll_up(stats, hierarchy.ancestors)


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's cumulative sum after every reading."""
    readings = _read_finite_readings(spark, data_dir).drop("client_id", "tags")
    return metrics.with_running_totals(readings, ["sensor_name"]).drop("reading")


def quota_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings at which a client's trailing 60-second metric violates the sensor's quota."""
    sensors = read_table(spark, data_dir, "sensors")
    violations = quotas.find_violations(_read_finite_readings(spark, data_dir), sensors)
    return violations.select(
        "reading_id", *SERIES_KEY, "recorded_at", *quotas.QUOTA_COLUMNS, "observed"
    )


def custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a user-defined windowed statistic with three outputs per client and sensor."""

    def build_volatility_aggs(reading: metrics.Reading) -> dict[str, Column]:
        return {
            "rms": sqrt(avg(reading.value * reading.value)),
            "largest_step": F.max(F.abs(reading.value - reading.previous)),
            "last_reading": max_by(reading.value, reading.order),
        }

    return metrics.compute_custom_stats(
        _read_finite_readings(spark, data_dir), build_volatility_aggs
    )


def expired_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every period in which a client's sensor was inactive for longer than its expiry time."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return sessions.find_sensor_expiries(
        readings, read_table(spark, data_dir, "sensors")
    )


def _read_finite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_finite(read_table(spark, data_dir, "sensor_readings"))
