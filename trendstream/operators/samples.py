"""Sample windows, which open at a reading rather than a clock boundary and close on age or count.

Each sample's start depends on the previous sample, so a series is processed sequentially in one
task. Only hot series are split into slices, which are processed in three steps. First, each slice
computes its end state for every possible start state. Next, a short sequential pass over these
outcomes resolves each slice's actual start state. Finally, all slices are processed independently.

A *sample* is a row of ``(<series>, sample_no, opened_at, last_at, count, total)``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    raise_error,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from trendstream.functions.times import to_micros, in_seconds, next_window_boundary
from trendstream.operators import sample_chains
from trendstream.operators.metrics import SERIES_KEY, MetricWindow
from trendstream.operators.sizing import repartition_by_keys
from trendstream.operators.skew import (
    SLICE_COLUMN,
    join_skewed,
    get_rows_per_slice,
    split_hot_groups,
    with_slices,
)

# Serialize the module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sample_chains)

SECONDS_PER_UNIT = {
    "nanosecond": 1e-9,
    "microsecond": 1e-6,
    "millisecond": 1e-3,
    "second": 1,
    "minute": 60,
    "hour": 3600,
    "day": 86400,
}


def split_into_samples(
    readings: DataFrame,
    max_age: timedelta,
    max_count: int | None = None,
    open_samples: DataFrame | None = None,
) -> DataFrame:
    """Split each series into samples, resuming from its sample in ``open_samples`` if present.

    The row for a resumed sample counts only the given ``readings``. The job fails if a reading is
    older than the open sample of its series.
    """
    assigned = _with_samples(readings, max_age, max_count, open_samples)
    return merge_samples(assigned.withColumnRenamed("recorded_at", "last_at"))


def merge_samples(partial_samples: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per sample."""
    return partial_samples.groupBy(*SERIES_KEY, "sample_no").agg(
        F.min("opened_at").alias("opened_at"),
        F.max("last_at").alias("last_at"),
        F.sum("count").alias("count"),
        F.sum("total").alias("total"),
    )


def with_liveness(
    samples: DataFrame, window: MetricWindow = MetricWindow()
) -> DataFrame:
    """Add a ``live`` flag for samples still within ``window`` at their series' latest reading."""
    latest = samples.groupBy(*SERIES_KEY).agg(
        F.max("sample_no").alias("newest_no"), F.max("last_at").alias("newest_at")
    )
    is_within_count = col("newest_no") - col("sample_no") < window.samples
    is_within_span = unix_micros("newest_at") - unix_micros("opened_at") < to_micros(
        window.span
    )
    joined = join_skewed(samples, latest, SERIES_KEY)
    return joined.select(
        *samples.columns, (is_within_count & is_within_span).alias("live")
    )


def compute_sampled_rates(
    readings: DataFrame, window: MetricWindow = MetricWindow(), unit: str = "second"
) -> DataFrame:
    """Compute ``sum_per_<unit>`` and ``count_per_<unit>`` over the live samples of each series.

    Rates are evaluated at every multiple of the sample length (``measured_at``). Elapsed time is
    measured from the start of the oldest live sample, then padded with whole sample lengths until
    it spans all samples but one. Without padding, the first reading would inflate the rate.
    """
    sample_seconds = in_seconds(window.sample)
    first_boundary = unix_seconds(next_window_boundary("recorded_at", window.sample))
    boundaries = [
        timestamp_seconds(first_boundary + sample_seconds * i)
        for i in range(window.samples)
    ]
    age = unix_micros("measured_at") - unix_micros("opened_at")
    aggregated = (
        _with_samples(readings, window.sample)
        .withColumn("measured_at", explode(array(*boundaries)))
        .where(age < to_micros(window.span))
        .groupBy(*SERIES_KEY, "measured_at")
        .agg(
            (F.max(age) / 1e6).alias("age"),
            F.sum("total").alias("sum"),
            F.sum("count").alias("count"),
        )
    )
    missing_samples = greatest(
        window.samples - 1 - floor(col("age") / sample_seconds), lit(0)
    )
    elapsed = col("age") + missing_samples * sample_seconds
    elapsed_units = elapsed / SECONDS_PER_UNIT[unit]
    rates = [
        (col(name) / elapsed_units).alias(f"{name}_per_{unit}")
        for name in ("sum", "count")
    ]
    return aggregated.select(
        *SERIES_KEY, "measured_at", elapsed.alias("elapsed_seconds"), *rates
    )


def _with_samples(
    readings: DataFrame,
    max_age: timedelta,
    max_count: int | None = None,
    open_samples: DataFrame | None = None,
) -> DataFrame:
    """Assign each reading to a sample.

    Returns ``(<series>, recorded_at, count, total, sample_no, opened_at)``. Readings with the same
    timestamp and sample may be aggregated into one row.
    """
    chain = sample_chains.SampleChain(
        SERIES_KEY, SLICE_COLUMN, to_micros(max_age), max_count
    )
    events = readings.select(
        *SERIES_KEY,
        unix_micros("recorded_at").alias("at"),
        col("reading_id").alias("tie"),
        col("reading").alias("total"),
    ).withColumns({name: _long_literal(1) for name in ("count", "sample_no", "held")})
    if open_samples is not None:
        events = _prepend_open_samples(events, open_samples)
    sliced = repartition_by_keys(_assign_slices(events, chain), SLICE_COLUMN)
    assigned = sliced.groupBy(SLICE_COLUMN).applyInPandas(
        lambda pdf: chain.assign(pdf), _schema_with_long_fields(sliced, "opened_at")
    )
    return assigned.where(col("count") > 0).select(
        *SERIES_KEY,
        timestamp_micros("at").alias("recorded_at"),
        "count",
        "total",
        "sample_no",
        timestamp_micros("opened_at").alias("opened_at"),
    )


def _assign_slices(events: DataFrame, chain: sample_chains.SampleChain) -> DataFrame:
    """Assign rows to independent slices by hash-bucketing small series and splitting hot ones."""
    small, hot, total_rows = split_hot_groups(events, SERIES_KEY)
    num_buckets = total_rows // get_rows_per_slice(events.sparkSession, total_rows) + 1
    bucketed = small.withColumn(
        SLICE_COLUMN, pmod(xxhash64(*SERIES_KEY), num_buckets) - num_buckets
    )
    if hot is None:
        return bucketed
    if chain.max_count is None:
        hot = hot.groupBy(*SERIES_KEY, "at", "sample_no", "held").agg(
            F.min("tie").alias("tie"),
            F.sum("total").alias("total"),
            F.sum("count").alias("count"),
        )
    hot_slices = with_slices(hot, [*SERIES_KEY, "at", "tie"])
    return bucketed.unionByName(hot_slices).unionByName(
        _compute_slice_carryover(hot_slices, chain)
    )


def _prepend_open_samples(events: DataFrame, open_samples: DataFrame) -> DataFrame:
    """Add each series' open sample as a seed row that sorts before its readings."""
    carryover = open_samples.select(
        *SERIES_KEY,
        unix_micros("opened_at").alias("at"),
        "sample_no",
        col("count").alias("held"),
    )
    open_times = carryover.select(*SERIES_KEY, col("at").alias("opening"))
    joined = join_skewed(events, open_times, SERIES_KEY, "left")
    late_reading_error = raise_error(
        "a reading is older than the open sample of its series"
    )
    validated_time = when(col("at") < col("opening"), late_reading_error).otherwise(
        col("at")
    )
    validated = joined.withColumn("at", validated_time).drop("opening")
    return validated.unionByName(_to_seed_rows(carryover))


def _compute_slice_carryover(
    sliced: DataFrame, chain: sample_chains.SampleChain
) -> DataFrame:
    slice_keys = sliced.select(*SERIES_KEY, SLICE_COLUMN)
    by_slice = repartition_by_keys(sliced, SLICE_COLUMN).groupBy(*slice_keys.columns)
    outcomes = by_slice.applyInPandas(
        lambda pdf: chain.outcomes(pdf),
        _schema_with_long_fields(
            slice_keys,
            "at",
            "entry",
            "size",
            "first_no",
            "opened",
            "last_at",
            "last_held",
        ),
    )
    carryover = outcomes.groupBy(*SERIES_KEY).applyInPandas(
        lambda pdf: chain.carried_samples(pdf),
        _schema_with_long_fields(slice_keys, "at", "sample_no", "held"),
    )
    return _to_seed_rows(carryover)


def _to_seed_rows(carryover: DataFrame) -> DataFrame:
    """Convert carried-over samples to seed rows that sort first and have zero count and total."""
    return carryover.withColumns(
        {"tie": _long_literal(-(2**63)), "count": _long_literal(0), "total": lit(0.0)}
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("bigint")


def _schema_with_long_fields(df: DataFrame, *names: str) -> StructType:
    return StructType([*df.schema, *(StructField(name, LongType()) for name in names)])
