"""Fixed-bin histograms of readings, and percentile estimates derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
    width_bucket,
)


@dataclass(frozen=True)
class ConstantBins:
    """Equal-width bins from ``low`` to ``high``, plus an underflow and an overflow bin."""

    bins: int
    low: float
    high: float
    name: str = "constant"

    def __post_init__(self) -> None:
        if self.bins < 3 or self.low >= self.high:
            raise ValueError("constant bins need at least 3 bins and low < high")

    def lower_edge(self, index: Column) -> Column:
        """Return the bin's lower edge, or null for the underflow bin."""
        width = (self.high - self.low) / (self.bins - 2)
        return when(index > 0, self.low + (index - 1) * width)

    def nearby_bin(self, value: Column) -> Column:
        """Estimate the bin index of ``value`` to within one bin."""
        return width_bucket(value, lit(self.low), lit(self.high), self.bins - 2)


@dataclass(frozen=True)
class LinearBins:
    """Linearly widening bins from 0, overflowing at ``high``. Negative values have no bin."""

    bins: int
    high: float
    name: str = "linear"

    def __post_init__(self) -> None:
        if self.bins < 2 or self.high <= 0:
            raise ValueError("linear bins need at least 2 bins and a positive high")

    @property
    def _scale(self) -> float:
        return self.high / (self.bins * (self.bins - 1))

    def lower_edge(self, index: Column) -> Column:
        """Return the bin's lower edge."""
        return index * (index + 1.0) * self._scale

    def nearby_bin(self, value: Column) -> Column:
        """Estimate the bin index of ``value`` to within one bin; null for a negative value."""
        capped = least(value, lit(self.high))
        return when(value >= 0, floor(sqrt(capped / self._scale)))


BinScheme = ConstantBins | LinearBins


def compute_histogram(
    readings: DataFrame, group_cols: Sequence[str], schemes: Sequence[BinScheme]
) -> DataFrame:
    """Compute the ``count`` of each non-empty bin per group and ``scheme`` in a single pass.

    Readings that a scheme rejects are counted in a row with a null ``bin``. An underflow bin
    has a null ``lower_edge``, and ``overflows`` is true for the last bin.
    """

    def build_bin_struct(scheme: BinScheme) -> Column:
        index = col(f"_{scheme.name}")
        return struct(
            lit(scheme.name).alias("scheme"),
            index.alias("bin"),
            scheme.lower_edge(index).alias("lower_edge"),
            (index == scheme.bins - 1).alias("overflows"),
        )

    binned = readings.withColumns(
        {f"_{s.name}": _bin_index(col("reading"), s) for s in schemes}
    )
    exploded = binned.select(
        *group_cols, inline(array(*map(build_bin_struct, schemes)))
    )
    return exploded.groupBy(*exploded.columns).count()


def estimate_percentiles(
    histogram: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute an ``estimate`` per group, scheme and ``percentile`` from a histogram.

    The estimate is the lower edge of the first bin whose cumulative percentage strictly exceeds
    the percentile. It is -inf for an underflow bin and +inf for an overflow bin.
    """
    window = Window.partitionBy(*group_cols, "scheme")
    edge = when(col("overflows"), float("inf")).otherwise(
        coalesce("lower_edge", lit(float("-inf")))
    )
    exceeds_percentile = col("cumulative") * 100 > col("percentile") * col("size")
    return (
        histogram.filter(col("bin").isNotNull())
        .withColumn("cumulative", F.sum("count").over(window.orderBy("bin")))
        .withColumn("size", F.sum("count").over(window))
        .withColumn("percentile", explode(lit(list(percentiles))))
        .groupBy(*group_cols, "scheme", "percentile")
        .agg(
            F.sum("count").alias("count"),
            F.min(when(exceeds_percentile, edge).otherwise(float("inf"))).alias(
                "estimate"
            ),
        )
    )


def _bin_index(value: Column, scheme: BinScheme) -> Column:
    """Return the bin index, correcting off-by-one estimates against the bin edges."""
    estimate = scheme.nearby_bin(value).cast("int")
    return (
        when(value < scheme.lower_edge(estimate), estimate - 1)
        .when(
            (estimate < scheme.bins - 1) & (value >= scheme.lower_edge(estimate + 1)),
            estimate + 1,
        )
        .otherwise(estimate)
    )
