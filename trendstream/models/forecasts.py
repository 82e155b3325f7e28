"""One-hour-ahead forecasts of watch word counts using exponential smoothing.

The smoothing rate is selected per word and hour to minimize the absolute error over earlier hours.
Forecasts use only earlier hours, so there is no look-ahead leakage.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from trendstream.functions.times import HOUR, floor_time, in_seconds
from trendstream.operators.terms import extract_keyword_terms

# A rate of 1 repeats the previous hour; lower rates average over more hours.
# Ties go to the rate listed first.
SMOOTHING_RATES = [1.0, 0.8, 0.65, 0.5, 0.35, 0.2, 0.1]


def count_hourly_keywords(
    posts: DataFrame, watch_words: DataFrame, min_hours: int = 1
) -> DataFrame:
    """Return each word's ``actual`` count per arrival hour, filling gaps with zeros.

    The series spans the oldest to the latest arrival, extended backwards if needed to cover
    ``min_hours``. ``hours_ago`` is 0 for the latest hour.
    """
    hour = unix_seconds(floor_time("received_at", HOUR))
    counts = (
        extract_keyword_terms(posts, watch_words)
        .groupBy("term", hour.alias("hour"))
        .count()
    )

    span = posts.agg(
        struct(F.min(hour).alias("oldest"), F.max(hour).alias("newest"))
    ).scalar()
    step = in_seconds(HOUR)
    last_hour = col("span.newest")
    first_hour = least("span.oldest", last_hour - (min_hours - 1) * step)
    words = watch_words.distinct().select(col("word").alias("term"), span.alias("span"))
    hours = posexplode(sequence(last_hour, first_hour, lit(-step))).alias(
        "hours_ago", "hour"
    )
    return (
        words.select("term", hours)
        .join(counts, ["term", "hour"], "left")
        .select(
            "term",
            timestamp_seconds("hour").alias("hour_start"),
            "hours_ago",
            coalesce("count", lit(0)).alias("actual"),
        )
    )


def with_forecasts(counts: DataFrame) -> DataFrame:
    """Add each hour's ``forecast`` and a naive ``baseline`` equal to the previous hour's count.

    Each word's series is smoothed in a single task. It has one row per hour regardless of volume.
    """

    def forecast_series(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("hours_ago", ascending=False, ignore_index=True)
        actual = series["actual"]
        levels = [
            actual.ewm(alpha=rate, adjust=False).mean() for rate in SMOOTHING_RATES
        ]
        smoothed = pd.concat(levels, axis=1, ignore_index=True).shift(fill_value=0)
        past_errors = smoothed.sub(actual, axis=0).abs().cumsum().shift(fill_value=0)
        best_forecast = smoothed.to_numpy()[series.index, past_errors.idxmin(axis=1)]
        return series.assign(
            baseline=actual.shift(fill_value=0), forecast=best_forecast
        )

    schema = (
        "term string, hours_ago int, actual bigint, baseline bigint, forecast double"
    )
    series = counts.select(
        "term", "hours_ago", "actual", unix_seconds("hour_start").alias("hour")
    )
    return (
        series.groupBy("term")
        .applyInPandas(forecast_series, f"{schema}, hour bigint")
        .withColumn("hour_start", timestamp_seconds("hour"))
        .drop("hour")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the total absolute ``error`` and ``baseline_error``, per term and overall."""
    return forecasts.rollup("term").agg(
        F.sum(F.abs(col("actual") - col("forecast"))).alias("error"),
        F.sum(F.abs(col("actual") - col("baseline"))).alias("baseline_error"),
    )
