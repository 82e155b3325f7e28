"""Tests for timestamp parsing, time zones and report window boundaries."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import struct, timestamp_seconds, transform

from tests.support import at, evaluate
from trendstream.functions import times
from trendstream.functions.times import DAY, HOUR, MINUTE


def test_parses_both_date_formats_ignoring_weekday_mismatch(spark):
    date_strings = ["Mon Mar 09 14:01:08 +0000 2024", "Sat, 09 Mar 2024 14:01:08 +0000"]
    parsed = evaluate(spark, date_strings, times.parse_created_at("value"))
    assert parsed == [datetime(2024, 3, 9, 14, 1, 8)] * 2


def test_invalid_dates_parse_to_null(spark):
    # Synthetic, deliberately invalid dates.
    invalid_dates = [
        None,
        "",
        "Fri Feb 30 10:15:00 +0000 2024",
        "Wed Feb 29 10:15:00 +0000 2023",
        "Sat Mar 09 24:00:00 +0000 2024",
        "Sat Mar 09 23:59:60 +0000 2024",
        "Sat Mar 00 14:01:08 +0000 2024",
        "Sat Mar 09 14:01:08 +0100 2024",
        "Sat Mar 09 14:01:08 +0000 0000",
        "Sat Mar 09 14:01:08 +0000 2024\n",
        " Sat Mar 09 14:01:08 +0000 2024",
        "Sat MAR 09 14:01:08 +0000 2024",
        "Sat Mzz 09 14:01:08 +0000 2024",
        "Xyz Mar 09 14:01:08 +0000 2024",
        "Sat, 9 Mar 2024 14:01:08 +0000",
    ]
    assert evaluate(spark, invalid_dates, times.parse_created_at("value")) == [
        None
    ] * len(invalid_dates)


def test_format_time_applies_zone_offsets_and_daylight_saving(spark):
    dst_start = datetime(2024, 3, 10, 7)
    timestamps = [dst_start - timedelta(seconds=1), dst_start, None]

    def format_timestamps(style: str, zone: str) -> list:
        return evaluate(
            spark, timestamps, times.format_time("value", style, zone), "timestamp"
        )

    assert format_timestamps("zoned", "America/New_York") == [
        "2024-03-10 01:59:59 EST",
        "2024-03-10 03:00:00 EDT",
        None,
    ]
    assert format_timestamps("iso", "Asia/Kolkata")[1] == "2024-03-10T12:30:00+05:30"
    assert format_timestamps("iso", "UTC")[1] == "2024-03-10T07:00:00+00:00"


def test_pre_epoch_timestamps_round_down(spark):
    result_col = struct(times.utc_date("value"), times.floor_time("value", HOUR))
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    assert evaluate(spark, [timestamp], result_col, "timestamp") == [
        (date(1969, 12, 31), datetime(1969, 12, 31, 23))
    ]


@pytest.mark.parametrize(
    ("time", "lookback", "every", "minutes"),
    [
        (at(0), 30 * MINUTE, 10 * MINUTE, [10, 20, 30]),
        (at(-0.000001), 30 * MINUTE, 10 * MINUTE, [0, 10, 20]),
        (at(minutes=6), 25 * MINUTE, 10 * MINUTE, [10, 20, 30]),
        (at(hours=23), HOUR, DAY, [1440]),
        (at(hours=22), HOUR, DAY, []),
    ],
)
def test_sliding_window_includes_start_and_excludes_end(
    spark, time, lookback, every, minutes
):
    window_ends = transform(
        times.sliding_window_ends("value", lookback, every), timestamp_seconds
    )
    (actual,) = evaluate(spark, [time], window_ends, "timestamp")
    assert (actual or []) == [at(minutes=minute) for minute in minutes]


@pytest.mark.parametrize("seconds", [0, -1, 1.5])
def test_durations_must_be_positive_whole_seconds(seconds):
    with pytest.raises(ValueError):
        times.in_seconds(timedelta(seconds=seconds))
