"""Timestamp, window boundary and date format helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

from trendstream.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# A fixed duration, or a column of durations in whole seconds.
Duration = timedelta | Column

# Supported timestamp formats, as Spark datetime patterns.
TIME_STYLES = {
    "iso": "yyyy-MM-dd'T'HH:mm:ssxxxxx",
    "date": "yyyy-MM-dd",
    "time": "HH:mm:ss",
    "date_time": "yyyy-MM-dd HH:mm:ss",
    "zoned": "yyyy-MM-dd HH:mm:ss z",
}

_WEEKDAY = "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)"
_MONTH = "[A-Z][a-z]{2}"
_CLOCK = r"\d\d:\d\d:\d\d \+0000"
_YEAR = r"(?!0000)\d{4}"


def in_seconds(duration: Duration) -> int | Column:
    """Convert a positive ``duration`` to whole seconds."""
    if isinstance(duration, Column):
        return duration
    if duration < SECOND or duration % SECOND:
        raise ValueError(f"expected a positive number of whole seconds, got {duration}")
    return duration // SECOND


def to_micros(duration: Duration) -> int | Column:
    """Convert ``duration`` to microseconds."""
    if isinstance(duration, Column):
        return duration.cast("bigint") * 1_000_000
    return duration // timedelta(microseconds=1)


def micros_to_datetime(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def dates_between(start_time: datetime, end_time: datetime) -> list[date]:
    """Return the UTC dates from ``start_time`` to ``end_time``, inclusive."""
    start, end = (
        timestamp.astimezone(timezone.utc).date()
        for timestamp in (start_time, end_time)
    )
    return [start + days * DAY for days in range((end - start).days + 1)]


def interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows, watermarks and triggers."""
    return f"{in_seconds(duration)} seconds"


def shift_time(timestamp: ColumnOrName, duration: Duration) -> Column:
    """Add an elapsed ``duration``, which may be negative, to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def floor_time(timestamp: ColumnOrName, step: Duration) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``step``."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, in_seconds(step)))


def next_window_boundary(timestamp: ColumnOrName, step: Duration) -> Column:
    """Return the end of the epoch-aligned window ``[start, end)`` containing ``timestamp``."""
    return shift_time(floor_time(timestamp, step), step)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / in_seconds(DAY)).cast("int")
    )


def sliding_window_ends(
    timestamp: ColumnOrName, lookback: timedelta, slide: timedelta
) -> Column:
    """Return the end of each sliding window containing ``timestamp``, in epoch seconds.

    These are the multiples T of ``slide`` where ``T - lookback <= timestamp < T``. The result is
    null if there are none, which can happen when ``lookback`` is shorter than ``slide``.
    """
    first_end = unix_seconds(next_window_boundary(timestamp, slide))
    max_end = unix_seconds(timestamp) + in_seconds(lookback)
    step = lit(in_seconds(slide)).cast("bigint")
    return when(first_end <= max_end, sequence(first_end, max_end, step))


def parse_created_at(text: ColumnOrName) -> Column:
    """Read ``Sat Mar 09 14:01:08 +0000 2024`` or ``Sat, 09 Mar 2024 14:01:08 +0000``.

    Anything else gives null, as does a date or time that does not exist. The weekday is not
    checked against the date.
    """
    text = as_column(text)
    return when(
        text.rlike(rf"^{_WEEKDAY} {_MONTH} \d\d {_CLOCK} {_YEAR}\z"),
        try_to_timestamp(substring(text, 5, 26), lit("MMM dd HH:mm:ss Z yyyy")),
    ).when(
        text.rlike(rf"^{_WEEKDAY}, \d\d {_MONTH} {_YEAR} {_CLOCK}\z"),
        try_to_timestamp(substring(text, 6, 26), lit("dd MMM yyyy HH:mm:ss Z")),
    )


def format_time(timestamp: ColumnOrName, style: str, zone: str = "UTC") -> Column:
    """Format ``timestamp`` in the given time zone using one of the ``TIME_STYLES``."""
    # date_format always uses the session time zone, whereas to_csv accepts one as an option.
    options = {"timeZone": zone, "timestampFormat": TIME_STYLES[style]}
    return when(as_column(timestamp).isNotNull(), to_csv(struct(timestamp), options))
