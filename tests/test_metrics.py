"""Tests for samples, rates, histograms, quotas, roll-ups and sessions."""

import math
import random
from itertools import groupby

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf

from tests.support import assert_rows_equal, at, configured, create_input_df
from trendstream.functions.times import MINUTE, SECOND
from trendstream.operators import (
    histograms,
    metrics,
    quotas,
    samples,
    sensor_tree,
    sessions,
)
from trendstream.operators.skew import MAX_GROUP_ROWS_CONF
from trendstream.plans.metrics.queries import BIN_SCHEMES

INF = float("inf")


def create_readings_df(spark, rows):
    """Create readings for one sensor from ``(seconds, value)`` or ``(seconds, value, client)``."""
    records = [
        {
            "reading_id": reading_id,
            "client_id": client[0] if client else 1,
            "sensor_name": "s",
            "recorded_at": at(seconds),
            "reading": None if value is None else float(value),
        }
        for reading_id, (seconds, value, *client) in enumerate(rows)
    ]
    return create_input_df(spark, "sensor_readings", records)


def random_rows(seed: int, span: int, count: int = 800) -> list[tuple]:
    """Generate rows skewed to one client, with tied times and gaps of exactly one sample window."""
    rng = random.Random(seed)
    clients = [2] * 8 + [1, 3]
    return [
        (rng.randrange(span), rng.randrange(9), rng.choice(clients))
        for _ in range(count)
    ]


def reference_samples(rows: list[tuple], max_count: int | None) -> list[list]:
    result = []
    for client, series in groupby(
        sorted(rows, key=lambda r: (r[2], r[0])), key=lambda r: r[2]
    ):
        windows = []
        for row in series:
            if (
                not windows
                or len(windows[-1]) == max_count
                or row[0] - windows[-1][0][0] >= 30
            ):
                windows.append([])
            windows[-1].append(row)
        for sample_no, window in enumerate(windows, start=1):
            total = float(sum(row[1] for row in window))
            result.append(
                [
                    client,
                    "s",
                    sample_no,
                    at(window[0][0]),
                    at(window[-1][0]),
                    len(window),
                    total,
                ]
            )
    return result


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("span", [1, 100, 2000, 40_000])
@pytest.mark.parametrize("max_count", [None, 7, 250])
def test_samples_match_reference_when_series_spans_slices(spark, span, max_count):
    rows = random_rows(span, span)
    # Only the dominant client's series exceeds the hot-key threshold.
    with configured(spark, {MAX_GROUP_ROWS_CONF: "200"}):
        samples_df = samples.split_into_samples(
            create_readings_df(spark, rows), 30 * SECOND, max_count
        )
    assert_rows_equal(samples_df, reference_samples(rows, max_count))


def test_open_sample_accepts_new_readings_and_rejects_older_ones(spark):
    open_df = samples.split_into_samples(
        create_readings_df(spark, [(100, 1)]), 30 * SECOND
    )
    new_readings_df = create_readings_df(spark, [(100, 2), (129, 4), (130, 8)])
    result_df = samples.split_into_samples(
        new_readings_df, 30 * SECOND, open_samples=open_df
    )
    assert_rows_equal(
        result_df.select("sample_no", "opened_at", "total"),
        [(1, at(100), 6.0), (2, at(130), 8.0)],
    )
    with pytest.raises(Exception, match="older than the open sample"):
        samples.split_into_samples(
            create_readings_df(spark, [(5, 2)]), 30 * SECOND, open_samples=open_df
        ).collect()


def test_rate_of_first_reading_uses_padded_elapsed_time(spark):
    rates_df = samples.compute_sampled_rates(
        create_readings_df(spark, [(20, 60)]), unit="minute"
    )
    assert rates_df.columns[-2:] == ["sum_per_minute", "count_per_minute"]
    assert_rows_equal(
        rates_df, [(1, "s", at(30), 40.0, 90.0, 1.5), (1, "s", at(60), 40.0, 90.0, 1.5)]
    )


def test_filter_finite_drops_null_nan_and_infinite_readings(spark):
    values = [None, "nan", "inf", "-inf", -1e308]
    assert (
        metrics.filter_finite(
            create_readings_df(spark, [(0, value) for value in values])
        ).count()
        == 1
    )


def test_tag_set_ignores_key_order(spark):
    tags = [{"b": None, "a": "1"}, {"a": "1", "b": ""}, {}, None]
    tagged_df = metrics.with_tag_set(
        create_input_df(spark, "sensor_readings", [{"tags": t} for t in tags])
    )
    assert_rows_equal(tagged_df.groupBy("tag_set").count(), [("a=1,b=", 2), ("", 2)])


def test_bin_lower_bounds_are_exact_and_inclusive(spark):
    edges = {"constant": range(0, 101, 10), "linear": [b * (b + 1) for b in range(11)]}
    edge_values = [edge for scheme in edges.values() for edge in scheme]
    values = [
        *edge_values,
        *(math.nextafter(edge, -INF) for edge in edge_values),
        -1e300,
        1e300,
    ]
    readings_df = create_readings_df(spark, [(0, value) for value in values])
    expected = []
    for reading_id, value in enumerate(values):
        constant, linear = (
            sum(edge <= value for edge in scheme) for scheme in edges.values()
        )
        expected.append((reading_id, "constant", constant))
        expected.append((reading_id, "linear", linear - 1 if linear else None))
    bins_df = histograms.compute_histogram(readings_df, ["reading_id"], BIN_SCHEMES)
    assert_rows_equal(bins_df.select("reading_id", "scheme", "bin"), expected)


@pytest.mark.parametrize(
    ("values", "median"), [([5, 15], 10.0), ([-1], -INF), ([1, 100], INF)]
)
def test_percentile_requires_strictly_greater_cumulative_fraction(
    spark, values, median
):
    bins_df = histograms.compute_histogram(
        create_readings_df(spark, [(0, v) for v in values]), [], BIN_SCHEMES[:1]
    )
    assert histograms.estimate_percentiles(bins_df, [], [50]).first().estimate == median


def test_trailing_stats_use_half_open_one_minute_window(spark):
    rows = random_rows(5, 1500, count=300)
    expected = []
    for time, client in {(row[0], row[2]) for row in rows}:
        values = [float(v) for t, v, c in rows if c == client and time - 60 < t <= time]
        stats = (
            sum(values) / len(values),
            len(values),
            max(values),
            min(values),
            sum(values),
        )
        expected.append((client, "s", at(time), *stats))
    assert_rows_equal(
        quotas.compute_trailing_stats(create_readings_df(spark, rows)), expected
    )


@pytest.mark.parametrize(("is_upper", "violating"), [(True, [2, 3]), (False, [0])])
def test_metric_equal_to_bound_does_not_violate_quota(spark, is_upper, violating):
    quota = {"quota_stat": "sum", "quota_bound": 2.0, "quota_is_upper": is_upper}
    readings_df = create_readings_df(spark, [(0, 1), (1, 1), (2, 0), (2, 1)])
    violations_df = quotas.find_violations(
        readings_df, create_input_df(spark, "sensors", [quota | {"sensor_name": "s"}])
    )
    assert sorted(row.reading_id for row in violations_df.collect()) == violating


def test_cyclic_sensor_can_be_an_ancestor_but_has_no_ancestors(spark):
    diamond = {"a": ["b", "c", None], "b": ["d"], "c": ["d"]}
    parents_by_sensor = diamond | {"d": ["e", "top"], "e": ["d"], "f": ["f"]}
    rows = [
        {"sensor_name": name, "parents": parents}
        for name, parents in parents_by_sensor.items()
    ]
    hierarchy = sensor_tree.build_sensor_hierarchy(
        create_input_df(spark, "sensors", rows)
    )
    assert_rows_equal(hierarchy.cyclic, [["d"], ["e"], ["f"]])
    assert_rows_equal(hierarchy.ancestors, map(tuple, ["ab", "ac", "ad", "bd", "cd"]))


def test_custom_stats_support_pandas_udfs(spark):
    @pandas_udf("double")
    def median(values: pd.Series) -> float:
        return values.median()

    readings_df = create_readings_df(spark, [(0, 1), (1, 2), (30, 9)])
    stats_df = metrics.compute_custom_stats(
        readings_df, lambda reading: {"median": median(reading.value)}
    )
    assert_rows_equal(
        stats_df.select("window_end", "median"),
        [(at(30), 1.5), (at(60), 2.0), (at(90), 9.0)],
    )


def test_gap_equal_to_timeout_does_not_end_session(spark):
    readings_df = create_readings_df(
        spark, [(seconds, 0) for seconds in (0, 0, 60, 120.000001, 179)]
    )
    event_sessions_df = sessions.events_to_sessions(
        readings_df, ["client_id"], "recorded_at"
    )
    assert_rows_equal(
        sessions.merge_sessions(event_sessions_df, ["client_id"], MINUTE),
        [(1, at(0), at(60), 3), (1, at(120.000001), at(179), 2)],
    )


def test_final_inactivity_gap_is_measured_to_latest_reading(spark):
    readings_df = create_readings_df(
        spark, [(0, None, 1), (11, 1, 1), (10, 1, 2), (21, 1, 3)]
    )
    sensors_df = create_input_df(
        spark, "sensors", [{"sensor_name": "s", "expiry_seconds": 10}]
    )
    assert_rows_equal(
        sessions.find_sensor_expiries(readings_df, sensors_df),
        [(1, "s", at(0), at(10), at(11)), (2, "s", at(10), at(20), None)],
    )
