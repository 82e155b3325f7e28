"""Tests for reading and writing the one-line-per-snapshot log format."""

import ast
from collections import defaultdict
from datetime import datetime

import pytest

from tests.support import assert_rows_equal, at, evaluate, read_text, read_table_rows
from trendstream.functions.snapshot_lines import TERM_KEYS, parse_snapshot_line
from trendstream.plans.history import queries
from trendstream.reports import WORDS_REPORT
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.report_logs import ReportLog

EDGE_CASE_TERMS = [
    "o'clock",
    "\"'",
    "}, {'count': 9}]",
    "a\\n;$1",
    "\n\r\t\x00\xa0​\U000e0001",
    "",
]
SNAPSHOT_SCHEMA = (
    "report string, report_time timestamp, rank int, term string, count bigint"
)


def parse_entries_with_ast(line: str) -> list[tuple] | None:
    """Parse a log line's entries with ``ast``, without evaluating any code."""
    try:
        entries = []
        for node in ast.parse(line.strip(), mode="eval").body.elts:
            fields = {key.value: value for key, value in zip(node.keys, node.values)}
            time = datetime(*[arg.value for arg in fields["timestamp"].args])
            (report,) = (name for name, key in TERM_KEYS.items() if key in fields)
            entries.append(
                (report, time, fields[TERM_KEYS[report]].value, fields["count"].value)
            )
        return entries
    except (SyntaxError, AttributeError):
        return None


@pytest.fixture
def saved(data_dir):
    report_rows = [
        row
        for row in read_table_rows(data_dir, "saved_lines")
        if row["folder"] == "reports"
    ]
    return [
        (row, parse_entries_with_ast(row["line"]))
        for row in report_rows
        if row["line"].strip()
    ]


def test_parses_python_repr_lines(spark):
    times = [at(0), at(8), at(0.000279)] * 2
    line = repr(
        [{"count": 3, "sn": s, "timestamp": t} for s, t in zip(EDGE_CASE_TERMS, times)]
    )
    expected = [
        ("participants", time, term, 3) for term, time in zip(EDGE_CASE_TERMS, times)
    ]
    assert evaluate(spark, [line, "[]"], parse_snapshot_line("value")) == [expected, []]


def test_rejects_entire_line_if_any_part_is_malformed(spark):
    valid_entry = (
        "{'timestamp': datetime.datetime(2024, 2, 1, 1, 10), 'text': 'a', 'count': 3}"
    )
    # Synthetic, deliberately malformed entries.
    malformed_entries = [
        valid_entry[:-1],
        valid_entry.replace("2, 1,", "2, 30,"),
        valid_entry.replace("10)", "10, 60)"),
        valid_entry.replace("'count': 3", "'text': 'b'"),
        valid_entry.replace("'text': 'a'", "'count': 1"),
        valid_entry.replace("3}", "9" * 30 + "}"),
        valid_entry.replace("'a'", r"'\q'"),
        "len('zom')",
    ]
    lines = [f"[{valid_entry}, {entry}]" for entry in malformed_entries] + [
        f"[{valid_entry}] + []",
        f"[{valid_entry}",
    ]
    assert evaluate(spark, lines, parse_snapshot_line("value")) == [None] * len(lines)


def test_log_round_trips_in_time_order_without_duplicates(spark, tmp_path):
    times = [at(600), at(0), at(1200.5)]
    entries = [
        ("words", time, *entry, 7)
        for time in times
        for entry in enumerate(EDGE_CASE_TERMS)
    ]
    snapshots_df = spark.createDataFrame(entries, SNAPSHOT_SCHEMA)
    log = ReportLog(spark, str(tmp_path), WORDS_REPORT)
    for batch_df in (
        snapshots_df.filter(snapshots_df.report_time < at(1200)),
        snapshots_df,
        snapshots_df,
    ):
        log.extend(batch_df)

    lines = read_text(tmp_path).split("\n")[:-1]
    expected = [
        [("words", time, term, 7) for term in EDGE_CASE_TERMS] for time in sorted(times)
    ]
    assert evaluate(spark, lines, parse_snapshot_line("value")) == expected


def test_scan_report_logs_query(spark, data_dir, saved, tmp_path):
    expected = [
        (row["line_id"], rank, row["file_name"], *entry)
        for row, entries in saved
        for rank, entry in enumerate(entries or [], start=1)
    ]
    assert_rows_equal(
        queries.scan_report_logs(spark, data_dir, out_dir=str(tmp_path)), expected
    )
    assert_rows_equal(
        Quarantine(spark, f"{tmp_path}/quarantine").read().select("raw"),
        [[row["line"].encode()] for row, entries in saved if entries is None],
    )


def test_report_logs_to_series_query(spark, data_dir, saved):
    series = defaultdict(list)
    for row, entries in saved:
        for _, time, term, count in entries or []:
            series[row["file_name"], term].append((time, count))
    expected = [(*key, sorted(points)) for key, points in series.items()]
    assert_rows_equal(queries.report_logs_to_series(spark, data_dir), expected)
