"""Parse and format report logs: one ranked snapshot per line, in Python list-of-dicts syntax.

    [{'timestamp': datetime.datetime(2024, 3, 9, 7, 0), 'hashtag': 'zom', 'count': 4}]

Lines are parsed with a regex and never evaluated, so a log cannot execute code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    create_map,
    forall,
    format_string,
    get,
    length,
    lit,
    pmod,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    timestamp_micros,
    transform,
    translate,
    try_element_at,
    try_make_timestamp,
    unix_micros,
    when,
)

from trendstream.functions.columns import ColumnOrName, as_column, let
from trendstream.functions.text import (
    code_point_to_char,
    find_matches,
    escape_newlines,
    replace_matches,
    replace_literals,
)
from trendstream.functions.times import format_time

# Maps each report to the key that stores the term in its log entries.
TERM_KEYS = {
    "hashtags": "hashtag",
    "words": "text",
    "participants": "sn",
    "keywords": "keyword",
}

_HEX = "[0-9A-Fa-f]"
_ESCAPE = rf"""\\(?:[\\'"nrt]|x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}})"""
_QUOTED = "|".join(rf"{quote}(?:[^{quote}\\]++|{_ESCAPE})*+{quote}" for quote in "'\"")
_MEMBER = (
    r"'timestamp': *datetime\.datetime\((\d+(?:, *\d+){4,6})\)"
    r"|'count': *(-?\d+)"
    rf"|'({'|'.join(TERM_KEYS.values())})': *({_QUOTED})"
)
# Three fields in any order. Capture groups: 1 datetime args, 2 count, 3 term key, 4 quoted term.
_ENTRY = rf"\{{(?: *(?:{_MEMBER}) *(?:,(?! *\}})|(?=\}}))){{3}}\}}"
_LINE = rf"^\[ *(?:{_ENTRY}(?: *, *{_ENTRY})*+)? *\]\z"


def parse_snapshot_line(line: ColumnOrName) -> Column:
    """Parse a trimmed line into ``(report, report_time, term, count)`` entries in rank order.

    Return null if any part of the line is malformed, even if some entries are valid.
    """

    def is_complete(entry: Column) -> Column:
        return (
            entry.report_time.isNotNull()
            & entry.report.isNotNull()
            & entry["count"].isNotNull()
        )

    entries = transform(find_matches(line, _ENTRY), _parse_entry)
    validated_entries = let(
        entries, lambda parsed: when(forall(parsed, is_complete), parsed)
    )
    return when(as_column(line).rlike(_LINE), validated_entries)


def format_snapshot_line(
    report: str, report_time: ColumnOrName, entries: ColumnOrName
) -> Column:
    """Format a snapshot's ``(term, count)`` entries, given in rank order, as a log line."""
    template = f"{{'timestamp': datetime.datetime(%s), '{TERM_KEYS[report]}': '%s', 'count': %d}}"

    def format_entry(entry: Column) -> Column:
        term = escape_newlines(
            replace_literals(entry["term"], ("\\", r"\\"), ("'", r"\'"))
        )
        return format_string(
            template, _format_datetime_args(report_time), term, entry["count"]
        )

    return concat(
        lit("["), array_join(transform(entries, format_entry), ", "), lit("]")
    )


def _parse_entry(entry: Column) -> Column:
    def build_struct(groups: Column) -> Column:
        report_by_key = create_map(
            *[lit(x) for name, key in TERM_KEYS.items() for x in (key, name)]
        )
        datetime_args = transform(
            split(groups[0], ","), lambda arg: arg.try_cast("int")
        )
        return struct(
            try_element_at(report_by_key, groups[2]).alias("report"),
            let(datetime_args, _parse_datetime_args).alias("report_time"),
            _unquote(groups[3]).alias("term"),
            groups[1].try_cast("bigint").alias("count"),
        )

    return let(
        split(regexp_replace(entry, _ENTRY, "$1;$2;$3;$4"), ";", 4), build_struct
    )


def _parse_datetime_args(numbers: Column) -> Column:
    """Build a UTC timestamp from ``datetime`` arguments, or return null if they are invalid.

    Year through minute are required; second and microsecond are optional.
    """
    padded = concat(numbers, array(lit(0), lit(0)))
    *required_args, second, micros = (get(padded, index) for index in range(7))
    base_timestamp = try_make_timestamp(*required_args, second, lit("UTC"))
    is_valid = required_args[0].between(1, 9999) & (second < 60) & (micros < 1_000_000)
    return when(is_valid, timestamp_micros(unix_micros(base_timestamp) + micros))


def _format_datetime_args(timestamp: ColumnOrName) -> Column:
    """Format as unpadded UTC ``datetime`` args, omitting trailing zero seconds and microseconds."""
    micros = pmod(unix_micros(timestamp), 1_000_000).cast("string")
    datetime_args = find_matches(
        concat_ws(" ", format_time(timestamp, "date_time"), micros), r"0*(\d+)", 1
    )
    return regexp_replace(array_join(datetime_args, ", "), r"(, 0){1,2}\z", "")


def _unquote(quoted: Column) -> Column:
    body = substr(quoted, lit(2), length(quoted) - 2)
    return when(
        body.contains("\\"), replace_matches(body, _ESCAPE, _decode_escape)
    ).otherwise(body)


def _decode_escape(escape: Column) -> Column:
    """Decode an escape sequence. Surrogates become U+FFFD because UTF-8 cannot encode them."""
    simple_char = translate(substring(escape, 2, 1), "nrt", "\n\r\t")
    code_point_char = code_point_to_char(
        conv(substring(escape, 3, 8), 16, 10).cast("int")
    )
    return when(length(escape) == 2, simple_char).otherwise(
        coalesce(code_point_char, lit("\ufffd"))
    )
