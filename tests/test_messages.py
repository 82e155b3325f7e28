"""Tests for strict JSON parsing and feed message classification."""

import json
import random

from tests import plain
from tests.support import evaluate, create_input_df
from trendstream.functions.json_text import escape_non_ascii, is_object, parse_object
from trendstream.operators.messages import classify_lines, parse_post_records
from trendstream.schemas import build_message_schema

# Synthetic, deliberately malformed input lines.
MALFORMED = [
    None,
    "",
    "null",
    "42",
    '"a"',
    '[{"id":1}]',
    "{'id':1}",
    '{"id":1,}',
    '{"id":01}',
    '{"a":NaN}',
    '{"a":[1,,2]}',
    '{"a":"\t"}',
    '{"a":"\\x"}',
    '{"id":1} trailing',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1}]}',
    '{"id":1}}',
    '{"id":1},',
    '{"id":1},{"more":[0',
    '{"id":1}],"more":[{}',
    '{"id":1},{}],"items":[{},{"id":2}',
    '{"id":1,"user":{"id":tru},"text":"a"}',
    '{"id":1,"text":"cut',
    '﻿{"id":1}',
    '{"id":1}\xa0',
    '{"id":1 /* note */}',
]


def test_rejects_anything_but_a_single_strict_json_object(spark):
    assert evaluate(spark, MALFORMED, is_object("value")) == [False] * len(MALFORMED)
    parsed = evaluate(spark, MALFORMED, parse_object("value", build_message_schema()))
    assert parsed == [None] * len(MALFORMED)


def test_validation_matches_python_parser_on_fuzzed_messages(spark):
    valid_json = '{"id":1,"text":"a\\n}","x":[-1.5e3,true,{}],"user":{"id":2},"entities":{"hashtags":[]}}'
    rng, fuzzed = random.Random(1), []
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice(["", *'{}[]",:\\ 0.-ex\n'])
        fuzzed.append(
            valid_json[:start] + inserted + valid_json[start + rng.randrange(3) :]
        )
    expected = [plain.message(line) is not None for line in fuzzed]
    assert evaluate(spark, fuzzed, is_object("value")) == expected
    assert (
        evaluate(
            spark, fuzzed, parse_object("value", build_message_schema()).isNotNull()
        )
        == expected
    )


def test_parsing_tolerates_missing_unknown_and_mistyped_fields(spark):
    lines = [
        " {\n}\r\n",
        '{"ID":1,"Text":"a","_seal":"x","unparsed":1}',
        '{"id":"seven","text":"\\u00e9\\ud83d\\ude00"}',
    ]
    parsed = evaluate(
        spark, lines, parse_object("value", build_message_schema(["id", "text"]))
    )
    assert parsed == [(None, None), (None, None), (None, "é😀")]


def test_escape_non_ascii_preserves_json_value(spark):
    lines = ['{"é":"😀 \\\\u00e9 $1 ü "}', '{"a":1}']
    escaped = evaluate(spark, lines, escape_non_ascii("value"))
    assert all(line.isascii() for line in escaped)
    assert list(map(json.loads, escaped)) == list(map(json.loads, lines))


def test_classify_lines_uses_first_matching_kind(spark):
    cases = {
        "　": ("keepalive", None),
        "{bad": ("corrupt", None),
        '{"id":1,"text":" ","delete":{"status":{"id":2}}}': ("post", 1),
        '{"id":1,"text":"","delete":{"status":{"id":2}}}': ("delete", 2),
        '{"delete":{},"limit":{}}': ("delete", None),
        '{"delete":null,"limit":{},"timeout":true}': ("limit", None),
        '{"timeout":false,"hangup":true}': ("hangup", None),
        '{"id":1,"text":null}': ("other", None),
    }
    classified_df = classify_lines(
        create_input_df(spark, "feed_lines", [{"line": line} for line in cases])
    )
    assert {
        row.line: (row.kind, row.post_id) for row in classified_df.collect()
    } == cases


def test_invalid_utf8_is_flagged_malformed_and_preserves_raw_bytes(spark):
    value = b'{"id":1,"text":"\xff"}'
    row = parse_post_records(
        create_input_df(spark, "topic_records", [{"record_value": value}])
    ).first()
    assert (row.malformed, row.post_id, row.record_value) == (True, None, value)
