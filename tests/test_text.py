"""Tests for tokenisation, entity decoding, link extraction, text chunking and rendering."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size, struct

from tests import plain
from tests.support import (
    assert_rows_equal,
    evaluate,
    create_input_df,
    post,
    read_text,
    read_table_rows,
)
from trendstream.functions import rendering, text
from trendstream.functions.entities import decode_entities
from trendstream.functions.links import host, links
from trendstream.operators.posts import with_renderings
from trendstream.plans.texts import queries

FEW_EXAMPLES = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def text_batch_strategy(*fragments: str):
    """Generate batches of strings from the fragments, so one Spark job checks many examples."""
    text_strategy = st.lists(st.sampled_from(fragments), max_size=25).map("".join)
    return st.lists(text_strategy, min_size=60, max_size=60)


def test_whitespace_delimiters_match_python_split(spark):
    samples = [f"a{chr(code_point)}b" for code_point in [*range(1, 0x3100), 0xFEFF]]
    is_split = evaluate(spark, samples, size(text.tokens("value")) == 2)
    assert is_split == [len(sample.split()) == 2 for sample in samples]


@FEW_EXAMPLES
@given(
    text_batch_strategy(
        "a", "B", "İ", "Σ", "ß", "😀", ",", " ", "\n", "\xa0", "\x1f", "​", "⠀"
    )
)
def test_tokens_trimming_and_blank_detection_match_python(spark, samples):
    result_col = struct(
        text.tokens("value"), text.trim_whitespace("value"), text.is_blank("value")
    )
    expected = [
        ([t.lower() for t in s.split()], s.strip(), not s.strip()) for s in samples
    ]
    assert evaluate(spark, samples, result_col) == expected


@FEW_EXAMPLES
@given(
    text_batch_strategy(
        "a", " ", "\n", "\r", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", " "
    )
)
def test_split_lines_matches_python(spark, samples):
    assert evaluate(spark, samples, text.split_lines("value")) == [
        s.splitlines() for s in samples
    ]


@FEW_EXAMPLES
@given(
    text_batch_strategy(
        "@a ", "@long_name ", "@", " ", "  ", "ab", "😀", "\n", "unbreakablewords"
    )
)
def test_chunk_text_matches_reference_implementation(spark, samples):
    chunks = evaluate(spark, samples, text.chunk_text("value", 12))
    assert chunks == [plain.pieces(sample, 12) for sample in samples]


def test_chunk_text_handles_mention_only_text(spark):
    sample = "@a " * 20_000
    assert evaluate(spark, [sample], text.chunk_text("value")) == [plain.pieces(sample)]


@pytest.mark.parametrize("numeric", [True, False])
def test_entities_are_decoded_in_one_pass(spark, numeric):
    samples = [
        "&amp;lt; &bogus; &apos; &AMP; &amp &thetasym;&nbsp;&&gt;;",
        "&#38;amp; &#x27;&#X1f600;&#0000000000065;&#xFEFF;&#92;&#36;1",
        "&#0; &#xD800; &#1114112; &#99999999999999999999; &#; &#x; &#-1;",
        "",
    ]
    decoded = evaluate(spark, [*samples, None], decode_entities("value", numeric))
    assert decoded == [
        *(plain.decode_entities(sample, numeric) for sample in samples),
        None,
    ]


def test_link_rules_differ_at_parentheses_and_line_breaks(spark):
    sample = ["(http://a.example/x) https://b.example\nnext HTTP://c.example http://"]
    assert evaluate(spark, sample, links("value", "display")) == [
        ["http://a.example/x)", "https://b.example"]
    ]
    assert evaluate(spark, sample, links("value", "archive")) == [
        ["http://a.example/x", "https://b.example\nnext"]
    ]


def test_host_is_lowercased_without_port_or_path(spark):
    urls = [
        "https://GO.example:80/a",
        "http://a.example?u=http://b",
        "http:///x",
        "mailto:a",
    ]
    assert evaluate(spark, urls, host("value")) == ["go.example", "a.example", "", ""]


def test_span_markers_are_literal(spark):
    assert evaluate(spark, ["a#b #"], text.mark_spans("value", "#", "$1", "\\")) == [
        "a$1#b\\ #"
    ]


def test_mentions_do_not_start_inside_words(spark):
    names = evaluate(
        spark, ["@a,b@c (@d_1) @@e é@f @g@h"], text.extract_mentioned_names("value")
    )
    assert names == [["a", "d_1", "e", "f", "g"]]


def test_log_entry_layout(spark):
    rows = [
        post(
            1,
            screen_name="Ann",
            created_at="then",
            text="a\r\n\nb\n",
            in_reply_to_status_id=7,
        ),
        post(2, created_at=None, text="", in_reply_to_status_id=0),
    ]
    assert_rows_equal(
        create_input_df(spark, "posts", rows).select(rendering.render_log_entry()),
        [["Ann 1\nDate: then\nIn-Reply-To: 7\n\n    a\n    \n    b"], [" 2\nDate: \n"]],
    )


def test_blank_renderings_are_null(spark):
    row = with_renderings(
        create_input_df(spark, "posts", [post(1, text="&nbsp;")])
    ).first()
    assert (row.default_text, row.urls_text) == (None, None)
    assert json.loads(row.json_text)["text"] == "\xa0"


def test_decode_entities_query(spark, data_dir):
    expected = [
        (
            *key,
            *(
                row["text"] and plain.decode_entities(row["text"], numeric)
                for numeric in (False, True)
            ),
        )
        for key, row in plain.deliveries(read_table_rows(data_dir, "posts")).items()
    ]
    assert_rows_equal(queries.decode_entities(spark, data_dir), expected)


def test_split_long_text_query(spark, data_dir):
    expected = [
        (*key, chunk_no, chunk)
        for key, row in plain.deliveries(read_table_rows(data_dir, "posts")).items()
        for chunk_no, chunk in enumerate(plain.pieces(row["text"] or ""), start=1)
    ]
    assert_rows_equal(queries.split_long_text(spark, data_dir), expected)


def test_render_posts_query(spark, data_dir, tmp_path):
    posts = plain.deliveries(read_table_rows(data_dir, "posts"))
    rendered = queries.render_posts(spark, data_dir, out_dir=str(tmp_path)).collect()

    assert len(rendered) == sum(row["text"] is not None for row in posts.values())
    for actual in rendered:
        row = posts[actual.post_id, actual.received_at]
        name, location, date = (
            row[c] or "" for c in ("screen_name", "user_location", "created_at")
        )
        decoded = plain.decode_entities(row["text"])
        assert actual.default_text == (
            f"{name} {decoded}" if (name + decoded).strip() else None
        )
        assert actual.verbose_text == f"-- {name} ({location}) on {date}\n{decoded}\n"
        assert actual.urls_text == (
            "\n".join(re.findall(r"https?://\S+", row["text"])) or None
        )
        received_at = row["received_at"].isoformat(timespec="microseconds") + "Z"
        assert json.loads(actual.json_text) == row | {
            "text": decoded,
            "received_at": received_at,
        }

    urls = [url for actual in rendered for url in (actual.urls_text or "").split()]
    exported = read_text(tmp_path / "rendered/run-000001/style=urls")
    assert sorted(exported.splitlines()) == sorted(urls)
