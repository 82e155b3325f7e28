"""Tests for loading, selecting and filtering stop word lists."""

import pytest
from pyspark.sql.functions import concat, lit

from tests.support import assert_rows_equal, create_input_df
from trendstream.operators.word_lists import (
    Vocabulary,
    filter_words,
    get_list_words,
    resolve_word_list_requests,
)
from trendstream.sources.word_lists import bundled_word_lists, read_word_list_files


def lists(spark, *rows):
    return create_input_df(
        spark,
        "word_lists",
        [dict(zip(("list_name", "lang", "entry"), r)) for r in rows],
    )


def test_bundled_lists_load_by_language_code_and_name(spark):
    bundled = bundled_word_lists(spark)
    word_counts = (
        resolve_word_list_requests(bundled, ["en", "english", "es"])
        .groupBy("request")
        .count()
    )
    assert_rows_equal(word_counts, [("en", 174), ("english", 174), ("es", 308)])
    assert bundled.select("lang").dropna().distinct().count() == 14
    assert Vocabulary.from_lists(bundled).stop_words.distinct().count() == 478
    assert Vocabulary.from_lists(bundled).watch_words.count() == 6


def test_unknown_language_raises_only_in_strict_mode(spark):
    word_lists = lists(spark, ("english", "en", "a"))
    with pytest.raises(LookupError, match="EN, xx"):
        resolve_word_list_requests(word_lists, ["en", "EN", "xx"])
    assert resolve_word_list_requests(word_lists, ["xx"], strict=False).isEmpty()


def test_language_code_selects_whole_list_and_takes_precedence_over_name(spark):
    word_lists = lists(spark, ("one", "en", " "), ("one", None, "a"), ("en", None, "b"))
    assert_rows_equal(
        resolve_word_list_requests(word_lists, ["en"]), [("en", "one", "a")]
    )


def test_lists_are_read_from_files_and_cleaned(spark, tmp_path):
    (tmp_path / "catalan.txt").write_bytes("﻿és\r\n\n  Amb\xa0\nés\n".encode())
    (tmp_path / "notes.md").write_text("no list")
    words = resolve_word_list_requests(
        read_word_list_files(spark, str(tmp_path)), ["ca"]
    )
    assert_rows_equal(words, [("ca", "catalan", "és"), ("ca", "catalan", "Amb")])


def test_per_list_filters_run_before_global_filters(spark):
    def make_suffix_filter(suffix):
        return lambda df: df.withColumn("word", concat("word", lit(suffix)))

    words = get_list_words(lists(spark, ("english", "en", "a"), ("spanish", "es", "b")))
    filtered = filter_words(
        words,
        {"english": [make_suffix_filter("1"), make_suffix_filter("2")]},
        [make_suffix_filter("3")],
    )
    assert_rows_equal(filtered.select("word"), [["a123"], ["b3"]])
    assert_rows_equal(words.select("word"), [["a"], ["b"]])
