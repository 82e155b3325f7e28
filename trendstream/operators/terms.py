"""Term extraction from posts.

The ``extract_*_terms`` functions return one row per term occurrence, with the post's columns and
a ``term``. Duplicates are kept; null and empty terms are dropped. Streaming input is supported.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    posexplode,
    when,
)

from trendstream.functions.columns import ColumnOrName, as_column, evaluate_once
from trendstream.functions.text import tokens
from trendstream.operators.sizing import broadcast_if_small, repartition_if_small
from trendstream.operators.word_lists import RETWEET_MARKER, Vocabulary, get_list_words
from trendstream.reports import (
    HASHTAGS_REPORT,
    KEYWORDS_REPORT,
    PARTICIPANTS_REPORT,
    WORDS_REPORT,
    Report,
)

# Up to this many words, a substring search for each word is faster than tokenizing the text.
_MAX_PREFILTER_WORDS = 32


def first_hashtag() -> Column:
    """Return the lowercased text of a post's first hashtag, with no fallback to later hashtags."""
    return lower(get("entities.hashtags.text", 0))


def extract_hashtag_terms(posts: DataFrame, all_tags: bool = False) -> DataFrame:
    """Extract and lowercase each post's first hashtag, or all hashtags if ``all_tags`` is set."""
    if not all_tags:
        return _with_term(posts, first_hashtag())
    tags = posts.withColumn("term", explode("entities.hashtags.text"))
    return _with_term(tags, lower("term"))


def extract_participant_terms(posts: DataFrame) -> DataFrame:
    """Extract each post's screen name, preserving case."""
    return _with_term(posts, col("screen_name"))


def extract_token_terms(posts: DataFrame) -> DataFrame:
    """Explode each post's text into lowercased tokens."""
    return repartition_if_small(posts).withColumn("term", explode(tokens("text")))


def without_stop_words(terms: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``term`` matches a ``word`` in ``stop_words``."""
    return terms.join(
        broadcast_if_small(_words_to_terms(stop_words)), "term", "left_anti"
    )


def only_watch_words(terms: DataFrame, watch_words: DataFrame) -> DataFrame:
    """Keep only rows whose ``term`` matches a ``word`` in ``watch_words``."""
    return terms.join(
        broadcast_if_small(_words_to_terms(watch_words)), "term", "left_semi"
    )


def extract_word_terms(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Extract tokens that are not stop words, regardless of the post's language."""
    return without_stop_words(extract_token_terms(posts), stop_words)


def extract_language_aware_terms(posts: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Extract tokens that are not stop words in the post's ``lang`` (``und`` if null)."""
    stop_words = get_list_words(word_lists).select("lang", col("word").alias("term"))
    terms = extract_token_terms(posts.fillna({"lang": "und"})).filter(
        col("term") != RETWEET_MARKER
    )
    return terms.join(broadcast_if_small(stop_words), ["lang", "term"], "left_anti")


def prefilter_by_watch_words(posts: DataFrame, watch_words: DataFrame) -> DataFrame:
    """Drop most posts without a watch word using a cheap substring test. Skipped for long lists."""
    words = [row.word for row in watch_words.take(_MAX_PREFILTER_WORDS + 1)]
    if len(words) > _MAX_PREFILTER_WORDS:
        return posts
    contains_any = reduce(or_, map(col("_lowered").contains, words), lit(False))
    return (
        posts.withColumn("_lowered", evaluate_once(lower("text")))
        .filter(contains_any)
        .drop("_lowered")
    )


def extract_keyword_terms(posts: DataFrame, watch_words: DataFrame) -> DataFrame:
    """Extract tokens that exactly match a watch word."""
    return only_watch_words(
        extract_token_terms(prefilter_by_watch_words(posts, watch_words)), watch_words
    )


def occurrences(terms: DataFrame, report: Report, time_col: ColumnOrName) -> DataFrame:
    """Project one report's terms to the term table schema, ``(report, term_time, term)``."""
    return terms.select(
        lit(report.name).alias("report"), as_column(time_col).alias("term_time"), "term"
    )


def extract_all_terms(
    posts: DataFrame,
    vocabulary: Vocabulary,
    time_col: ColumnOrName,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Extract ``(report, term_time, term)`` and ``keep`` columns for all reports in one pass."""
    candidates = concat(
        array(first_hashtag(), "screen_name"), coalesce(tokens("text"), array())
    )
    is_token = col("slot") >= 2
    report_names = array(
        when(col("slot") == 0, HASHTAGS_REPORT.name)
        .when(col("slot") == 1, PARTICIPANTS_REPORT.name)
        .when(col("is_stop").isNull(), WORDS_REPORT.name),
        when(is_token & col("is_watched"), KEYWORDS_REPORT.name),
    )
    return (
        posts.withColumn("term_time", as_column(time_col))
        .select("term_time", *keep, posexplode(candidates).alias("slot", "term"))
        .filter(col("term") != "")
        .join(broadcast_if_small(_build_word_flags(vocabulary)), "term", "left")
        .select(explode(report_names).alias("report"), "term_time", "term", *keep)
        .filter(col("report").isNotNull())
    )


def _with_term(df: DataFrame, term: Column) -> DataFrame:
    return df.withColumn("term", term).filter(col("term") != "")


def _words_to_terms(words: DataFrame) -> DataFrame:
    return words.select(col("word").alias("term"))


def _build_word_flags(vocabulary: Vocabulary) -> DataFrame:
    """Return one row per vocabulary word, with ``is_stop`` and ``is_watched`` as true or null."""
    stop_terms = _words_to_terms(vocabulary.stop_words).withColumn("is_stop", lit(True))
    watch_terms = _words_to_terms(vocabulary.watch_words).withColumn(
        "is_watched", lit(True)
    )
    return (
        stop_terms.unionByName(watch_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(F.max("is_stop").alias("is_stop"), F.max("is_watched").alias("is_watched"))
    )
