"""Build stop word lists and the watch list from raw ``(list_name, lang, entry)`` rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, explode, lit

from trendstream.functions.text import replace_literals, trim_whitespace
from trendstream.scratch import materialize

STOP_LISTS = ("english", "spanish")
WATCH_LIST = "watch"
RETWEET_MARKER = "rt"

# Takes and returns a DataFrame with a ``word`` column. It may drop, modify or add words.
WordFilter = Callable[[DataFrame], DataFrame]


class Vocabulary(NamedTuple):
    """Stop words excluded from the word report and watch words counted by the keyword report."""

    stop_words: DataFrame
    watch_words: DataFrame

    @classmethod
    def from_lists(
        cls,
        word_lists: DataFrame,
        stop_lists: Sequence[str] = STOP_LISTS,
        watch_list: str = WATCH_LIST,
    ) -> Vocabulary:
        """Build a vocabulary from the union of ``stop_lists`` and the words in ``watch_list``."""
        return cls(
            union_stop_words(get_list_words(word_lists, stop_lists)),
            get_list_words(word_lists, [watch_list]).select("word"),
        )

    def pinned(self) -> Vocabulary:
        """Return a deduplicated, materialized copy to avoid recomputing it for every batch."""
        return Vocabulary(*(materialize(words.distinct()) for words in self))


def create_word_table(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``word`` column from ``words``."""
    word_array = lit(list(words)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(word_array).alias("word"))


def get_list_words(
    word_lists: DataFrame, list_names: Sequence[str] | None = None
) -> DataFrame:
    """Return ``(list_name, lang, word)`` rows for the given lists, or for all lists by default.

    Byte-order marks and surrounding whitespace are stripped. Case and duplicates are preserved.
    """
    if list_names is not None:
        word_lists = word_lists.filter(col("list_name").isin(*list_names))
    word = trim_whitespace(replace_literals("entry", ("\ufeff", "")))
    return word_lists.select("list_name", "lang", word.alias("word")).filter(
        col("word") != ""
    )


def union_stop_words(
    words: DataFrame, extra_words: Sequence[str] = (RETWEET_MARKER,)
) -> DataFrame:
    """Union ``words`` and ``extra_words`` into one stop list for use in a semi or anti join."""
    return words.select("word").union(
        create_word_table(words.sparkSession, extra_words)
    )


def resolve_word_list_requests(
    word_lists: DataFrame, requests: Sequence[str], strict: bool = True
) -> DataFrame:
    """Resolve language codes or list names to distinct ``(request, list_name, word)`` rows.

    A code matches all lists in that language and takes precedence over a list of the same name.
    An unmatched request raises ``LookupError`` if ``strict``, and otherwise produces no rows.
    """

    def match_requests(column: str) -> DataFrame:
        candidates = word_lists.select(col(column).alias("request"), "list_name")
        return candidates.filter(col("request").isin(*requests))

    lang_matches = match_requests("lang")
    name_matches = match_requests("list_name").join(
        lang_matches, "request", "left_anti"
    )
    matches = lang_matches.union(name_matches).distinct()
    if strict:
        resolved = matches.agg(collect_set("request")).first()[0]
        if unresolved := sorted(set(requests) - set(resolved)):
            raise LookupError(f"no word list for {', '.join(unresolved)}")
    words = matches.join(get_list_words(word_lists), "list_name")
    return words.select("request", "list_name", "word").distinct()


def filter_words(
    words: DataFrame,
    filters_by_list: Mapping[str, Sequence[WordFilter]] | None = None,
    global_filters: Sequence[WordFilter] = (),
) -> DataFrame:
    """Apply the per-list filters, then the global filters, each in the order given."""
    for list_name, filters in (filters_by_list or {}).items():
        in_list = col("list_name") == list_name
        filtered = reduce(DataFrame.transform, filters, words.filter(in_list))
        words = words.filter(~in_list).unionByName(filtered)
    return reduce(DataFrame.transform, global_filters, words)
