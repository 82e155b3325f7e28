"""Text and date queries. Those that return one row per delivery drop exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    length,
    lit,
    posexplode,
)

from trendstream.functions import entities
from trendstream.functions.links import LINK_RULES, links
from trendstream.functions.text import mark_spans, spans, chunk_text
from trendstream.functions.times import TIME_STYLES, format_time, parse_created_at
from trendstream.operators import word_lists
from trendstream.operators.posts import (
    DELIVERY_KEY,
    STYLES,
    deduplicate_deliveries,
    with_renderings,
    filter_has_text,
)
from trendstream.operators.redirects import build_redirect_paths, with_expanded_links
from trendstream.operators.terms import without_stop_words
from trendstream.operators.trend_analysis import compute_token_totals
from trendstream.scratch import materialize, resolve_output_dir
from trendstream.sources.tables import read_table
from trendstream.sources.text_files import write_text
from trendstream.stores.results import new_export

STOP_LIST_REQUESTS = ("en", "english", "es", "spanish", "fr", "russian", "xx")
SHORT_LINK_HOSTS = ("s.example", "go.example")


def load_stop_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned stop-word lists by language code or name. Unknown languages return no rows."""
    lists_df = read_table(spark, data_dir, "word_lists")
    return word_lists.resolve_word_list_requests(
        lists_df, STOP_LIST_REQUESTS, strict=False
    )


def filtered_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word totals across all posts, excluding stop words customized by user filters.

    Words containing "o" are removed from the English list. Both lists are then extended with a
    comma-suffixed copy of each word, and entries longer than five characters are dropped.
    """

    def drop_words_containing_o(words: DataFrame) -> DataFrame:
        return words.filter(~col("word").contains("o"))

    def add_comma_variants(words: DataFrame) -> DataFrame:
        return words.withColumn(
            "word", explode(array("word", concat("word", lit(","))))
        )

    def drop_long_words(words: DataFrame) -> DataFrame:
        return words.filter(length("word") <= 5)

    stop_lists = word_lists.get_list_words(
        read_table(spark, data_dir, "word_lists"), word_lists.STOP_LISTS
    )
    filtered = word_lists.filter_words(
        stop_lists,
        {"english": [drop_words_containing_o]},
        [add_comma_variants, drop_long_words],
    )
    totals = compute_token_totals(read_table(spark, data_dir, "posts"))
    return without_stop_words(totals, word_lists.union_stop_words(filtered))


def normalize_dates(
    spark: SparkSession, data_dir: str, *, zone: str = "America/New_York"
) -> DataFrame:
    """Parse each delivery's creation time and format it in five styles in the given time zone."""
    posts = _read_distinct_deliveries(spark, data_dir).withColumn(
        "posted_at", parse_created_at("created_at")
    )
    formatted_columns = {
        f"{style}_text": format_time("posted_at", style, zone) for style in TIME_STYLES
    }
    return posts.select(*DELIVERY_KEY, "posted_at").withColumns(formatted_columns)


def decode_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML entities in each text in two ways: named only, and both named and numeric."""
    return _read_distinct_deliveries(spark, data_dir).select(
        *DELIVERY_KEY,
        entities.decode_entities("text", numeric=False).alias("named_text"),
        entities.decode_entities("text").alias("full_text"),
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each text's links in order, using both the display rule and the archive rule."""
    links_by_rule = create_map(
        *[x for rule in LINK_RULES for x in (lit(rule), links("text", rule))]
    )
    posts_with_links = read_table(spark, data_dir, "posts").filter(
        col("text").contains("://")
    )
    return (
        deduplicate_deliveries(posts_with_links)
        .select(*DELIVERY_KEY, explode(links_by_rule).alias("rule", "urls"))
        .select(*DELIVERY_KEY, "rule", posexplode("urls").alias("position", "url"))
        .withColumn("position", col("position") + 1)
    )


def extract_tags_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hashtag and mention spans, and mark them in the text with [] and {} respectively."""
    marked_text = mark_spans(mark_spans("text", "#", "[", "]"), "@", "{", "}")
    return filter_has_text(_read_distinct_deliveries(spark, data_dir)).select(
        *DELIVERY_KEY,
        spans("text", "#").alias("tags"),
        spans("text", "@").alias("mentions"),
        marked_text.alias("marked_text"),
    )


def render_posts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    stamp: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Export posts in the default, verbose, links-only and JSON styles, one directory per style."""
    columns = [f"{style}_text" for style in STYLES]
    posts = filter_has_text(_read_distinct_deliveries(spark, data_dir))
    rendered = materialize(
        with_renderings(posts, stamp, zone).select(*DELIVERY_KEY, *columns)
    )
    text_by_style = (
        rendered.select(columns)
        .toDF(*STYLES)
        .unpivot([], STYLES, "style", "text")
        .dropna()
    )
    with new_export(
        spark, f"{resolve_output_dir(spark, out_dir)}/rendered"
    ) as export_dir:
        write_text(text_by_style, "text", export_dir, folders=["style"])
    return rendered


def split_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split texts into chunks of at most 140 characters, repeating leading mentions in each."""
    chunks = posexplode(chunk_text("text")).alias("piece_no", "piece")
    chunks_df = _read_distinct_deliveries(spark, data_dir).select(*DELIVERY_KEY, chunks)
    return chunks_df.withColumn("piece_no", col("piece_no") + 1)


def expand_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the short links in each text with their redirect targets."""
    redirect_paths = build_redirect_paths(
        read_table(spark, data_dir, "redirects"), SHORT_LINK_HOSTS
    )
    expanded = with_expanded_links(
        filter_has_text(_read_distinct_deliveries(spark, data_dir)),
        redirect_paths,
        DELIVERY_KEY,
    )
    return expanded.select(*DELIVERY_KEY, "expanded_text", "links", "hops")


def _read_distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_deliveries(read_table(spark, data_dir, "posts"))
