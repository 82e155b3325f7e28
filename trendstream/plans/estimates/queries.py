"""Approximate and model-based queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trendstream.functions.times import MINUTE, floor_time, utc_date
from trendstream.models import forecasts, themes
from trendstream.models.hashtags import HashtagModel, with_label
from trendstream.operators import sketches, terms
from trendstream.operators.metrics import filter_finite
from trendstream.operators.posts import (
    filter_dated_posts,
    latest_deliveries,
    filter_has_text,
)
from trendstream.operators.word_lists import (
    WATCH_LIST,
    get_list_words,
    union_stop_words,
)
from trendstream.scratch import materialize, resolve_output_dir
from trendstream.sources.tables import read_table, read_vocabulary
from trendstream.stores.results import save_result


def approx_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's top 10 words using sketches that do not grow with the vocabulary."""
    stop_words = read_vocabulary(spark, data_dir).stop_words
    words = terms.extract_word_terms(_read_posts_with_day(spark, data_dir), stop_words)
    return sketches.estimate_frequent_terms(words, "day").select(
        "day", "rank", "term", "estimate", "total"
    )


def approx_distinct_authors(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and overall distinct authors per hashtag from stored daily sketches."""
    tags = terms.extract_hashtag_terms(
        _read_posts_with_day(spark, data_dir), all_tags=True
    )
    path = f"{resolve_output_dir(spark, out_dir)}/author_summaries"
    daily = save_result(sketches.author_summaries(tags, ["term", "day"]), path)
    overall = sketches.merge_author_sketches(daily, ["term"])
    return sketches.estimate_authors(
        daily.unionByName(overall, allowMissingColumns=True)
    )


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hashtag's potential reach as the distinct follower count of its authors."""
    tags = terms.extract_hashtag_terms(
        read_table(spark, data_dir, "posts"), all_tags=True
    )
    return sketches.estimate_term_reach(
        tags, read_table(spark, data_dir, "follow_edges")
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's daily 50th, 90th and 99th percentiles without predefined bins."""
    readings = filter_finite(read_table(spark, data_dir, "sensor_readings"))
    daily = readings.withColumn("day", utc_date("recorded_at"))
    quantiles = sketches.estimate_quantiles(
        daily, "reading", ["sensor_name", "day"], [50, 90, 99]
    )
    return quantiles.select("sensor_name", "day", "percentile", "count", "estimate")


def suggest_hashtags(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Suggest three hashtags per untagged or held-out post, using a model trained on the rest.

    Posts received in every fifth minute form the holdout set. The model is saved along with its
    holdout hit rate and that of a baseline that always suggests the most frequent hashtags.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    posts = with_label(
        filter_has_text(latest_deliveries(read_table(spark, data_dir, "posts")))
    )
    is_held_out = floor_time("received_at", MINUTE) == floor_time(
        "received_at", 5 * MINUTE
    )
    is_training = col("label").isNotNull() & ~is_held_out
    dataset = materialize(
        posts.select("post_id", "label", "text", is_training.alias("trains"))
    )

    model = HashtagModel.train(dataset.filter("trains"), f"{out_dir}/hashtag_model")
    suggestions = model.suggest(dataset.filter("NOT trains")).select(
        "post_id", "label", "suggestions"
    )
    suggestions = save_result(suggestions, f"{out_dir}/suggestions")
    save_result(model.evaluate(suggestions), f"{out_dir}/suggestion_quality")
    return suggestions


def forecast_keyword_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None, hours: int = 24
) -> DataFrame:
    """Backtest each watch word's hourly count forecasts over the last ``hours`` hours.

    The total forecast error is saved as a table, along with that of a previous-hour baseline.
    """
    watch_words = read_vocabulary(spark, data_dir).watch_words
    counts = forecasts.count_hourly_keywords(
        read_table(spark, data_dir, "posts"), watch_words, hours
    )
    backtest = materialize(
        forecasts.with_forecasts(counts).filter(col("hours_ago") < hours)
    )
    path = f"{resolve_output_dir(spark, out_dir)}/forecast_errors"
    save_result(forecasts.forecast_errors(backtest), path)
    return backtest.select("term", "hour_start", "actual", "forecast")


def discover_post_themes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fit a topic model to the posts and return each theme's top words and hourly volume.

    Each dated post with text is counted once, under its most likely theme, or under the null
    theme if no words remain after stop word removal. The model is saved.
    """
    posts = filter_dated_posts(
        filter_has_text(latest_deliveries(read_table(spark, data_dir, "posts")))
    )
    list_words = get_list_words(read_table(spark, data_dir, "word_lists"))
    stop_words = union_stop_words(list_words.filter(col("list_name") != WATCH_LIST))
    tokenized = materialize(
        themes.extract_post_words(posts, stop_words, keep=["posted_at"])
    )
    model = save_result(
        themes.fit_theme_model(tokenized),
        f"{resolve_output_dir(spark, out_dir)}/theme_model",
    )
    return themes.compute_hourly_volume(
        materialize(themes.with_themes(tokenized, model)), "posted_at"
    )


def _read_posts_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_dated_posts(read_table(spark, data_dir, "posts")).withColumn(
        "day", utc_date("posted_at")
    )
