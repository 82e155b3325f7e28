"""Test that sketches stay within error bounds and models beat baselines on held-out data."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, col, concat, floor, lit, sqrt, when

from tests.support import assert_rows_equal, at, create_input_df, post, fetch_sql_rows
from trendstream.functions.times import HOUR
from trendstream.models import forecasts, themes
from trendstream.models.hashtags import HashtagModel
from trendstream.operators.sketches import estimate_frequent_terms
from trendstream.operators.word_lists import create_word_table
from trendstream.plans.estimates import queries
from trendstream.scratch import materialize

TAG_OCCURRENCES_SQL = "(SELECT *, unnest(tags) AS term FROM deliveries)"


def assert_distinct_counts(estimated: list, exact: list) -> None:
    """Assert rows match except for the last column, an estimate that must be within tolerance."""
    assert_rows_equal([row[:-1] for row in estimated], [row[:-1] for row in exact])
    exact_counts = {row[:-1]: row[-1] for row in exact}
    errors = [
        (abs(row[-1] - exact_counts[row[:-1]]), exact_counts[row[:-1]])
        for row in estimated
    ]
    assert all(error <= max(3, 0.15 * n) for error, n in errors)
    assert sum(error <= max(2, 0.05 * n) for error, n in errors) >= 0.99 * len(errors)


def assert_top_terms(top_terms: list, counts: Counter) -> None:
    total = counts.total()
    assert [row.rank for row in top_terms] == list(range(1, min(10, len(counts)) + 1))
    assert top_terms == sorted(top_terms, key=lambda row: (-row.estimate, row.term))
    for row in top_terms:
        assert row.total == total and row.term in counts
        assert abs(row.estimate - counts[row.term]) <= 0.0005 * total
    omitted_counts = [
        counts[term] for term in set(counts) - {row.term for row in top_terms}
    ]
    assert (
        max(omitted_counts, default=0)
        <= min(counts[row.term] for row in top_terms) + 0.001 * total
    )


def test_approx_trending_words_query(spark, data_dir):
    counts_by_day = defaultdict(Counter)
    words_sql = (
        "SELECT time::DATE, term FROM terms WHERE origin = 'posts' AND report = 'words'"
    )
    for day, term in fetch_sql_rows(data_dir, words_sql):
        counts_by_day[day][term] += 1
    top_terms = queries.approx_trending_words(spark, data_dir).orderBy("rank").collect()
    for day, counts in counts_by_day.items():
        assert_top_terms([row for row in top_terms if row.day == day], counts)


@pytest.mark.parametrize("leaders", [0, 15])
def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark, leaders):
    bucket = floor(sqrt(col("id") % 2000))
    term = when(bucket < leaders, -bucket - 1).otherwise(col("id")).cast("string")
    terms_df = spark.range(900_000).select(lit(1).alias("day"), term.alias("term"))
    top_terms = estimate_frequent_terms(terms_df, "day").orderBy("rank").collect()
    assert_top_terms(top_terms, Counter(terms_df.toArrow()["term"].to_pylist()))


def test_approx_distinct_authors_query(spark, data_dir):
    exact_sql = f"""SELECT term, posted_at::DATE AS day, count(*), count(DISTINCT user_id)
        FROM {TAG_OCCURRENCES_SQL} WHERE posted_at IS NOT NULL GROUP BY GROUPING SETS ((term, day), (term))"""
    estimated = queries.approx_distinct_authors(spark, data_dir).collect()
    assert_distinct_counts(estimated, fetch_sql_rows(data_dir, exact_sql))


def test_approx_hashtag_reach_query(spark, data_dir):
    exact_sql = f"""SELECT term, count(DISTINCT user_id), count(DISTINCT follower_id)
        FROM {TAG_OCCURRENCES_SQL} LEFT JOIN follow_edges ON followee_id = user_id GROUP BY term"""
    estimated = queries.approx_hashtag_reach(spark, data_dir).collect()
    assert_distinct_counts(estimated, fetch_sql_rows(data_dir, exact_sql))


def test_approx_metric_quantiles_query(spark, data_dir):
    readings_sql = """SELECT sensor_name, recorded_at::DATE, list(reading)
        FROM finite_readings GROUP BY ALL"""
    readings_by_key = {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, readings_sql)
    }
    quantile_rows = queries.approx_metric_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == 3 * len(readings_by_key)
    for sensor, day, percentile, n, estimate in quantile_rows:
        readings, quantile = readings_by_key[sensor, day], percentile / 100
        assert n == len(readings) and estimate in readings
        assert sum(value < estimate for value in readings) <= (quantile + 0.002) * n + 1
        assert (
            sum(value <= estimate for value in readings) >= (quantile - 0.002) * n - 1
        )


def test_suggest_hashtags_query(spark, sample_dir, tmp_path):
    split_sql = """SELECT post_id, first_tag, first_tag IS NOT NULL AND minute(received_at) % 5 <> 0
        FROM latest_deliveries WHERE text IS NOT NULL"""
    posts = fetch_sql_rows(sample_dir, split_sql)
    label_counts = Counter(label for _, label, is_training in posts if is_training)
    predictions = queries.suggest_hashtags(
        spark, sample_dir, out_dir=str(tmp_path)
    ).collect()

    assert_rows_equal(
        [row[:2] for row in predictions], [row[:2] for row in posts if not row[2]]
    )
    for row in predictions:
        assert len(label_counts.keys() & row.suggestions) == len(row.suggestions) == 3
    held_out = [row for row in predictions if row.label]
    hit_rate = sum(row.label in row.suggestions for row in held_out) / len(held_out)
    baseline = sum(
        row.label in dict(label_counts.most_common(3)) for row in held_out
    ) / len(held_out)
    assert hit_rate >= baseline + 0.15
    metrics_df = spark.read.parquet(str(tmp_path / "suggestion_quality"))
    assert_rows_equal(
        metrics_df.select("hit_rate", "baseline_hit_rate"), [(hit_rate, baseline)]
    )


def test_hashtags_in_text_do_not_leak_into_features(spark, tmp_path):
    examples = [("cats", "purr #cats"), ("dogs", "bark #dogs"), ("dogs", "")]
    train_df = spark.createDataFrame(examples, "label string, text string")
    HashtagModel.train(train_df, f"{tmp_path}/m")
    test_df = spark.createDataFrame(
        [(1, "PURR"), (2, "#cats")], "post_id bigint, text string"
    )
    predictions_df = HashtagModel(spark, f"{tmp_path}/m").suggest(test_df).drop("text")
    assert_rows_equal(predictions_df, [(1, ["cats", "dogs"]), (2, ["dogs", "cats"])])


def test_forecast_keyword_counts_query(spark, sample_dir, tmp_path):
    occurrences_sql = """SELECT term, hour FROM (
        SELECT date_trunc('hour', received_at) AS hour, unnest(tokens) AS term FROM deliveries
    ) WHERE term IN (FROM watch_words)"""
    counts = Counter(fetch_sql_rows(sample_dir, occurrences_sql))
    latest_hour_sql = "SELECT date_trunc('hour', max(received_at)) FROM deliveries"
    ((latest_hour,),) = fetch_sql_rows(sample_dir, latest_hour_sql)
    words = fetch_sql_rows(sample_dir, "FROM watch_words")
    test_keys = [
        (word, latest_hour - lag * HOUR) for (word,) in words for lag in range(24)
    ]
    predictions = queries.forecast_keyword_counts(
        spark, sample_dir, out_dir=str(tmp_path)
    ).collect()

    assert_rows_equal(
        [row[:3] for row in predictions], [(*key, counts[key]) for key in test_keys]
    )
    assert all(row.forecast >= 0 for row in predictions)
    error = sum(abs(row.actual - row.forecast) for row in predictions)
    baseline = sum(
        abs(counts[word, hour] - counts[word, hour - HOUR]) for word, hour in test_keys
    )
    assert error < baseline
    metrics_df = spark.read.parquet(str(tmp_path / "forecast_errors")).filter(
        "term IS NULL"
    )
    assert_rows_equal(metrics_df.select("error", "baseline_error"), [(error, baseline)])


def test_forecast_does_not_use_target_hour_count(spark):
    def forecast(counts: list[int]):
        rows = [
            post(1, at(hours=hour), text="a " * count)
            for hour, count in enumerate(counts)
        ]
        hourly_df = forecasts.count_hourly_keywords(
            create_input_df(spark, "posts", rows), create_word_table(spark, ["a"]), 8
        )
        return forecasts.with_forecasts(hourly_df).select("hour_start", "forecast")

    assert forecast([3, 0, 5, 4, 1]).count() == 8
    assert_rows_equal(forecast([3, 0, 5, 4, 1]), forecast([3, 0, 5, 4, 90]))


def test_theme_model_recovers_synthetic_themes_in_held_out_posts(spark):
    rng = random.Random(6)
    vocabularies = [
        [f"{stem}{n}" for n in range(12)] for stem in ("rain", "goal", "vote")
    ]
    noise = ["the", "@ann", "http://a.example"]
    rows = [
        post(n, text=" ".join(noise + rng.sample(vocabularies[n % 3], 6)))
        for n in range(900)
    ]
    posts_df = create_input_df(
        spark, "posts", [*rows, post(900, text="unknown"), post(901)]
    )
    tokenized_df = materialize(
        themes.extract_post_words(posts_df, create_word_table(spark, ["the"]))
    )
    model = themes.fit_theme_model(tokenized_df.filter("post_id < 750"), themes=3)

    held_out_df = themes.with_themes(tokenized_df.filter("post_id >= 750"), model)
    top_words = dict(themes.get_top_words(held_out_df).collect())
    post_themes = dict(held_out_df.drop("words").collect())
    assert (
        sorted(post_themes) == list(range(750, 902))
        and post_themes[900] is post_themes[901] is None
    )
    assert all(
        set(top_words[post_themes[n]]) <= set(vocabularies[n % 3])
        for n in range(750, 900)
    )


def test_discover_post_themes_query(spark, tiny_dir, tmp_path):
    theme_counts = queries.discover_post_themes(
        spark, tiny_dir, out_dir=str(tmp_path)
    ).collect()
    valid_count_sql = (
        "SELECT count(text) FROM latest_deliveries WHERE posted_at IS NOT NULL"
    )
    assert [(sum(row.posts for row in theme_counts),)] == fetch_sql_rows(
        tiny_dir, valid_count_sql
    )
    assert all((row.theme is None) == (row.top_words is None) for row in theme_counts)
    assert len({row.theme for row in theme_counts}) > 6


def test_theme_model_does_not_truncate_vocabulary(spark):
    posts_df = spark.range(30_000).select(
        array(concat(lit("w"), "id")).alias("words"), "id"
    )
    model = themes.fit_theme_model(posts_df, themes=2, passes=1)
    predictions_df = themes.with_themes(
        posts_df.withColumnRenamed("id", "post_id"), model
    )
    assert predictions_df.filter("theme IS NULL").isEmpty()


def test_forecast_uses_full_history(spark):
    rows = [
        ("a", at(hours=hour), 99 - hour, 9 * (hour < 40 and hour % 2))
        for hour in range(100)
    ]
    hourly_df = spark.createDataFrame(
        rows, "term string, hour_start timestamp, hours_ago int, actual long"
    )
    assert (
        forecasts.with_forecasts(hourly_df).filter("hours_ago = 0").first().forecast > 0
    )
