"""Topic modelling of posts as a mixture of word distributions, one per theme.

Each short post is assumed to have one theme, and the mixture is fitted by expectation maximisation
(Nigam et al., "Text Classification from Labeled and Unlabeled Documents using EM", 2000). Each
pass scans every word of every post. The model is a ``(feature, weights)`` table with one log
probability per theme. Feature hashing bounds its size regardless of the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    lit,
    lower,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from trendstream.functions.links import LINK_RULES
from trendstream.functions.text import NAME_CHARACTER, find_matches
from trendstream.functions.times import HOUR, floor_time
from trendstream.operators.ranking import top_k
from trendstream.operators.sizing import broadcast_if_small
from trendstream.operators.skew import join_skewed

_NUM_FEATURES = 1 << 18
_MODEL_SCHEMA = "feature bigint, weights array<double>"
_NON_PROSE_PATTERN = rf"{LINK_RULES['display']}|@{NAME_CHARACTER}+|&#?\w+;"
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}\p{N}']++"


def extract_post_words(
    posts: DataFrame, stop_words: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract ``words`` per ``post_id``, skipping stop words, links, mentions and HTML entities."""
    # The non-prose alternative matches first and leaves the capture group empty.
    tokens = array_remove(
        find_matches(lower("text"), f"{_NON_PROSE_PATTERN}|({_WORD_PATTERN})", 1), ""
    )
    stop_lookup = stop_words.select("word", lit(True).alias("is_stop"))
    occurrences = posts.select("post_id", *keep, explode_outer(tokens).alias("word"))
    flagged = join_skewed(occurrences, broadcast_if_small(stop_lookup), "word", "left")
    words = collect_list(when(col("is_stop").isNull(), col("word")))
    return flagged.groupBy("post_id", *keep).agg(words.alias("words"))


def fit_theme_model(
    posts: DataFrame, themes: int = 12, passes: int = 12, seed: int = 7
) -> DataFrame:
    """Fit a model to materialized rows with ``words``, starting from near-uniform weights."""
    features = posts.filter(size("words") > 0).select(transform("words", _hash_feature))
    weights = (
        np.random.default_rng(seed)
        .normal(0, 0.1, (themes, _NUM_FEATURES))
        .astype(np.float32)
    )
    for _ in range(passes):
        observed, counts = _compute_expected_counts(features, weights)
        # Laplace smoothing prevents a rare word from locking its post into the initial theme.
        weights[:, observed] = np.log(
            (counts + 1) / (counts + 1).sum(axis=1, keepdims=True)
        )
    feature_weights = pa.array(weights[:, observed].T.tolist(), pa.list_(pa.float64()))
    table = pa.table({"feature": observed, "weights": feature_weights})
    return posts.sparkSession.createDataFrame(table, _MODEL_SCHEMA)


def with_themes(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Add each post's most likely ``theme`` (1-based), or null if all its words are unknown."""
    num_themes = model.agg(F.max(size("weights"))).first()[0] or 1
    features = posts.select(
        "post_id", explode(transform("words", _hash_feature)).alias("feature")
    )
    sums = array(*[F.sum(get("weights", n)) for n in range(num_themes)]).alias("sums")
    scored = (
        join_skewed(features, broadcast_if_small(model), "feature")
        .groupBy("post_id")
        .agg(sums)
    )
    theme = array_position("sums", array_max("sums")).cast("int").alias("theme")
    return posts.join(scored.select("post_id", theme), "post_id", "left")


def get_top_words(themed_posts: DataFrame, num_words: int = 10) -> DataFrame:
    """Return the ``top_words`` of each ``theme``, ranked by frequency weighted by exclusivity."""
    occurrences = themed_posts.select("theme", explode("words").alias("word"))
    counts = occurrences.groupBy("theme", "word").count()
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    salience = col("count") * (col("count") / col("total"))
    top_words = top_k(
        counts.join(totals, "word"), num_words, ["theme"], [salience.desc(), "word"]
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))
    return top_words.groupBy("theme").agg(ranked_words["word"].alias("top_words"))


def compute_hourly_volume(themed_posts: DataFrame, time_col: str) -> DataFrame:
    """Count ``posts`` per theme and hour, and join each theme's ``top_words``."""
    by_hour = themed_posts.groupBy(
        "theme", floor_time(time_col, HOUR).alias("hour_start")
    )
    return by_hour.agg(count("*").alias("posts")).join(
        get_top_words(themed_posts), "theme", "left"
    )


def _hash_feature(word: Column) -> Column:
    return pmod(xxhash64(word), _NUM_FEATURES)


def _compute_expected_counts(
    features: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the E-step: return observed feature ids and their expected counts, one row per theme."""
    weights_bc = features.sparkSession.sparkContext.broadcast(weights)
    theme_cols = [f"theme_{index}" for index in range(len(weights))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(weights_bc.value.shape)
        for batch in batches:
            feature_ids = batch[0].flatten().to_numpy()
            lengths = batch[0].value_lengths().to_numpy()
            scores = np.add.reduceat(
                weights_bc.value[:, feature_ids], lengths.cumsum() - lengths, axis=1
            )
            for row, posteriors in zip(
                counts, np.exp(scores - np.logaddexp.reduce(scores))
            ):
                np.add.at(row, feature_ids, posteriors.astype(float).repeat(lengths))
        observed = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [observed, *counts[:, observed]], ["feature", *theme_cols]
        )

    schema = ", ".join(["feature bigint", *(f"{name} double" for name in theme_cols)])
    totals = (
        features.mapInArrow(count_partition, schema)
        .groupBy("feature")
        .sum(*theme_cols)
        .toArrow()
    )
    weights_bc.destroy()
    observed, *counts = (column.to_numpy() for column in totals.columns)
    return observed, np.array(counts)
