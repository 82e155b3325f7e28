"""Hashtag suggestions based on word-hashtag co-occurrence.

Each word votes for the hashtags it co-occurred with in training, weighted by how well it predicted
them. Training is two aggregations and scoring is one join, so the model is a distributed table
that never has to fit on one machine, regardless of the number of words and hashtags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    lit,
    sort_array,
    struct,
)

from trendstream.functions.text import empty_to_null, tokens
from trendstream.operators.ranking import top_k
from trendstream.operators.skew import join_skewed
from trendstream.operators.terms import first_hashtag
from trendstream.scratch import materialize

NUM_SUGGESTIONS = 3

# Store votes as fixed-point integers so their sum does not depend on the order of addition.
_VOTE_SCALE = 1_000_000


def with_label(posts: DataFrame) -> DataFrame:
    """Add ``label``: the first hashtag, lower-cased, or null."""
    return posts.withColumn("label", empty_to_null(first_hashtag()))


class HashtagModel:
    """A hashtag suggestion model loaded from ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._votes = spark.read.schema(
            "word string, label string, vote bigint"
        ).parquet(f"{path}/votes")
        labels = spark.read.schema("label string, count bigint").parquet(
            f"{path}/labels"
        )
        top_labels = labels.orderBy(desc("count"), "label").take(NUM_SUGGESTIONS)
        self.commonest: list[str] = [row.label for row in top_labels]

    @classmethod
    def train(
        cls, posts: DataFrame, path: str, min_share: float = 0.1, smoothing: int = 3
    ) -> HashtagModel:
        """Train on ``(label, text)`` rows and save the model to a new directory.

        A word predicts a hashtag if at least ``min_share`` of its posts have that label. Its vote
        is that share with ``smoothing`` added to the denominator, which down-weights rare words.
        """
        pair_counts = materialize(_with_words(posts).groupBy("word", "label").count())
        totals = pair_counts.groupBy("word").agg(F.sum("count").alias("posts"))
        vote = floor(_VOTE_SCALE * col("count") / (col("posts") + smoothing))
        predictive = join_skewed(pair_counts, totals, "word").filter(
            col("count") >= min_share * col("posts")
        )
        predictive.select("word", "label", vote.alias("vote")).write.parquet(
            f"{path}/votes"
        )
        posts.groupBy("label").count().write.parquet(f"{path}/labels")
        return cls(posts.sparkSession, path)

    def suggest(self, posts: DataFrame) -> DataFrame:
        """Add ``suggestions``, best first, to rows with a unique ``post_id`` and a ``text``.

        Lists with too few candidates are padded with the most frequent hashtags.
        """
        votes = join_skewed(
            _with_words(posts.select("post_id", "text")), self._votes, "word"
        )
        # Repartition once so the sum, ranking and list aggregation share a single shuffle.
        by_post = votes.repartition("post_id")
        vote_totals = by_post.groupBy("post_id", "label").agg(
            F.sum("vote").alias("votes")
        )
        ranked_labels = sort_array(collect_list(struct("rank", "label")))
        suggestions = (
            top_k(vote_totals, NUM_SUGGESTIONS, ["post_id"], [desc("votes"), "label"])
            .groupBy("post_id")
            .agg(ranked_labels["label"].alias("suggestions"))
        )
        padded = array_union(coalesce("suggestions", array()), self._baseline())
        scored = posts.join(suggestions, "post_id", "left")
        return scored.withColumn("suggestions", F.slice(padded, 1, NUM_SUGGESTIONS))

    def evaluate(self, predictions: DataFrame) -> DataFrame:
        """Compute hit rates on labelled rows for the model and the most-frequent-label baseline."""
        label = col("label")
        return predictions.filter(label.isNotNull()).agg(
            count("*").alias("labelled_posts"),
            avg(array_contains("suggestions", label).cast("int")).alias("hit_rate"),
            avg(array_contains(self._baseline(), label).cast("int")).alias(
                "baseline_hit_rate"
            ),
        )

    def _baseline(self) -> Column:
        return lit(self.commonest).cast("array<string>")


def _with_words(posts: DataFrame) -> DataFrame:
    """Explode each text into distinct tokens, dropping any with ``#`` to prevent label leakage."""
    words = posts.withColumn("word", explode(array_distinct(tokens("text"))))
    return words.filter(~col("word").contains("#"))
