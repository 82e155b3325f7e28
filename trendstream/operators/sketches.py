"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from trendstream.operators.ranking import top_k
from trendstream.operators.skew import join_skewed

# 2^13 HyperLogLog registers: a standard error of about 1.1 % in at most 8 KiB.
REGISTER_BITS = 13


def estimate_frequent_terms(
    terms: DataFrame,
    by: str,
    k: int = 10,
    max_tracked: int = 10_000,
    num_shards: int = 16,
) -> DataFrame:
    """Return each group's top ``k`` terms with a count ``estimate`` and the exact group ``total``.

    Terms are hashed into ``num_shards`` shards so that no single task merges all of a group's
    sketches. Each shard uses a frequent-items sketch with ``max_tracked`` counters, whose error is
    at most ``3 / max_tracked`` of the shard's token count.
    """
    shard_summaries = terms.groupBy(by, pmod(xxhash64("term"), num_shards)).agg(
        expr(f"approx_top_k(term, {k:d}, {max_tracked:d})").alias("leaders"),
        F.min("term").alias("spare"),
        count("*").alias("tokens"),
    )
    # A sketch evicts all its terms when none dominates. Any term is then a valid fallback.
    fallback = struct(col("spare").alias("item"), lit(1).cast("bigint").alias("count"))
    top_terms = when(size("leaders") > 0, col("leaders")).otherwise(array(fallback))
    with_totals = shard_summaries.withColumn(
        "total", F.sum("tokens").over(Window.partitionBy(by))
    )
    candidates = with_totals.select(
        by, "total", inline(top_terms).alias("term", "estimate")
    )
    return top_k(candidates, k, [by], [desc("estimate"), "term"])


def author_summaries(terms: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ``occurrences`` and an HLL ``sketch`` of ``user_id`` values per group."""
    return terms.groupBy(*by).agg(
        count("*").alias("occurrences"),
        hll_sketch_agg("user_id", REGISTER_BITS).alias("sketch"),
    )


def merge_author_sketches(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge summaries into coarser groups, counting each author once per group."""
    return summaries.groupBy(*by).agg(
        F.sum("occurrences").alias("occurrences"),
        hll_union_agg("sketch").alias("sketch"),
    )


def estimate_authors(summaries: DataFrame) -> DataFrame:
    """Replace each ``sketch`` with its estimated number of distinct ``authors``."""
    return summaries.withColumn("authors", hll_sketch_estimate("sketch")).drop("sketch")


def estimate_term_reach(terms: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each term's ``authors`` exactly and estimate its ``reach`` (their distinct followers).

    Followers are aggregated into one sketch per author to avoid joining terms to each follower.
    """
    follower_sketches = edges.groupBy(col("followee_id").alias("user_id")).agg(
        hll_sketch_agg("follower_id", REGISTER_BITS).alias("sketch")
    )
    term_authors = terms.select("term", "user_id").distinct()
    reach = coalesce(hll_sketch_estimate(hll_union_agg("sketch")), lit(0))
    return (
        join_skewed(term_authors, follower_sketches, "user_id", "left")
        .groupBy("term")
        .agg(count("*").alias("authors"), reach.alias("reach"))
    )


def estimate_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return an ``estimate`` of each ``percentile`` per group, with the exact value ``count``."""
    fractions = [percentile / 100 for percentile in percentiles]
    aggregated = df.groupBy(*by).agg(
        count(value_col).alias("count"),
        percentile_approx(value_col, fractions, round(1 / rank_error)).alias(
            "estimate"
        ),
    )
    percentile_estimates = arrays_zip(
        lit(list(percentiles)).alias("percentile"), "estimate"
    )
    return aggregated.select(*by, "count", inline(percentile_estimates))
