"""Resolve links using a table of ``(url, target_url)`` redirects."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    lit,
    map_from_entries,
    size,
    struct,
    try_element_at,
    when,
)

from trendstream.functions.links import LINK_RULES, host, links
from trendstream.functions.text import replace_matches, trim_whitespace
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize

MAX_HOPS = 10


def build_redirect_paths(
    redirects: DataFrame,
    allowed_hosts: Collection[str] | None = None,
    max_hops: int = MAX_HOPS,
) -> DataFrame:
    """Build the redirect ``path`` of at most ``max_hops`` URLs for each ``url`` that redirects.

    If ``allowed_hosts`` is set, a path ends at the first URL on any other host. Self-joins double
    the path length, so the number of joins is logarithmic in ``max_hops``.
    """
    if max_hops < 1:
        raise ValueError(f"max_hops must be at least 1, got {max_hops}")
    edges = redirects.filter(col("target_url").isNotNull())
    if allowed_hosts is not None:
        edges = edges.filter(host("url").isin([name.lower() for name in allowed_hosts]))
    one_hop_paths = edges.select("url", array("target_url").alias("path"))

    def build_paths(hops: int) -> DataFrame:
        if hops == 1:
            return one_hop_paths
        if hops % 2:
            return materialize(
                _extend_paths(build_paths(hops - 1), hops - 1, one_hop_paths)
            )
        half_paths = build_paths(hops // 2)
        return materialize(_extend_paths(half_paths, hops // 2, half_paths))

    return build_paths(max_hops)


def resolve_urls(redirects: DataFrame, max_hops: int = MAX_HOPS) -> DataFrame:
    """Return each known URL's ``final_url``, ``hops`` and ``status`` (resolved, loop, too_long)."""
    paths = build_redirect_paths(redirects, max_hops=max_hops)
    visited = array_prepend("path", col("url"))
    has_cycle = size(array_distinct(visited)) < size(visited)
    path_ends = paths.select("url", *_path_end_columns(), has_cycle.alias("loops"))
    at_hop_limit = col("hops") == max_hops

    redirecting_urls = paths.select(
        col("url").alias("final_url"), lit(True).alias("goes_on")
    )
    max_hop_ends = join_skewed(
        path_ends.filter(at_hop_limit), redirecting_urls, "final_url", "left"
    )
    terminal_urls = redirects.filter(col("target_url").isNull()).select(
        "url", col("url").alias("final_url"), lit(0).alias("hops")
    )
    status = (
        when(col("goes_on").isNull(), "resolved")
        .when(col("loops"), "loop")
        .otherwise("too_long")
    )
    return (
        max_hop_ends.unionByName(
            path_ends.filter(~at_hop_limit), allowMissingColumns=True
        )
        .unionByName(terminal_urls, allowMissingColumns=True)
        .select("url", "final_url", "hops", status.alias("status"))
    )


def extract_linked_hosts(posts: DataFrame, paths: DataFrame) -> DataFrame:
    """Return one row per link in ``text`` with its final ``host``, dropping links without one."""
    post_links = posts.withColumn("url", explode(links("text", "archive")))
    resolved = join_skewed(
        post_links, paths.select("url", *_path_end_columns()), "url", "left"
    )
    return resolved.withColumn("host", host(coalesce("final_url", "url"))).filter(
        "host != ''"
    )


def with_expanded_links(
    df: DataFrame, paths: DataFrame, key_cols: Sequence[str], text_col: str = "text"
) -> DataFrame:
    """Add ``expanded_text``: the trimmed ``text_col`` with each link replaced by its final URL.

    Also adds the number of ``links`` and their total ``hops``. ``key_cols`` must uniquely identify
    a row. The redirect lookup joins only the extracted links, not the full text.
    """
    rows_with_links = df.filter(col(text_col).contains("://"))
    urls = rows_with_links.select(
        *key_cols, explode(links(trim_whitespace(text_col), "archive")).alias("url")
    )
    targets = (
        join_skewed(urls, paths.select("url", *_path_end_columns()), "url")
        .groupBy(*key_cols)
        .agg(
            map_from_entries(collect_set(struct("url", "final_url"))).alias("_targets"),
            F.sum("hops").cast("int").alias("hops"),
        )
    )
    trimmed_text = col("expanded_text")
    expanded_text = replace_matches(
        trimmed_text, LINK_RULES["archive"], lambda url: try_element_at("_targets", url)
    )
    columns = {
        "expanded_text": when(col("_targets").isNull(), trimmed_text).otherwise(
            expanded_text
        ),
        "links": size(links(trimmed_text, "archive")),
        "hops": coalesce("hops", lit(0)),
    }
    joined = df.withColumn("expanded_text", trim_whitespace(text_col)).join(
        targets, list(key_cols), "left"
    )
    return joined.withColumns(columns).drop("_targets")


def _path_end_columns() -> list[Column]:
    return [element_at("path", -1).alias("final_url"), size("path").alias("hops")]


def _extend_paths(paths: DataFrame, hops: int, extensions: DataFrame) -> DataFrame:
    """Extend paths of length ``hops``. Shorter paths are already complete and skip the join."""
    at_hop_limit = size("path") == hops
    frontier = paths.filter(at_hop_limit).withColumn("reached", element_at("path", -1))
    joined = join_skewed(
        frontier, extensions.toDF("reached", "onward"), "reached", "left"
    )
    extended = joined.select(
        "url", coalesce(concat("path", "onward"), "path").alias("path")
    )
    return paths.filter(~at_hop_limit).unionByName(extended)
