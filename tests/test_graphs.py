"""Tests for follow lists, PageRank influence, reply threads and redirects."""

import re
from collections import Counter

import pytest

from tests import plain
from tests.support import (
    assert_rows_equal,
    create_input_df,
    post,
    read_text,
    fetch_sql_rows,
    read_table_rows,
)
from trendstream.operators import follows
from trendstream.operators.redirects import resolve_urls
from trendstream.operators.threads import build_reply_threads
from trendstream.plans.graphs import queries
from trendstream.plans.texts.queries import SHORT_LINK_HOSTS, expand_links
from trendstream.schemas import FOLLOW_EDGES_SCHEMA, REDIRECTS_SCHEMA


def page_rank(edges: list[tuple[int, int]], iterations: int = 20) -> dict[int, float]:
    valid_edges = {edge for edge in edges if edge[0] != edge[1]}
    users = {user for edge in valid_edges for user in edge}
    out_degree = Counter(follower for follower, _ in valid_edges)
    scores = {user: 1 / len(users) for user in users}
    for _ in range(iterations):
        contributions = dict.fromkeys(
            users, sum(scores[u] for u in users if not out_degree[u]) / len(users)
        )
        for follower, followee in valid_edges:
            contributions[followee] += scores[follower] / out_degree[follower]
        scores = {
            user: 0.15 / len(users) + 0.85 * contributions[user] for user in users
        }
    return scores


def test_participant_influence_query(spark, data_dir):
    scores = page_rank(fetch_sql_rows(data_dir, "FROM follow_edges"))
    names = dict(fetch_sql_rows(data_dir, "SELECT user_id, screen_name FROM accounts"))
    user_posts = fetch_sql_rows(data_dir, "SELECT DISTINCT user_id, post_id FROM posts")
    post_counts = Counter(user for user, _ in user_posts)
    expected = [
        (user, names.get(user), score, post_counts[user])
        for user, score in scores.items()
    ]
    assert_rows_equal(queries.participant_influence(spark, data_dir), expected)


def test_pagerank_is_unchanged_when_high_degree_follower_is_sharded(spark):
    edges = [(0, user) for user in range(30)] + [(1, 2), (1, 2), (2, 0), (99, 99)]
    scores_df = follows.compute_pagerank(
        spark.createDataFrame(edges, FOLLOW_EDGES_SCHEMA), 3, shard_size=4
    )
    assert_rows_equal(scores_df, page_rank(edges, 3).items())


def test_single_follow_list_export_includes_unknown_ids_in_total(
    spark, tiny_dir, tmp_path
):
    ((user, name, total),) = fetch_sql_rows(
        tiny_dir,
        """SELECT user_id, screen_name, count(DISTINCT follower_id) AS total
        FROM accounts JOIN follow_edges ON user_id = followee_id
        GROUP BY ALL ORDER BY total DESC, user_id LIMIT 1""",
    )
    queries.export_follow_lists(spark, tiny_dir, out_dir=str(tmp_path))
    followers_df = queries.export_follow_lists(
        spark, tiny_dir, out_dir=str(tmp_path), owners=[name], directions=["followers"]
    )
    lines = [
        f"{user}\tfollowers\t{row.line}"
        for row in followers_df.orderBy("other_id").collect()
    ]
    assert read_text(tmp_path / "follow_lists/run-000002/lists").splitlines() == lines
    assert 0 < len(lines) < total
    totals_df = spark.read.parquet(str(tmp_path / "follow_lists/run-000002/totals"))
    assert_rows_equal(
        totals_df.select("user_id", "direction", "total"), [(user, "followers", total)]
    )


def test_reply_threads_resolve_roots_for_long_chains_and_cycles(spark):
    chain = [post(n, user_id=n % 3, in_reply_to_status_id=n - 1) for n in range(1, 301)]
    parent_ids = {500: 501, 501: 500, 502: 502, 503: None}
    edge_cases = [
        post(n, in_reply_to_status_id=parent_id) for n, parent_id in parent_ids.items()
    ]
    assert_rows_equal(
        build_reply_threads(create_input_df(spark, "posts", chain + edge_cases)),
        [
            *[(n, 1, n - 1, 300, 3, True) for n in range(1, 301)],
            (500, 500, 0, 2, 1, True),
            (501, 500, 1, 2, 1, True),
            (502, 502, 0, 1, 1, True),
            (503, 503, 0, 1, 1, False),
        ],
    )


@pytest.mark.parametrize("max_hops", [1, 3, 10])
def test_resolve_urls_matches_iterative_traversal(spark, max_hops):
    targets = {f"chain{n}": f"chain{n + 1}" for n in range(12)} | {
        "end": None,
        "in": "ring3.0",
    }
    for size in (1, 3, 10, 11):
        targets |= {
            f"ring{size}.{n}": f"ring{size}.{(n + 1) % size}" for n in range(size)
        }
    expected = []
    for url in targets:
        visited = [url]
        while targets.get(visited[-1]) and len(visited) <= max_hops:
            visited.append(targets[visited[-1]])
        unresolved_status = "loop" if len(set(visited)) < len(visited) else "too_long"
        status = unresolved_status if targets.get(visited[-1]) else "resolved"
        expected.append((url, visited[-1], len(visited) - 1, status))
    assert_rows_equal(
        resolve_urls(
            spark.createDataFrame(targets.items(), REDIRECTS_SCHEMA), max_hops
        ),
        expected,
    )


def test_expand_links_query(spark, data_dir):
    targets = dict(
        fetch_sql_rows(data_dir, "FROM redirects WHERE target_url IS NOT NULL")
    )
    url_pattern = re.compile("https?://[^ )]+")

    def follow_redirects(url: str) -> tuple[str, int]:
        for hops in range(10):
            host = re.split("[/?#:]", url.partition("://")[2])[0].lower()
            if host not in SHORT_LINK_HOSTS or url not in targets:
                return url, hops
            url = targets[url]
        return url, 10

    expected = []
    for key, row in plain.deliveries(read_table_rows(data_dir, "posts")).items():
        if row["text"] is not None:
            text = row["text"].strip()
            hops = [follow_redirects(url)[1] for url in url_pattern.findall(text)]
            expanded = url_pattern.sub(
                lambda match: follow_redirects(match[0])[0], text
            )
            expected.append((*key, expanded, len(hops), sum(hops)))
    assert_rows_equal(expand_links(spark, data_dir), expected)
