"""Tests for invariants shared by all built-in queries and for key physical plans."""

import re
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.support import configured, create_input_df, physical_plan
from trendstream.operators import json_schema, running, terms, trends
from trendstream.operators.posts import filter_dated_posts
from trendstream.plans.archives.queries import resolve_screen_names
from trendstream.plans.catalogue import discover_queries, describe_queries
from trendstream.plans.datasets.queries import infer_message_schema, limit_records
from trendstream.plans.topics.queries import classify_feed_messages, topic_range_scan
from trendstream.reports import HASHTAGS_REPORT
from trendstream.schemas import TABLE_SCHEMAS
from trendstream.sources.tables import read_table, read_vocabulary

EMPTY_INPUT_ROW_COUNTS = {"archive_stats": 1, "write_dataset_modes": 4}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        create_input_df(spark, name, []).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", discover_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(
        discover_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_query_docs_are_up_to_date():
    assert (Path(__file__).parents[1] / "QUERIES.md").read_text() == describe_queries()


def test_hashtag_report_prunes_columns_and_aggregates_before_shuffle(spark, tiny_dir):
    hashtags_df = terms.extract_hashtag_terms(
        filter_dated_posts(read_table(spark, tiny_dir, "posts"))
    )
    panes_df = trends.count_terms_by_pane(hashtags_df, HASHTAGS_REPORT, "posted_at")
    plan = physical_plan(trends.rank_panes(panes_df, HASHTAGS_REPORT))
    assert "ReadSchema: struct<created_at:string,entities:" in plan
    assert plan.count("Exchange") == 3
    assert all(node in plan for node in ("partial_count", "partial_sum", "10, Partial"))


def test_extract_all_terms_uses_single_scan_without_python_udfs(spark, tiny_dir):
    posts_df = read_table(spark, tiny_dir, "posts")
    terms_df = terms.extract_all_terms(
        posts_df, read_vocabulary(spark, tiny_dir), "received_at"
    )
    plan = physical_plan(terms_df)
    assert plan.count("regexp_extract_all") == 1
    assert not any(node in plan for node in ("Python", "Cartesian", "NestedLoop"))


def test_topic_range_scan_does_not_shuffle_records(spark, tiny_dir):
    assert "hashpartitioning" not in physical_plan(topic_range_scan(spark, tiny_dir))


def test_classify_feed_messages_does_not_shuffle(spark, tiny_dir):
    assert "Exchange" not in physical_plan(classify_feed_messages(spark, tiny_dir))


def test_resolve_screen_names_shuffles_only_posts_with_missing_names(spark, tiny_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(resolve_screen_names(spark, tiny_dir))
    unshuffled_plan, shuffled_plan = plan.split(
        "Exchange hashpartitioning(retweeted_user_id", 1
    )
    assert "posts.parquet" in unshuffled_plan and "Exchange" not in unshuffled_plan
    assert re.search(
        r"Filter .*isnull\(.*screen_name", shuffled_plan.split("posts.parquet")[0]
    )


def test_limit_records_shuffles_only_partial_counts(spark, tiny_dir):
    nodes = physical_plan(limit_records(spark, tiny_dir)).splitlines()
    shuffle_inputs = [
        child for node, child in zip(nodes, nodes[1:]) if "Exchange" in node
    ]
    assert shuffle_inputs and all("partial_count" in node for node in shuffle_inputs)


def test_with_row_numbers_shuffles_payload_once(spark, tiny_dir):
    records_df = read_table(spark, tiny_dir, "topic_records")
    with patch.object(
        running, "materialize", wraps=running.materialize
    ) as materialize_spy:
        numbered_df = running.with_row_numbers(
            records_df, "partition_id", "record_time"
        )
    assert physical_plan(materialize_spy.call_args.args[0]).count("Exchange") == 1
    assert "Exchange" not in physical_plan(numbered_df).split("BroadcastExchange")[0]


def test_with_row_numbers_scans_sorted_records_once(spark, tiny_dir):
    records_df = read_table(spark, tiny_dir, "topic_records")
    plan = physical_plan(
        running.with_row_numbers(records_df, "partition_id", "record_time")
    )
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1


def test_schema_inference_avoids_python_udfs_and_joins(spark, tiny_dir):
    original_materialize = json_schema.materialize_counting
    with patch.object(
        json_schema, "materialize_counting", wraps=original_materialize
    ) as materialize_spy:
        infer_message_schema(spark, tiny_dir)
    assert not re.search(
        "Python|Pandas|Arrow|Join", physical_plan(materialize_spy.call_args.args[0])
    )
