"""Tests for load tables, term tables, report history and the shared scratch directory."""

import shutil
from datetime import date, timezone
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    at,
    format_created_at,
    create_input_df,
    create_occurrences_df,
    physical_plan,
    post,
    stop_at_commit,
    write_tables,
)
from trendstream.filesystem import FileSystem
from trendstream.operators.trends import add_counts
from trendstream.plans.history.queries import backfill_term_tables
from trendstream.schemas import TABLE_SCHEMAS
from trendstream.scratch import materialize, workspace
from trendstream.sources.tables import read_table, read_vocabulary
from trendstream.sources.topics import LogTopic
from trendstream.stores.load_table import LoadTable
from trendstream.stores.report_history import ReportHistory
from trendstream.stores.results import write_if_absent
from trendstream.stores.retention import list_obsolete_paths
from trendstream.stores.summary_table import SummaryTable
from trendstream.stores.term_tables import TermTables, get_arrival_dates
from trendstream.stores.term_views import create_views

SCHEMA = "part string, count bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return LoadTable(spark, str(tmp_path / "table"), SCHEMA, ["part"])


@pytest.fixture
def term_tables(spark, tmp_path):
    """Create term tables with three loads, each with one term on 9 March and one on 10 March."""
    tables = TermTables(spark, str(tmp_path / "terms"))
    for name in "abc":
        occurrences_df = create_occurrences_df(
            spark, [(at(hours=23.5), name), (at(hours=24.1), "x")]
        )
        tables.load(occurrences_df, name)
    return tables


def test_append_is_idempotent_per_label_and_overwrite_replaces_all_rows(table, rows):
    table.append(rows(("a", 1), ("b", 2)), "first")
    table.append(rows(("a", 3)), "second")
    table.append(rows(("a", 5)), "second")
    assert_rows_equal(table.read(), [("a", 1), ("b", 2), ("a", 3)])
    table.overwrite(rows(("c", 4)))
    assert_rows_equal(table.read(), [("c", 4)])
    table.overwrite(rows())
    assert table.read().isEmpty()


def test_retry_completes_load_interrupted_between_partitions(table, rows):
    original_rename = FileSystem.rename

    def failing_rename(fs, source, target):
        if "part=b/load=" in target:
            raise Stopped
        original_rename(fs, source, target)

    with patch.object(FileSystem, "rename", failing_rename), pytest.raises(Stopped):
        table.append(rows(("a", 1), ("b", 2)), "load")
    table.append(rows(("a", 1), ("b", 2)), "load")
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_in_flight_append_survives_concurrent_rewrite(table, rows):
    original_rename = FileSystem.rename

    def rename_after_rewrite(fs, source, target):
        if target.endswith("load=slow"):
            table.append(rows(("a", 1)), "quick")
            table.rewrite(lambda df: df)
        original_rename(fs, source, target)

    table.append(rows(("a", 0)), "first")
    with patch.object(FileSystem, "rename", rename_after_rewrite):
        table.append(rows(("a", 2)), "slow")
    assert_rows_equal(table.read(), [("a", 0), ("a", 1), ("a", 2)])
    assert not any("slow" in path for path in table.retired())


def test_append_and_partition_pruned_read_do_not_list_old_loads(
    spark, table, rows, tmp_path
):
    topic = LogTopic(spark, str(tmp_path), "log", partitions=1)
    original_glob = FileSystem.glob
    listed = []
    record_df = create_input_df(spark, "topic_records", [{"record_time": at(0)}])

    def glob_spy(fs, folder, pattern):
        listed.extend(matches := original_glob(fs, folder, pattern))
        return matches

    table.append(rows(("a", 1)), "old")
    topic.deal(record_df, "old")
    with patch.object(FileSystem, "glob", glob_spy):
        topic.deal(record_df, "new")
        table.append(rows(("a", 2), ("b", 3)), "new")
        assert_rows_equal(table.read([("b",)]), [("b", 3)])
    assert [name for name in listed if "load=" in name] == ["load=new"]
    assert_rows_equal(topic.read().select("offset_no"), [[0], [1]])


def test_glob_characters_in_path_are_treated_literally(spark, rows, tmp_path):
    table = LoadTable(spark, str(tmp_path / "site[1] {a}"), SCHEMA, ["part"])
    table.append(rows(("a", 1)))
    assert_rows_equal(table.read(), [("a", 1)])


def test_empty_append_creates_no_files(table, rows, tmp_path):
    table.append(rows(), "empty")
    assert table.read().isEmpty()
    assert not list(tmp_path.glob("table/*"))


def test_failed_write_leaves_table_unchanged(table, rows, tmp_path):
    table.append(rows(("a", 1)), "load")
    with pytest.raises(Exception, match="made to fail"):
        table.append(
            rows(("a", 2)).filter(raise_error("made to fail").isNull()), "other"
        )
    assert_rows_equal(table.read(), [("a", 1)])


def test_rewrite_can_empty_partition_without_affecting_others(table, rows):
    table.append(rows(("a", 1), ("b", 2)), "load")
    original_df = table.read()
    table.rewrite(lambda df: df.limit(0), [("a",)])
    assert_rows_equal(table.read(), [("b", 2)])
    assert original_df.count() == 2


def test_rows_appended_during_rewrite_are_preserved(table, rows):
    def transform_with_concurrent_append(df):
        table.append(rows(("a", 2)), "meanwhile")
        return df

    table.append(rows(("a", 1)), "load")
    table.rewrite(transform_with_concurrent_append)
    assert_rows_equal(table.read(), [("a", 1), ("a", 2)])


def test_rewrite_fails_if_concurrent_rewrite_commits_first(table, rows):
    def transform_with_concurrent_rewrite(df):
        table.rewrite(lambda _: rows(("a", 2)))
        return df

    table.append(rows(("a", 1)), "load")
    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite(transform_with_concurrent_rewrite)
    assert_rows_equal(table.read(), [("a", 2)])


def test_rewrite_is_validated_before_commit(table, rows):
    table.append(rows(("a", 1), ("a", 2)), "load")
    with pytest.raises(RuntimeError, match="number of rows"):
        table.rewrite(lambda df: df.limit(1), keep_count=True)
    with pytest.raises(ValueError, match="outside"):
        table.rewrite(lambda df: rows(("b", 1)), [("a",)])
    assert [folder.name for folder in table.folders()] == ["load"]


def test_deleting_obsolete_paths_preserves_rows(spark, table, rows):
    table.append(rows(("a", 1), ("c", 9)), "first")
    table.overwrite(rows(("a", 2), ("b", 3)))
    table.rewrite(lambda df: df, [("a",)])
    assert len(table.retired()) == 3
    for path in table.retired():
        shutil.rmtree(path)
    reopened = LoadTable(spark, table.path, SCHEMA, ["part"])
    assert_rows_equal(reopened.read(), [("a", 2), ("b", 3)])
    assert reopened.retired() == []


def test_list_obsolete_paths_covers_all_tables_under_root(
    spark, rows, term_tables, tmp_path
):
    nested_table = LoadTable(spark, str(tmp_path / "job/counts"), SCHEMA, ["part"])
    nested_table.append(rows(("a", 1), ("b", 2)), "kept")
    nested_table.rewrite(lambda df: df, [("a",)])
    nested_table.rewrite(lambda df: rows(), [("b",)])
    term_tables.compact()
    assert len(nested_table.retired()) == 2 and len(term_tables.retired()) == 3
    assert (
        list_obsolete_paths(spark, str(tmp_path))
        == nested_table.retired() + term_tables.retired()
    )


def test_summary_table_compacts_parts_and_ignores_duplicate_batches(
    spark, rows, tmp_path
):
    summary = SummaryTable(
        spark, str(tmp_path), SCHEMA, add_counts, ["part"], max_parts=2
    )
    for batch_id in [0, 1, 2, 2, 3, 4, 0]:
        summary.add(rows(("a", 1)), f"batch-{batch_id}")
    assert_rows_equal(summary.current(), [("a", 5)])
    assert len(summary.folders()) <= 2


def test_write_if_absent_preserves_first_write_even_if_empty(rows, tmp_path):
    assert write_if_absent(rows(), str(tmp_path / "pinned")).isEmpty()
    assert write_if_absent(rows(("a", 1)), str(tmp_path / "pinned")).isEmpty()


def test_reports_include_all_loads_in_lookback_window(spark, term_tables):
    as_of = at(hours=24.25).replace(tzinfo=timezone.utc)
    ranked_df = term_tables.snapshots_as_of(as_of).select("rank", "term", "count")
    assert_rows_equal(ranked_df, [(1, "x", 3), (2, "a", 1), (3, "b", 1), (4, "c", 1)])
    create_views(term_tables)
    assert spark.sql("SELECT count(*) FROM hashtags_terms").first()[0] == 6


def test_catalog_views_stay_current_without_duplicates(spark, tmp_path):
    tables = TermTables(spark, str(tmp_path / "my terms"))
    create_views(tables, "trends")
    assert spark.table("trends.terms").isEmpty()
    for name in "ab":
        tables.load(
            create_occurrences_df(spark, [(at(0), name), (at(days=1), "x")]), name
        )
        assert_rows_equal(spark.table("trends.hashtags_terms"), tables.read())
    tables.compact()
    assert len(tables.retired()) == 2
    assert_rows_equal(spark.table("trends.terms"), tables.read())


def test_backfill_scans_posts_once_for_all_dates(spark, tiny_dir, tmp_path):
    posts_df = read_table(spark, tiny_dir, "posts")
    arrival_dates = get_arrival_dates(posts_df)
    tables = TermTables(spark, str(tmp_path))
    with patch.object(tables, "_write", wraps=tables._write) as write_spy:
        tables.backfill(posts_df, read_vocabulary(spark, tiny_dir), arrival_dates)
    assert len(arrival_dates) > 2 and write_spy.call_count == 1
    assert physical_plan(write_spy.call_args.args[0]).count("posts.parquet") == 1
    assert {folder.name for folder in tables.folders()} == set(map(str, arrival_dates))


def test_backfill_writes_terms_without_sorting(spark, tiny_dir, tmp_path):
    def explain_write(df):
        df.createOrReplaceTempView("outgoing")
        create_sql = "CREATE TABLE planned USING parquet PARTITIONED BY (report) AS TABLE outgoing"
        df.sparkSession.sql(f"{create_sql} LIMIT 0")
        explain_sql = "EXPLAIN INSERT INTO planned BY NAME TABLE outgoing"
        plan = df.sparkSession.sql(explain_sql).first()[0]
        df.sparkSession.sql("DROP TABLE planned")
        return plan

    posts_df = read_table(spark, tiny_dir, "posts")
    arrival_dates = get_arrival_dates(posts_df)
    tables = TermTables(spark, str(tmp_path))
    with patch.object(tables, "_write", wraps=tables._write) as write_spy:
        tables.backfill(posts_df, read_vocabulary(spark, tiny_dir), arrival_dates)
        tables.backfill(posts_df, read_vocabulary(spark, tiny_dir), arrival_dates[:1])
    initial_plan, rerun_plan = (
        explain_write(call.args[0]) for call in write_spy.call_args_list
    )
    for plan in (initial_plan, rerun_plan):
        assert "WriteFiles" in plan and "Sort" not in plan and "REBALANCE" not in plan
    assert "Sort" in explain_write(
        tables.read()
    ), "the session's other writes stay as they were"


def test_backfill_rebalances_posts_spanning_many_dates(spark, tmp_path):
    # Synthetic posts spanning 40 creation dates, with duplicates, nulls and an invalid date.
    late_posts = [
        post(
            n,
            at(days=n % 2),
            ["Tag"],
            created_at=format_created_at(at(days=-n)),
            text="a swamp swamp",
        )
        for n in range(40)
    ]
    edge_cases = [
        post(50),
        post(51, text="", screen_name=""),
        post(52, text="x", created_at="never"),
    ]
    word_lists = [
        {"list_name": "watch", "entry": "swamp"},
        {"list_name": "english", "entry": "a"},
    ]
    tables = {name: [] for name in TABLE_SCHEMAS} | {
        "posts": late_posts + late_posts[:3] + edge_cases,
        "word_lists": word_lists,
    }
    data_dir = write_tables(tmp_path, **tables)
    with patch.object(
        TermTables, "_write", autospec=True, side_effect=TermTables._write
    ) as write_spy:
        assert_matches_sql(backfill_term_tables, spark, data_dir)
    assert [
        "REBALANCE" in physical_plan(call.args[1]) for call in write_spy.mock_calls
    ] == [True, True]


def test_report_prunes_date_partitions(term_tables):
    input_files = term_tables.snapshots_as_of(
        at(hours=30).replace(tzinfo=timezone.utc)
    ).inputFiles()
    assert input_files and all("term_date=2024-03-10" in path for path in input_files)


def test_compaction_rewrites_only_closed_dates_and_recovers_from_interruption(
    term_tables,
):
    original_rows = term_tables.read().collect()
    with stop_at_commit(), pytest.raises(Stopped):
        term_tables.compact()
    assert_rows_equal(term_tables.read(), original_rows)

    term_tables.compact()
    folders = term_tables.folders()
    term_tables.compact()
    assert term_tables.folders() == folders
    assert term_tables.files_per_date() == {date(2024, 3, 9): 1, date(2024, 3, 10): 3}
    assert_rows_equal(term_tables.read(), original_rows)


def test_reload_replaces_load_after_compaction(spark, term_tables):
    term_tables.compact()
    reload_df = create_occurrences_df(spark, [(at(hours=1), "new")]).withColumn(
        "load_id", lit("a")
    )
    term_tables.reload(reload_df, ["a"])
    assert {"b", "c"} <= {folder.name for folder in term_tables.folders()}
    counts_df = term_tables.read().groupBy("term").count()
    assert_rows_equal(counts_df, [("new", 1), ("b", 1), ("c", 1), ("x", 2)])


def test_reload_locates_load_folders_without_scanning_them(spark, term_tables):
    reload_df = create_occurrences_df(spark, [(at(hours=1), "new")]).withColumn(
        "load_id", lit("a")
    )
    with patch.object(
        term_tables, "read_folders", wraps=term_tables.read_folders
    ) as read_spy:
        term_tables.reload(reload_df, ["a"])
    assert read_spy.call_count == 1
    term_tables.reload(reload_df.union(reload_df), ["a"])
    counts_df = term_tables.read().groupBy("term").count()
    assert_rows_equal(counts_df, [("new", 2), ("b", 1), ("c", 1), ("x", 2)])
    term_tables.reload(reload_df.limit(0), ["a"])
    assert_rows_equal(term_tables.read().select("load_id").distinct(), [("b",), ("c",)])


def test_correction_replaces_entire_snapshot(spark, tmp_path):
    def create_snapshots_df(*entries):
        schema = (
            "report string, report_time timestamp, rank int, term string, count bigint"
        )
        return spark.createDataFrame(entries, schema)

    unchanged_rows = [("words", at(0), 1, "w", 1), ("hashtags", at(600), 1, "a", 1)]
    history = ReportHistory(spark, str(tmp_path))
    history.write(
        create_snapshots_df(
            ("hashtags", at(0), 1, "a", 2), ("hashtags", at(0), 2, "b", 1)
        )
    )
    history.write(create_snapshots_df(*unchanged_rows))
    corrected_row = ("hashtags", at(0), 1, "a", 2)
    for _ in range(2):
        history.correct(create_snapshots_df(corrected_row, *unchanged_rows))
    history.write_missing(create_snapshots_df(("hashtags", at(0), 1, "stale", 9)))
    assert_rows_equal(history.snapshots(), [corrected_row, *unchanged_rows])
    assert len(history.retired()) == 2


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_workspace_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with pytest.raises(Stopped), workspace(spark):
        workspace_files = materialize(outer_df).inputFiles()
        raise Stopped
    assert not any(Path(urlparse(path).path).exists() for path in workspace_files)
    assert outer_df.count() == materialize(outer_df).count() == 3
