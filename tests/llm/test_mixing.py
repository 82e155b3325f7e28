"""Tests that source mixing meets each source's target with full epochs plus a weighted sample."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support import assert_rows_equal
from trendstream.llm import mixing, queries


def weights(spark, **by_source):
    return spark.createDataFrame(by_source.items(), "source string, weight double")


def test_excess_from_capped_sources_is_fully_redistributed(spark):
    sizes = {"a": 10, "b": 100, "c": 800, "d": 0, "unweighted": 90}
    documents = create_documents_df(
        spark, [(1, "w " * size, None, source) for source, size in sizes.items()]
    )
    plan = mixing.plan_mix(
        documents, weights(spark, a=2.0, b=1.0, c=1.0, d=1.0), lit(1)
    )
    expected = [
        ("a", 30.0, 3),
        ("b", 300.0, 3),
        ("c", 670.0, 1),
        ("d", 0.0, 0),
        ("unweighted", 0.0, 0),
    ]
    assert_rows_equal(plan.select("source", "target", "copies"), expected)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    documents = create_documents_df(
        spark, [(1, "", None, source) for source in ["b", None, "B", "😀", "￿", "b"]]
    )
    expected = [("B", 1.0), ("b", 2.0), ("￿", 3.0), ("😀", 1.0), (None, 2.0)]
    assert_rows_equal(mixing.cycling_weights(documents, (1, 2, 3)), expected)


@pytest.mark.usefixtures("many_slices")
def test_skewed_source_is_sampled_by_quality_regardless_of_partitioning(spark):
    rows = [(n, "w", None, "hot" if n < 3000 else "small") for n in range(4000)]
    quality = when(col("doc_id") % 3 == 0, 4).when(col("doc_id") % 3 == 1, 1)
    weights_df = weights(spark, hot=1.0, small=9.0)
    plan, repartitioned_plan = (
        mixing.plan_mix(
            create_documents_df(spark, rows, n), weights_df, quality, 0.75
        ).collect()
        for n in (2, 5)
    )
    assert_rows_equal(plan, repartitioned_plan)

    high_quality, low_quality, unrated = (
        sum(r.taken for r in plan if r.source == "hot" and r.doc_id % 3 == n)
        for n in range(3)
    )
    assert (high_quality + low_quality, unrated) == (
        300,
        0,
    ) and 2.5 < high_quality / low_quality < 5
    assert (
        sorted(row.copies for row in plan if row.source == "small")
        == [2] * 300 + [3] * 700
    )


def test_source_mix_approximates_targets_on_edge_cases(spark, corpus_dir):
    plan = queries.source_mix(spark, corpus_dir).collect()
    by_source = defaultdict(list)
    sizes = [
        (d.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")))
        for d in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal([row[:2] for row in plan], sizes)
    for row in plan:
        by_source[row.source].append(row)
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        sum(n for _, n in sizes)
    )
    for rows in by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        sampled_size = sum(row.taken for row in rows)
        assert abs(sampled_size - rows[0].target) <= max(row.size for row in rows) / 2
        assert all(row.taken <= 3 * row.size for row in rows)


def test_apply_mix_replicates_rows_according_to_plan(odd_documents):
    plan = queries.plan_standard_mix(odd_documents)
    copies = {row.doc_id: row.copies for row in plan.collect()}
    expected = [
        row for row in odd_documents.collect() for _ in range(copies[row.doc_id])
    ]
    assert_rows_equal(mixing.apply_mix(odd_documents, plan), expected)
