"""Tests for language identification: held-out accuracy, mixed-language spans and exact decoding."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, physical_plan
from trendstream.llm import language, queries


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 5)
    ]
    return language.fit_languages(create_documents_df(spark, rows))


def labelled(spark, model, *texts, **options):
    return (
        language.identify_languages(
            create_documents_df(spark, enumerate(texts)), model, **options
        )
        .sort("doc_id")
        .collect()
    )


@pytest.mark.parametrize("lane_words", [1, 2, 512])
def test_viterbi_finds_optimal_path_for_each_text(lane_words):
    offsets = np.array([0, 0, 1, 7, 10, 10, 16])
    scores = np.random.default_rng(1).normal(size=(3, 16)) * 2
    scores[0, [3, 12]] = -np.inf
    labels = language.viterbi(scores.copy(), offsets, 1.5, lane_words)
    for start, end in pairwise(offsets):
        paths = list(product(range(3), repeat=end - start))
        path_scores = [
            scores[list(p), range(start, end)].sum()
            - 1.5 * np.count_nonzero(np.diff(p))
            for p in paths
        ]
        assert tuple(labels[start:end]) == paths[np.argmax(path_scores)]


@pytest.mark.parametrize("evidence", [0, 0.01, 0.5, 10])
def test_chunked_viterbi_matches_unchunked_even_with_slow_convergence(evidence):
    scores = evidence * np.random.default_rng(2).normal(size=(4, 3000)).astype(
        np.float32
    )
    offsets = np.array([0, 0, 1, 900, 900, 3000])
    scores[3, [1, 2999]] += 2
    chunked, unchunked = (
        language.viterbi(scores, offsets, 5.0, size) for size in (16, 3000)
    )
    assert chunked.tolist() == unchunked.tolist()


def test_accuracy_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    ground_truth_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = (
        queries.language_predictions(spark, sf_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98


def test_segments_mixed_language_text_into_spans(spark, model):
    first = "😀 thering whble " * 20
    second = "schung keitpf " * 8
    (row,) = labelled(spark, model, first + second + first)
    second_end = len(first) + len(second)
    assert row.lang_spans == [
        (2, len(first) - 1, "aa"),
        (len(first), second_end - 1, "cc"),
        (second_end + 2, second_end + len(first) - 1, "aa"),
    ]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(480 / 576))


def test_switch_penalty_suppresses_single_word_spans_unless_script_differs(
    spark, model
):
    same_script = "thering whble eau thering whble"
    mixed_script = "thering whble да thering whble"
    same_script_row, mixed_script_row = labelled(
        spark, model, same_script, mixed_script
    )
    assert [span.lang for span in same_script_row.lang_spans] == ["aa"]
    assert [span.lang for span in mixed_script_row.lang_spans] == ["aa", "dd", "aa"]
    assert (
        len(labelled(spark, model, same_script, switch_penalty=0.0)[0].lang_spans) == 3
    )


@pytest.mark.parametrize("penalty", [-1.0, np.inf, np.nan])
def test_rejects_invalid_switch_penalty(odd_documents, model, penalty):
    with pytest.raises(ValueError, match="penalty"):
        language.identify_languages(odd_documents, model, penalty)


def test_edge_case_documents_are_undetermined_only_without_letters(spark, corpus_dir):
    rows = queries.language_predictions(spark, corpus_dir).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {
        100,
        101,
        102,
        105,
    }
    assert all(
        0 <= row.score <= 1 and row.lang_pred in {*SYLLABLES, "und"} for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, odd_documents, tmp_path):
    relabelled_df = odd_documents.withColumn(
        "lang", when(queries.is_held_out(), "zz").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        queries.language_predictions(spark, str(tmp_path))
        .filter("lang_pred = 'zz'")
        .isEmpty()
    )


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model):
    docs_df = create_documents_df(
        spark, enumerate([generate_text(1, 30), "日本語のテキスト", "42", None])
    )
    assert_rows_equal(
        language.filter_by_language_score(docs_df, model), docs_df.filter("doc_id = 0")
    )


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = language.fit_languages(
        create_documents_df(spark, [(1, "words", None)])
    )
    assert [
        (row.lang_pred, row.score) for row in labelled(spark, empty_model, "words")
    ] == [("und", 0)]


def test_filter_drops_only_texts_without_letters_when_unlabelled(spark):
    docs_df = create_documents_df(
        spark, [(1, "words", None), (2, "42", None), (3, None, None)]
    )
    filtered_df = language.filter_by_language_score(
        docs_df, language.fit_languages(docs_df)
    )
    assert_rows_equal(filtered_df, docs_df.filter("doc_id = 1"))


def test_filter_evaluates_udf_once_without_shuffle(odd_documents, model):
    plan = physical_plan(language.filter_by_language_score(odd_documents, model))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
