"""Tests for each corpus pipeline stage, and for every corpus query on empty tables."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.support import Stopped
from trendstream.llm import queries
from trendstream.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark, odd_documents, corpus_dir):
    documents = odd_documents.withColumn("n_chars", length("text").cast("long"))
    results = []
    input_dtypes = documents.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert documents.dtypes == input_dtypes
        documents = materialize(stage(spark, documents, corpus_dir))
        results.append(documents.collect())
    filtered, deduplicated, sanitised, mixed, pieces = results

    assert set(range(32)) <= {row.doc_id for row in filtered}
    assert not {100, 101, 102, 105} & {row.doc_id for row in filtered}
    assert sorted(
        row.doc_id for row in deduplicated if row.doc_id in (3, 111, 112)
    ) == [3, 112]
    (redacted_row,) = set(sanitised) - set(deduplicated)
    assert len(sanitised) == len(deduplicated) and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert all(f"[{kind}]" in redacted_row.text for kind in ("EMAIL", "PHONE", "IP"))
    assert set(mixed) <= set(sanitised) and len(mixed) > len(set(mixed))
    assert len({(piece.doc_id, piece.copy) for piece in pieces}) == len(mixed)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    first_stage = Mock(side_effect=lambda _, docs, __: docs.filter("doc_id = 1"))
    second_stage = Mock(side_effect=[Stopped, spark.range(3)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == 3
    assert first_stage.call_count == second_stage.call_args.args[1].count() == 1


def test_rejects_stage_outputs_from_different_corpus(
    spark, corpus_dir, empty_corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", lambda _, docs, __: docs)])
    out_dir = f"{tmp_path}/out[1]"
    assert corpus_pipeline.run(spark, empty_corpus_dir, out_dir).isEmpty()
    assert corpus_pipeline.run(spark, f"{empty_corpus_dir}/", out_dir).isEmpty()
    with pytest.raises(ValueError, match="holds stages of"):
        corpus_pipeline.run(spark, corpus_dir, out_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_groups,
        queries.language_predictions,
        queries.personal_data_report,
        queries.packed_pieces,
        queries.embedding_duplicates,
        queries.token_file_index,
        queries.token_counts,
        queries.source_mix,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
