"""End-to-end tests for the corpus CLI commands. All texts and chats are synthetic."""

import json

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, generate_text
from tests.support import assert_rows_equal
from trendstream.llm import cli

DOCUMENTS = [
    (0, generate_text(0, 40), "aa", "web"),
    (1, generate_text(0, 40), "aa", "web"),
    (2, f"{generate_text(2, 39, 'bb')} ann@mail.example", "bb", "a=b"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command on a table in ``tmp_path`` and collects its output."""
    create_documents_df(spark, DOCUMENTS).write.parquet(f"{tmp_path}/documents")

    def run_command(command, *options, table="documents"):
        cli.main(
            [command, f"{tmp_path}/{table}", f"{tmp_path}/{command}", *options], spark
        )
        return sorted(spark.read.parquet(f"{tmp_path}/{command}").collect())

    return run_command


def test_labels_deduplicates_fingerprints_and_sanitises_documents(run):
    assert [row.lang_pred for row in run("languages")] == ["aa", "aa", "bb"]
    assert [row.doc_id for row in run("dedup")] == [0, 2]
    original, duplicate, distinct = (
        row.fingerprint for row in run("fingerprint", "--bins", "64")
    )
    assert original == duplicate != distinct and len(original) == 4
    sanitised = run("sanitise")
    assert sanitised[2].text.endswith("[EMAIL]") and "mail.example" not in str(
        sanitised
    )


def test_mixes_sources_by_weight(run):
    mixed = run("mix", "--weights", "web=1", "a=b=2")
    assert [row.source for row in mixed] == ["web", "a=b", "a=b"]


def test_counts_packs_and_stores_tokens(
    run, spark, tmp_path, tokenizer_dir, library_ids
):
    counts = run("count-tokens", "--model", f"{tokenizer_dir}/piece_bpe_32k.model")
    assert [row.n_bytes for row in counts] == [
        len(text.encode()) for _, text, *_ in DOCUMENTS
    ]

    tokenizer_args = [
        "--tokenizer",
        f"{tokenizer_dir}/word_bpe_49k.json",
        "--end-id",
        "2",
    ]
    expected = [token_id for _, text, *_ in DOCUMENTS for token_id in library_ids(text)]
    packed = run("pack", *tokenizer_args, "--window", "50")
    assert [
        n for row in packed for n in np.frombuffer(row.ids, "<u4", row.length)
    ] == expected

    cli.main(
        ["write-tokens", f"{tmp_path}/documents", f"{tmp_path}/ids", *tokenizer_args],
        spark,
    )
    token_bytes = b"".join(row.ids for row in run("read-tokens", table="ids"))
    assert np.frombuffer(token_bytes, "<u4").tolist() == expected


def test_clusters_vectors_at_given_threshold(run, spark, tmp_path):
    vectors = [(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1), (2, [-1.0, 0.0], 1)]
    spark.createDataFrame(vectors, ["vec_id", "embedding", "label"]).write.parquet(
        f"{tmp_path}/v"
    )
    actual = run("dedup-vectors", "--threshold", "0.7", table="v")
    assert_rows_equal(actual, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_formats_chats_with_template_file(run, spark, tmp_path):
    turns = [(7, 0, "user", " hi "), (7, 1, "assistant", "</s>")]
    spark.createDataFrame(turns, ["conv_id", "turn", "role", "text"]).write.parquet(
        f"{tmp_path}/c"
    )
    source = "{% for m in messages %}{{ m.role|upper + ':' + m.content|trim + end }}{% endfor %}"
    (path := tmp_path / "plain.json").write_text(
        json.dumps({"source": source, "markers": {"end": "</s>"}})
    )
    (formatted,) = run("format-chats", "--template", str(path), table="c")
    assert formatted.text == r"USER:hi</s>ASSISTANT:<\/s></s>"


def test_does_not_overwrite_existing_output(run, spark, tmp_path):
    original_rows = run("fingerprint")
    with pytest.raises(SystemExit):
        run("fingerprint", "--bins", "64")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/fingerprint"), original_rows)
