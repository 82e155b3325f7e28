"""Tests for token IDs, counts and files, using reference tokenizers and round trips."""

import shutil
import zlib
from itertools import accumulate
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import Stopped, assert_rows_equal
from trendstream.llm import batches, queries, rans, token_files
from trendstream.llm.token_counts import StateMaps, TokenCounter, prefix_scan
from trendstream.llm.token_files import read_token_files, write_token_files
from trendstream.llm.tokenization import Encoder, Vocabulary

FRAGMENTS = [
    *"abJÉß,я .-=\n\t▁é😀𪚥İΣ́\x00\x85",
    "the",
    "ing",
    "'s",
    " " * 17,
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def pieces(tokenizer_dir):
    return SentencePieceProcessor(model_file=str(tokenizer_dir / "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def counter(pieces):
    return TokenCounter(pieces.serialized_model_proto())


@pytest.fixture(scope="module")
def forgetful_encoder(vocabulary):
    return Encoder(vocabulary, max_words=8)


@settings(deadline=None)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(
    forgetful_encoder, library_ids, texts
):
    encoded = forgetful_encoder.encode(pa.array(["skipped", *texts])[1:])[0].to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == list(
        map(library_ids, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts(tokenizer_dir):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    text = "One  two.\n\nThree"
    ids, _, sentence_ends = Encoder(Vocabulary.from_file(path, 70_000)).encode(
        pa.array([text])
    )
    assert np.frombuffer(ids[0].as_py(), "<u4").tolist() == [
        *Tokenizer.from_file(path).encode(text).ids,
        70_000,
    ]
    assert sentence_ends.to_pylist() == [[4]]


def test_sentence_ends_at_punctuation_followed_by_whitespace(forgetful_encoder):
    sentence_ends = forgetful_encoder.encode(
        pa.array(["a b.  c 1.5 d? e.", None, ". a"])
    )[2]
    assert sentence_ends.to_pylist() == [[3, 9], [], [1]]


@settings(deadline=None)
@given(texts=TEXTS, chunk_chars=st.sampled_from([1, 3, 40, 512]))
def test_transducer_counts_match_sentencepiece_for_any_chunk_size(
    counter, pieces, texts, chunk_chars
):
    assert counter.count(texts, chunk_chars).tolist() == [
        len(pieces.encode(text)) for text in texts
    ]


def test_token_counts_are_exact_for_long_repeated_patterns(counter, pieces):
    texts = [
        unit * repeats
        for unit in (" ", "-", "ab", "=-", "ha")
        for repeats in (33, 700, 1025)
    ]
    assert counter.count(texts, 50).tolist() == [
        len(pieces.encode(text)) for text in texts
    ]


def test_prefix_scan_matches_sequential_composition():
    rng = np.random.default_rng(0)
    maps = StateMaps(*rng.integers(0, 4, (2, 16, 4)))
    positions = np.r_[0:11, 0:1, 0:4]
    scanned = prefix_scan(maps, positions)
    for chunk, position in enumerate(positions):
        if not position:
            states, counts = np.arange(4), 0
        states, counts = maps.exits[chunk, states], counts + maps.counts[chunk, states]
        assert (scanned.exits[chunk] == states).all() and (
            scanned.counts[chunk] == counts
        ).all()


def test_token_counts_match_sentencepiece_on_edge_cases(spark, corpus_dir, pieces):
    counts = [
        (d.doc_id, len((d.text or "").encode()), len(pieces.encode(d.text or "")))
        for d in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        queries.token_counts(spark, corpus_dir),
        [(*row, row[2] > 4096) for row in counts],
    )


def skewed_ids(count: int) -> tuple[np.ndarray, rans.Coder]:
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    return ids, rans.Coder(rans.scaled_frequencies(np.bincount(ids, minlength=1)))


@pytest.mark.parametrize(
    "count", [0, 1, 17, rans.BLOCK_TOKENS, 2 * rans.BLOCK_TOKENS + 5]
)
def test_rans_round_trips_token_ids(count):
    ids, coder = skewed_ids(count)
    assert coder.decode(*coder.encode(ids), count).tolist() == ids.tolist()


def test_rans_encoded_size_is_close_to_entropy():
    ids, coder = skewed_ids(200_000)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    assert 8 * sum(map(len, coder.encode(ids))) < 1.02 * len(ids) * entropy


def test_rans_decodes_blocks_independently_and_reports_corrupt_block():
    ids, coder = skewed_ids(3 * rans.BLOCK_TOKENS)
    checkpoints, words = coder.encode(ids)
    # Deliberately corrupt the first block by flipping one bit of its encoded words.
    corrupted = bytes([words[0] ^ 1]) + words[1:]
    with pytest.raises(rans.CorruptBlockError, match=r"\[0\]"):
        coder.decode(checkpoints, corrupted, len(ids))
    last_block = coder.decode(
        checkpoints[2 * rans.CHECKPOINT.itemsize :], corrupted, rans.BLOCK_TOKENS
    )
    assert last_block.tolist() == ids[-rans.BLOCK_TOKENS :].tolist()


def test_token_files_round_trip_on_edge_cases(spark, corpus_dir, library_ids):
    sorted_docs = sorted(
        EDGE_CASE_DOCUMENTS, key=lambda d: (d.doc_id is not None, d.doc_id)
    )
    token_arrays = [
        np.array(library_ids(document.text), "<u4") for document in sorted_docs
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (d.doc_id, start, len(ids), zlib.crc32(ids))
        for d, start, ids in zip(sorted_docs, starts, token_arrays)
    ]
    assert_rows_equal(queries.token_file_index(spark, corpus_dir), expected)


def test_token_files_are_contiguous_and_never_overwritten(
    spark, odd_documents, vocabulary, tmp_path
):
    documents = odd_documents.filter("doc_id BETWEEN 0 AND 108")
    path = tmp_path / "a [1]" / "ids"
    write_token_files(documents, str(path), vocabulary, file_tokens=5_000)
    files = sorted(path.glob("frames/part-*"))
    written_doc_ids = [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    rows = read_token_files(spark, str(path)).sort("doc_id").collect()
    assert len(files) > 3 and written_doc_ids == [row.doc_id for row in rows]
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(row.n_tokens for row in rows)
    )
    with pytest.raises(FileExistsError, match="already exists"):
        write_token_files(documents.limit(1), str(path), vocabulary)


def test_interrupted_write_leaves_no_output_and_can_be_retried(
    spark, odd_documents, vocabulary, tmp_path
):
    documents = odd_documents.filter("doc_id BETWEEN 0 AND 9")
    path = f"{tmp_path}/ids"
    with patch.object(token_files, "_file_sizes", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        write_token_files(documents, path, vocabulary)
    assert list(tmp_path.iterdir()) == []
    write_token_files(documents, path, vocabulary)
    assert read_token_files(spark, path).count() == 10


def test_read_detects_missing_file_and_corrupt_index(
    spark, odd_documents, vocabulary, tmp_path
):
    original_dir = tmp_path / "whole"
    copy_dir = tmp_path / "copy"
    write_token_files(
        odd_documents.filter("doc_id < 32"), str(original_dir), vocabulary, 5_000
    )
    last_file = max(original_dir.glob("frames/part-*"))
    shutil.copytree(
        original_dir, copy_dir, ignore=shutil.ignore_patterns(f"*{last_file.name}*")
    )
    with pytest.raises(token_files.IncompleteDatasetError, match="holds 0 ids"):
        read_token_files(spark, str(copy_dir))

    # Deliberately corrupt the index by shifting the last file's frame offsets by one token.
    frames = pq.read_table(last_file)
    shifted_offsets = pa.array(frames["start_in_file"].to_numpy() + 1)
    pq.write_table(
        frames.set_column(1, "start_in_file", shifted_offsets),
        copy_dir / "frames" / last_file.name,
    )
    with pytest.raises(PythonException, match="index in file"):
        read_token_files(spark, str(copy_dir)).collect()


def test_task_retries_do_not_change_written_tokens(
    spark, odd_documents, vocabulary, tmp_path
):
    original_map_batches = batches.map_batches

    def map_batches_failing_once(df, compute, schema):
        def fail_first_attempt(input_batches):
            yield from compute(input_batches)
            if not TaskContext.get().attemptNumber():
                raise RuntimeError("made to fail")

        return original_map_batches(df, fail_first_attempt, schema)

    documents = odd_documents.filter("doc_id BETWEEN 0 AND 108")
    write_token_files(documents, f"{tmp_path}/smooth", vocabulary)
    with patch.object(batches, "map_batches", map_batches_failing_once):
        write_token_files(
            documents, f"{tmp_path}/retried", vocabulary, file_tokens=20_000
        )
    assert_rows_equal(
        *(
            read_token_files(spark, f"{tmp_path}/{name}")
            for name in ("retried", "smooth")
        )
    )
