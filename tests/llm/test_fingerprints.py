"""Tests for MinHash similarity estimates against exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import generate_text
from tests.support import physical_plan
from trendstream.llm.fingerprints import MinHash, to_hex


def jaccard(*texts: str) -> float:
    a, b = (
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for w in map(str.split, texts)
    )
    return len(a & b) / len(a | b)


def estimate_similarities(
    spark, pairs: list[tuple], minhash: MinHash = MinHash()
) -> np.ndarray:
    df = spark.createDataFrame(pairs, "a string, b string")
    return np.ravel(
        df.select(minhash.likeness(*map(minhash.fingerprint, "ab"))).collect()
    )


@pytest.mark.parametrize(("words", "bits"), [(24, 4), (1500, 4), (400, 1), (400, 16)])
def test_estimates_are_accurate_and_unbiased_for_short_and_long_texts(
    spark, words, bits
):
    texts = [[f"w{n}-{i}" for i in range(words)] for n in range(120)]
    pairs = [
        (" ".join(w), " ".join(w[: words * (60 + n % 40) // 100]))
        for n, w in enumerate(texts)
    ]
    errors = estimate_similarities(spark, pairs, MinHash(bits=bits)) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.06


def test_distinct_single_word_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(spark, [(f"a{n}", f"b{n}") for n in range(100)]).max()
        < 0.1
    )


def test_ignores_case_and_whitespace_and_does_not_truncate_long_texts(spark):
    prefix = generate_text(1, 20_000)
    pairs = [
        (None, ""),
        ("", " \n"),
        ("A  b\tÉ", "a b é"),
        (prefix, f"{prefix} {generate_text(2, 20_000)}"),
    ]
    assert estimate_similarities(spark, pairs).tolist() == [
        1,
        1,
        1,
        pytest.approx(0.5, abs=0.1),
    ]


def test_fingerprints_edge_case_documents_in_jvm_without_shuffle(odd_documents):
    df = odd_documents.select(length(to_hex(MinHash().fingerprint("text"))))
    assert set(df.collect()) == {(256,)}
    assert not any(
        operator in physical_plan(df) for operator in ("Python", "Arrow", "Exchange")
    )
