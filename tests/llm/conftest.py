"""Fixtures for the edge-case corpus, an empty corpus and the public tokenizers."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from trendstream.llm import queries


@pytest.fixture(scope="session")
def corpus_dir(spark, tmp_path_factory) -> str:
    out_dir = tmp_path_factory.mktemp("corpus")
    create_documents_df(spark, EDGE_CASE_DOCUMENTS).write.parquet(
        f"{out_dir}/documents.parquet"
    )
    return str(out_dir)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    out_dir = tmp_path_factory.mktemp("empty-corpus")
    create_documents_df(spark, []).write.parquet(f"{out_dir}/documents.parquet")
    embeddings_df = spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(f"{out_dir}/embeddings.parquet")
    return str(out_dir)


@pytest.fixture
def odd_documents(spark, corpus_dir):
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_word_vocabulary()


@pytest.fixture(scope="session")
def library_ids(vocabulary):
    """Return a reference encoder that calls ``tokenizers`` directly and appends the EOS id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
