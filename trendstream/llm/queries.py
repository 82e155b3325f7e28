"""Predefined corpus queries over a directory of tables, each a function of ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source) and ``embeddings`` (vec_id,
embedding, label). Tokenizer files are loaded from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from trendstream.llm import embeddings, language, mixing, packing, simhash, token_files
from trendstream.llm.personal_data import KINDS
from trendstream.llm.sanitisation import sanitise
from trendstream.llm.token_counts import count_tokens
from trendstream.llm.tokenization import Vocabulary
from trendstream.operators.sizing import repartition_if_small
from trendstream.scratch import resolve_output_dir

CONTEXT_TOKENS = 4096
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, repartitioning it if it is small."""
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer vocabulary used for sequences and token files."""
    return Vocabulary.from_file(
        _tokenizer_path("word_bpe_49k.json", tokenizer_dir), END_ID
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def plan_standard_mix(documents: DataFrame) -> DataFrame:
    """Plan a mix that preserves corpus size, cycles source weights 1, 2, 3 and favours prose."""
    weights = mixing.cycling_weights(documents, SOURCE_WEIGHTS)
    return mixing.plan_mix(documents, weights, mixing.prose_quality("text"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model fitted without the holdout set."""
    documents = read_corpus(spark, data_dir)
    model = language.fit_languages(documents.filter(~is_held_out()))
    predictions = language.identify_languages(documents.select("doc_id", "text"), model)
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "lang_spans")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return sanitise(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    config = packing.PackingConfig(CONTEXT_TOKENS)
    pieces = packing.pack(
        read_corpus(spark, data_dir), load_word_vocabulary(tokenizer_dir), config
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to packed ``pieces``."""
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ["sequence_id", "offset", "copy"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate edges and group within its label, at cosine 0.93."""
    return embeddings.near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token files in ``<out_dir>/tokens`` and read back an index."""
    path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    token_files.write_token_files(
        read_corpus(spark, data_dir), path, load_word_vocabulary(tokenizer_dir)
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    model_path = _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    counts = count_tokens(read_corpus(spark, data_dir), model_path)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    plan = plan_standard_mix(read_corpus(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def _tokenizer_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
