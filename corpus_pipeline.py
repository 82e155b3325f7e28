"""Pipeline that turns raw documents into packed training sequences using ``trendstream.llm``.

Each of the five stages takes ``(spark, docs, sf_dir)`` and processes the full output of the
previous stage. All but the last preserve the columns of ``docs``, including extra ones, and empty
input yields empty output. See each operator's docstring for its handling of nulls and duplicates.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from trendstream.filesystem import FileSystem, literal_path
from trendstream.llm import language, mixing, packing, queries, sanitisation, simhash
from trendstream.scratch import resolve_output_dir, workspace
from trendstream.session import build_session
from trendstream.stores.results import write_if_absent

_LOG = logging.getLogger("trendstream.corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents not written mostly in one of the languages labelled in ``docs``.

    If there are no training labels, only documents that contain no letters are dropped.
    """
    model = language.fit_languages(docs.filter(~queries.is_held_out()))
    return language.filter_by_language_score(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest document id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, and update ``n_chars`` to match."""
    metadata = struct("*").withField("text", lit(None).cast("string")).alias("others")
    sanitised_df = sanitisation.sanitise(docs.select("text", metadata))
    row = col("others").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        n_chars = when(size("spans") > 0, length("clean_text")).otherwise(
            col("others.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return sanitised_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to each source's target share. Upsampled copies keep their id."""
    return mixing.apply_mix(docs, queries.plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack sequences of up to 4096 tokens, returning one row per document chunk with its ids."""
    config = packing.PackingConfig(queries.CONTEXT_TOKENS)
    return queries.with_checksums(
        packing.pack(docs, queries.load_word_vocabulary(), config)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir`` and return the last stage's output.

    Each stage writes Parquet under ``out_dir`` (by default a new directory in the shared one) and
    then cleans up its scratch data. A rerun with the same ``out_dir`` skips completed stages.
    Raises ``ValueError`` if ``out_dir`` was initialised from a different input directory.
    """
    docs = queries.read_corpus(spark, sf_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    files = FileSystem(spark, out_dir)
    _register_source(files, out_dir, FileSystem(spark, sf_dir).qualified(sf_dir))
    for name, stage in STAGES:
        if not files.exists(path := f"{out_dir}/{name}"):
            with workspace(spark):
                output_df = write_if_absent(stage(spark, docs, sf_dir), path)
            _LOG.info("stage %s wrote %d rows to %s", name, output_df.count(), path)
        docs = spark.read.parquet(literal_path(path))
    return docs


def _register_source(files: FileSystem, out_dir: str, source: str) -> None:
    """Record and validate the source path of ``out_dir`` so that two corpora are never mixed."""
    marker_path = f"{out_dir}/_source.txt"
    if not files.exists(marker_path):
        with files.staging(out_dir) as staging_path:
            files.write_text(staging_path, source)
            files.rename(staging_path, marker_path)
    if (registered_source := files.read_text(marker_path)) != source:
        raise ValueError(
            f"{out_dir} holds stages of {registered_source}, not of {source}"
        )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="folder that gets each stage's result")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    _LOG.setLevel(logging.INFO)
    run(build_session("corpus pipeline"), args.data, args.out)


if __name__ == "__main__":
    main()
