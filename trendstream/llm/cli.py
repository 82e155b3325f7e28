"""CLI for the corpus operators: ``python -m trendstream.llm <command> <input> <output>``.

Each command reads one Parquet table and atomically writes a new output directory.
"""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trendstream.filesystem import FileSystem
from trendstream.llm import (
    chat,
    embeddings,
    fingerprints,
    language,
    mixing,
    packing,
    simhash,
)
from trendstream.llm.sanitisation import sanitise
from trendstream.llm.token_counts import count_tokens
from trendstream.llm.token_files import read_token_files, write_token_files
from trendstream.llm.tokenization import Vocabulary
from trendstream.operators.sizing import repartition_if_small
from trendstream.scratch import workspace
from trendstream.session import build_session
from trendstream.stores.results import write_if_absent

_LOG = logging.getLogger(__name__)

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and clean up its scratch data. Existing output is never overwritten."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    _LOG.setLevel(logging.INFO)
    spark = spark or build_session(f"corpus {args.command}")
    fs = FileSystem(spark, args.output)
    if fs.exists(args.output):
        parser.error(f"{args.output} already exists")
    with workspace(spark):
        if (result_df := args.run(spark, args)) is not None:
            written_df = write_if_absent(result_df, fs.qualified(args.output))
            _LOG.info(
                "%s wrote %d rows to %s", args.command, written_df.count(), args.output
            )


def _identify_languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Label each document, and each span of a mixed one, with its language."""
    model = language.fit_languages(_read_input(spark, args.labelled or args.input))
    return language.identify_languages(
        _read_input(spark, args.input), model, args.switch_penalty
    )


def _dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    documents_df = _read_input(spark, args.input)
    return simhash.drop_near_duplicates(
        documents_df, args.shingle_words, args.max_distance
    )


def _dedup_vectors(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each vector's group of near duplicates, and whether it is the one to keep."""
    search = embeddings.CollisionSearch(args.threshold, args.recall)
    return embeddings.near_duplicate_vectors(_read_input(spark, args.input), search)


def _fingerprint(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each document's MinHash fingerprint."""
    minhash = fingerprints.MinHash(bins=args.bins, bits=args.bits)
    fingerprints_df = fingerprints.with_fingerprints(
        _read_input(spark, args.input), minhash
    )
    return fingerprints_df.select("doc_id", "fingerprint")


def _sanitise(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace each text by one without personal data or terms that reveal it."""
    sanitised_df = sanitise(_read_input(spark, args.input), args.max_disclosure)
    return sanitised_df.withColumn("text", sanitised_df["clean_text"]).drop(
        "clean_text", "spans"
    )


def _mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repeat and drop documents until each source has its share of the words."""
    documents_df = _read_input(spark, args.input)
    weights_df = spark.createDataFrame(args.weights, "source string, weight double")
    quality = args.quality or mixing.prose_quality("text")
    plan = mixing.plan_mix(
        documents_df, weights_df, quality, args.share, args.max_epochs, args.seed
    )
    return mixing.apply_mix(documents_df, plan)


def _count_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """List each document's size in bytes and in SentencePiece tokens."""
    token_counts_df = count_tokens(_read_input(spark, args.input), args.model)
    return token_counts_df.select("doc_id", "n_bytes", "n_tokens")


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack documents into padded training sequences."""
    chunks_df = packing.pack(
        _read_input(spark, args.input),
        _vocabulary(args),
        packing.PackingConfig(args.window),
    )
    return packing.build_sequences(chunks_df, args.window, args.pad_id)


def _write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write the ids of documents as compressed token files."""
    write_token_files(_read_input(spark, args.input), args.output, _vocabulary(args))


def _read_tokens(spark: SparkSession, args: Namespace) -> DataFrame:
    """Decode and verify token files, giving each document's ids."""
    return read_token_files(spark, args.input)


def _format_chats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Render conversations by a template, with the spans that the loss is taken over."""
    template = chat.CHATML
    if args.template:
        template = chat.ChatTemplate(
            **json.loads(args.template.read_text(encoding="utf-8"))
        )
    return chat.format_conversations(_read_input(spark, args.input), template)


def _read_input(spark: SparkSession, path: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(path))


def _vocabulary(args: Namespace) -> Vocabulary:
    return Vocabulary.from_file(args.tokenizer, args.end_id)


def _parse_source_weight(pair: str) -> tuple[str, float]:
    source, weight = pair.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "trendstream.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, needs_tokenizer: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", help="table to read")
        subparser.add_argument("output", help="new folder to write")
        if needs_tokenizer:
            subparser.add_argument(
                "--tokenizer", required=True, help="a tokenizers JSON file"
            )
            subparser.add_argument(
                "--end-id", type=int, required=True, help="ends each document"
            )
        return subparser.add_argument

    add_option = add_command("languages", _identify_languages)
    add_option(
        "--labelled", help="documents with a lang to learn from; by default the input"
    )
    add_option(
        "--switch-penalty",
        type=float,
        default=20.0,
        help="cost of a change of language",
    )

    add_option = add_command("dedup", _dedup)
    add_option("--shingle-words", type=int, default=3)
    add_option(
        "--max-distance",
        type=int,
        default=3,
        help="most differing bits of linked texts",
    )

    add_option = add_command("dedup-vectors", _dedup_vectors)
    add_option(
        "--threshold", type=float, default=0.93, help="least cosine of linked vectors"
    )
    add_option(
        "--recall",
        type=float,
        default=0.999,
        help="chance to find a pair at the threshold",
    )

    add_option = add_command("fingerprint", _fingerprint)
    add_option("--bins", type=int, default=256)
    add_option("--bits", type=int, default=4, help="bits kept of each bin")

    add_option = add_command("sanitise", _sanitise)
    add_option(
        "--max-disclosure",
        type=float,
        default=0.9,
        help="share that a term may give away",
    )

    add_option = add_command("mix", _mix)
    add_option(
        "--weights",
        type=_parse_source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    add_option(
        "--quality", help="column of sampling weights; by default, prose is favoured"
    )
    add_option(
        "--share",
        type=float,
        default=1.0,
        help="size of the mix over that of the input",
    )
    add_option("--max-epochs", type=int, default=3, help="most copies of a document")
    add_option("--seed", type=int, default=0)

    add_option = add_command("count-tokens", _count_tokens)
    add_option("--model", required=True, help="a SentencePiece byte-pair model file")

    add_option = add_command("pack", _pack, needs_tokenizer=True)
    add_option("--window", type=int, default=4096, help="most tokens of a sequence")
    add_option("--pad-id", type=int, default=0)

    add_command("write-tokens", _write_tokens, needs_tokenizer=True)
    add_command("read-tokens", _read_tokens)

    add_option = add_command("format-chats", _format_chats)
    add_option(
        "--template",
        type=Path,
        help="JSON file of source, markers and settings; else ChatML",
    )
    return parser
