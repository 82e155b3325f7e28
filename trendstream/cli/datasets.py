"""Commands for converting and inspecting datasets. Source paths may have ``#LATEST`` segments."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trendstream.cli.options import CommandGroup, option
from trendstream.sources import avro, datasets
from trendstream.sources.text_files import read_lines
from trendstream.stores.quarantine import Quarantine

COMMANDS = CommandGroup()

_AVRO_SOURCE = option("source", "Avro file or folder")


@COMMANDS.add(
    "to-avro",
    option("source", "folder of JSON lines"),
    option("target", "folder for the dataset"),
    option("--quarantine", "folder for malformed lines", required=True),
    option("--schema", "as Spark DDL: 'id bigint, text string' (default: inferred)"),
    option("--codec", "compression", choices=avro.CODECS, default="deflate"),
    option("--force", "overwrite an existing dataset", action="store_true"),
)
def _convert_to_avro(spark: SparkSession, args: Namespace) -> None:
    """Convert JSON lines to an Avro dataset."""
    lines_df = read_lines(spark, datasets.resolve_latest(spark, args.source))
    output_args = (
        args.target,
        Quarantine(spark, args.quarantine),
        args.codec,
        args.force,
    )
    if args.schema:
        avro.json_lines_to_avro(
            lines_df, "file_name", StructType.fromDDL(args.schema), *output_args
        )
    else:
        avro.infer_and_convert_to_avro(lines_df, "file_name", *output_args)


@COMMANDS.add(
    "to-jsonl",
    _AVRO_SOURCE,
    option("target", "new folder"),
    option(
        "--parts",
        "numbers of the part files to export (default: all)",
        nargs="+",
        type=int,
    ),
    option("--fraction", "export each record with this probability", type=float),
    option("--seed", "of that sample", type=int, default=0),
    option("--limit", "export at most so many records", type=int),
)
def _export_jsonl(spark: SparkSession, args: Namespace) -> None:
    """Export an Avro dataset as JSON lines."""
    records_df = avro.read_avro(
        spark, datasets.resolve_latest(spark, args.source), args.parts
    )
    if args.fraction is not None:
        records_df = records_df.sample(fraction=args.fraction, seed=args.seed)
    if args.limit is not None:
        records_df = records_df.limit(args.limit)
    avro.write_json_lines(records_df, args.target)


@COMMANDS.add("schema", _AVRO_SOURCE)
def _schema(spark: SparkSession, args: Namespace) -> None:
    """Print the schema of an Avro dataset."""
    avro.read_avro(spark, datasets.resolve_latest(spark, args.source)).printSchema()


@COMMANDS.add(
    "inventory",
    option("root", "folder"),
    option("--depth", "deepest level to list", type=int, default=1),
)
def _print_inventory(spark: SparkSession, args: Namespace) -> None:
    """Print the bytes, files and last change beneath each folder of a tree."""
    files_df = datasets.list_files(spark, datasets.resolve_latest(spark, args.root))
    for row in (
        datasets.aggregate_directory_stats(files_df, args.depth)
        .orderBy("folder")
        .toLocalIterator()
    ):
        print(
            row.total_bytes, row.files, row.last_modified, row.folder or ".", sep="\t"
        )
