"""The command line: one subcommand per job. Paths may be on any file system that Spark reads."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendstream.cli import archives, datasets, queries, streams, topics, trends
from trendstream.scratch import workspace
from trendstream.session import build_session

_COMMAND_GROUPS = (trends, streams, topics, archives, datasets, queries)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv``, run the selected job and clean up its scratch data."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trendstream").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    spark = spark or build_session(f"trendstream {args.command}")
    with workspace(spark):
        args.job(spark, args)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the subcommand's handler as ``job``."""
    parser = ArgumentParser(prog="trendstream", description=__doc__)
    parser.add_argument(
        "--quiet", help="do not log what is written", action="store_true"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for group in _COMMAND_GROUPS:
        for name, job, options in group.COMMANDS:
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            for flag, kwargs in options:
                subparser.add_argument(flag, **kwargs)
    return parser
