"""Command for running a predefined query by name."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from trendstream.cli import options
from trendstream.cli.options import CommandGroup, option
from trendstream.plans.catalogue import discover_queries
from trendstream.sources.datasets import write_dataset

COMMANDS = CommandGroup()


@COMMANDS.add(
    "query",
    option(
        "name",
        "one of: %(choices)s",
        choices=sorted(discover_queries()),
        metavar="name",
    ),
    options.DATA,
    option(
        "--save", "new folder for the result, as Parquet (default: show its first rows)"
    ),
    option(
        "--out", "folder that keeps what the query stores on its way (default: scratch)"
    ),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    query = discover_queries()[args.name]
    query_kwargs = {}
    if args.out:
        if "out_dir" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{args.name} stores nothing on its way; use --save for its result"
            )
        query_kwargs["out_dir"] = args.out
    result_df = query(spark, args.data, **query_kwargs)
    if args.save:
        write_dataset(result_df, args.save)
    else:
        result_df.show(100, truncate=60)
