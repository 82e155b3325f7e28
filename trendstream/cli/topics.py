"""Command for replaying a range of records from a topic."""

from __future__ import annotations

import re
from argparse import Namespace

from pyspark.sql import SparkSession

from trendstream.cli import options
from trendstream.cli.options import CommandGroup, resolve_topic, option
from trendstream.operators.offsets import AtOffset, AtTime, FromHead, FromTail, Position
from trendstream.sources.datasets import write_dataset

COMMANDS = CommandGroup()

_POSITION_FORMATS = "head, head+N, tail, tail-N, an offset or an ISO time"


def position(text: str) -> Position:
    """Parse a partition position like ``head``, ``head+5``, ``tail-5``, an offset or a timestamp."""
    if match := re.fullmatch(r"head(?:\+([0-9]+))?", text):
        return FromHead(int(match[1] or 0))
    if match := re.fullmatch(r"tail(?:-([0-9]+))?", text):
        return FromTail(int(match[1] or 0))
    return AtOffset(int(text)) if text.isdigit() else AtTime(options.moment(text))


@COMMANDS.add(
    "replay",
    *options.TOPIC_OPTIONS,
    option(
        "--start", f"first record: {_POSITION_FORMATS}", type=position, default="head"
    ),
    option(
        "--end",
        f"first record to leave out: {_POSITION_FORMATS}",
        type=position,
        default="tail",
    ),
    option("--save", "new folder for the records, as Parquet", required=True),
)
def _replay(spark: SparkSession, args: Namespace) -> None:
    """Save the records between two positions in each partition of a topic."""
    write_dataset(resolve_topic(spark, args).read(args.start, args.end), args.save)
