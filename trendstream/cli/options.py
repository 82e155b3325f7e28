"""Subcommand registration and shared CLI options."""

from __future__ import annotations

import re
from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from trendstream.functions.times import DAY, HOUR, MINUTE, SECOND
from trendstream.operators import word_lists
from trendstream.operators.word_lists import STOP_LISTS, Vocabulary
from trendstream.reports import STANDARD_REPORTS, Report
from trendstream.schemas import WORD_LISTS_SCHEMA
from trendstream.sources.topics import COMPRESSION_CODECS, POST_TOPIC, Topic, open_topic
from trendstream.sources.word_lists import bundled_word_lists, read_word_list_files

Job = Callable[[SparkSession, Namespace], None]
Option = tuple[str, dict]


class CommandGroup(list[tuple[str, Job, Sequence[Option]]]):
    """Registry of a module's subcommands, stored as ``(name, job, options)`` tuples."""

    def add(self, name: str, *options: Option) -> Callable[[Job], Job]:
        """Register the decorated function as a subcommand. Its docstring is the help text."""

        def register(job: Job) -> Job:
            self.append((name, job, options))
            return job

        return register


def option(flag: str, description: str, **kwargs) -> Option:
    """Define a CLI option. ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return flag, {"help": description, **kwargs}


def duration(text: str) -> timedelta:
    """Parse a duration like ``30s``, ``10m``, ``12h`` or ``1d``."""
    if not (match := re.fullmatch(r"([1-9][0-9]*)([smhd])", text)):
        raise ArgumentTypeError(
            f"expected a duration like 30s, 10m, 12h or 1d, got {text!r}"
        )
    return int(match[1]) * {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}[match[2]]


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def report_setting(text: str) -> tuple[str, str, timedelta | int]:
    """Parse a setting like ``keywords.every=1d``, ``words.lookback=2h`` or ``hashtags.size=25``."""
    names = "|".join(report.name for report in STANDARD_REPORTS)
    if not (match := re.fullmatch(rf"({names})\.(lookback|every|size)=(.+)", text)):
        raise ArgumentTypeError(
            f"expected <{names}>.<lookback|every|size>=<value>, got {text!r}"
        )
    return (
        match[1],
        match[2],
        int(match[3]) if match[2] == "size" else duration(match[3]),
    )


REPORT_SETTINGS = option(
    "--set",
    "report settings, like keywords.every=1d; a store must keep those it began with",
    nargs="+",
    type=report_setting,
    default=[],
)
DATA = option("--data", "folder of the input tables", required=True)
OUT = option("--out", "folder to write to", required=True)
CHECKPOINT_DIR = option(
    "--progress", "folder in which the job keeps its place", required=True
)
INTERVAL = option(
    "--interval", "keep running, with a batch this often (30s)", type=duration
)
WATCH = option("--watch", "watch words, in place of the list 'watch'", nargs="+")
TOPIC_NAME = option("--topic", "name of the topic", default=POST_TOPIC)
TOPIC_OPTIONS = (
    option("--topics", "kafka://host:port, or a folder of record logs", required=True),
    TOPIC_NAME,
    option(
        "--compression",
        "of published records",
        choices=COMPRESSION_CODECS,
        default="snappy",
    ),
)
VOCABULARY_OPTIONS = (
    option(
        "--word-lists",
        "a .parquet table or a folder of .txt lists (default: bundled lists)",
    ),
    option(
        "--stop-lists",
        "language codes or names of stop lists",
        nargs="+",
        default=STOP_LISTS,
    ),
    WATCH,
)


def resolve_topic(spark: SparkSession, args: Namespace) -> Topic:
    """Open the topic specified by ``TOPIC_OPTIONS``."""
    return open_topic(spark, args.topics, args.topic, args.compression)


def resolve_reports(
    args: Namespace, defaults: Sequence[Report] = STANDARD_REPORTS
) -> list[Report]:
    """Return ``defaults`` with the ``REPORT_SETTINGS`` overrides applied."""
    return [
        replace(
            report,
            **{key: value for name, key, value in args.set if name == report.name},
        )
        for report in defaults
    ]


def resolve_vocabulary(spark: SparkSession, args: Namespace) -> Vocabulary:
    """Load the vocabulary specified by ``VOCABULARY_OPTIONS``. Raise on an unknown stop list."""
    if args.word_lists is None:
        lists_df = bundled_word_lists(spark)
    elif args.word_lists.endswith(".parquet"):
        lists_df = spark.read.schema(WORD_LISTS_SCHEMA).parquet(args.word_lists)
    else:
        lists_df = read_word_list_files(spark, args.word_lists)
    stop_words_df = word_lists.union_stop_words(
        word_lists.resolve_word_list_requests(lists_df, args.stop_lists)
    )
    watch_words_df = Vocabulary.from_lists(lists_df).watch_words
    if args.watch:
        watch_words_df = word_lists.create_word_table(spark, args.watch)
    return Vocabulary(stop_words_df, watch_words_df).pinned()
