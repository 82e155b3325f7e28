"""Commands for maintaining text archives and exporting post logs and follow lists."""

from __future__ import annotations

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendstream.cli import options
from trendstream.cli.options import CommandGroup, option
from trendstream.operators import archives
from trendstream.operators.follows import DIRECTIONS
from trendstream.operators.redirects import build_redirect_paths
from trendstream.plans.archives.queries import export_post_log
from trendstream.plans.graphs.queries import export_follow_lists
from trendstream.sources.tables import read_table
from trendstream.stores.archives import ArchiveStore, load_entries, read_archive_files
from trendstream.stores.quarantine import Quarantine
from trendstream.stores.results import save_result

COMMANDS = CommandGroup()

# Maps each archive type to its entry builder and input tables.
_ARCHIVE_TYPES = {
    "timelines": (archives.timeline_entries, ["posts", "accounts"]),
    "mentions": (archives.mention_entries, ["posts", "accounts"]),
    "favorites": (archives.favorite_entries, ["posts", "accounts", "favorites"]),
    "messages": (archives.message_entries, ["direct_messages"]),
}


@COMMANDS.add(
    "archive",
    option("kind", "what to archive", choices=_ARCHIVE_TYPES),
    options.DATA,
    option("--archives", "folder of the stored archives", required=True),
    option("--import-from", "folder with one older text file per archive"),
    option(
        "--export-to", "new folder that gets one subfolder of plain lines per archive"
    ),
    option("--only", "archives to export (default: all)", nargs="+"),
    option("--zone", "time zone of the dates", default="UTC"),
    option("--iso", "write ISO 8601 dates", action="store_true"),
    option("--expand-links", "follow redirects: on these hosts, or on all", nargs="*"),
    option("--stats", "folder for a table of each archive's total and new posts"),
)
def _update_archives(spark: SparkSession, args: Namespace) -> None:
    """Merge posts or private messages into text archives."""
    imported_df = None
    if args.import_from:
        quarantine = Quarantine(spark, f"{args.archives}/{args.kind}_quarantine")
        imported_df = load_entries(
            read_archive_files(spark, args.import_from), quarantine
        )
    store = ArchiveStore(spark, f"{args.archives}/{args.kind}")
    stats_df = store.upsert(_load_incoming_entries(spark, args), imported_df)
    if args.stats:
        save_result(stats_df, args.stats)
    if args.export_to:
        store.export(args.export_to, args.only)


@COMMANDS.add(
    "post-log",
    options.DATA,
    options.OUT,
    option(
        "--authors",
        "user ids, each of which gets a folder (default: all)",
        nargs="+",
        type=int,
    ),
    option("--max-id", "the newest post to include", type=int),
)
def _export_post_logs(spark: SparkSession, args: Namespace) -> None:
    """Export authors' posts as readable logs, newest first."""
    filters = {"authors": args.authors, "max_id": args.max_id}
    export_post_log(
        spark, args.data, out_dir=args.out, by_author=bool(args.authors), **filters
    )


@COMMANDS.add(
    "follow-lists",
    options.DATA,
    options.OUT,
    option("--accounts", "screen names (default: all)", nargs="+"),
    option(
        "--directions",
        "lists to export",
        nargs="+",
        choices=DIRECTIONS,
        default=[*DIRECTIONS],
    ),
)
def _export_follow_lists(spark: SparkSession, args: Namespace) -> None:
    """Export the followers and followees of accounts."""
    export_follow_lists(
        spark,
        args.data,
        out_dir=args.out,
        owners=args.accounts,
        directions=args.directions,
    )


def _load_incoming_entries(spark: SparkSession, args: Namespace) -> DataFrame:
    load_table = partial(read_table, spark, args.data)
    redirect_paths = None
    if args.expand_links is not None:
        redirect_paths = build_redirect_paths(
            load_table("redirects"), args.expand_links or None
        )
    build_entries, table_names = _ARCHIVE_TYPES[args.kind]
    return build_entries(
        *map(load_table, table_names),
        archives.LineStyle(args.zone, args.iso, redirect_paths),
    )
