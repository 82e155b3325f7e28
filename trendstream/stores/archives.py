"""Storage for text archives.

One file per archive would produce hundreds of millions of small files and a few very large ones.
Instead, the store packs all archives into evenly sized UTF-8 text files, sorted by archive and
ascending ID. Each line is prefixed with its URL-encoded archive name and a tab.
``read_archive_files`` and ``ArchiveStore.export`` convert from and to a layout with one file or
directory per archive.

The store is partitioned by ID range. IDs increase over time, so ingesting recent posts rewrites
only the latest partition, regardless of archive size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    instr,
    length,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
)

from trendstream.functions.ids import id_range
from trendstream.operators.archives import (
    SIGNED_ID_PATTERN,
    ENTRY_KEY,
    merge_entries,
    compute_merge_stats,
    parse_saved_entries,
    split_lines,
)
from trendstream.sources.text_files import read_lines, write_text
from trendstream.stores.load_table import LoadTable
from trendstream.stores.quarantine import Quarantine

# Prefix for a line that was URL-encoded because a name in it contains a newline.
_ENCODED_MARKER = "%"


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(archive, line_id, line)`` rows from an export or files named after their archives."""
    partition_value = regexp_extract("file_name", "^archive=([^/]+)/", 1)
    unescaped = url_decode(replace(partition_value, lit("+"), lit("%2B")))
    archive = when(partition_value != "", unescaped).otherwise(col("file_name"))
    return read_lines(spark, folder).select(archive.alias("archive"), "line_id", "line")


def load_entries(
    lines: DataFrame,
    quarantine: Quarantine,
    archive_cols: Sequence[str] = ("archive",),
    id_pattern: str = SIGNED_ID_PATTERN,
) -> DataFrame:
    """Parse saved archive lines into entries and quarantine invalid lines."""
    split_df = split_lines(lines, id_pattern)
    invalid_df = split_df.filter(col("item_id").isNull()).withColumn(
        "path", concat_ws("/", *archive_cols)
    )
    quarantine.hold_lines(invalid_df, "path", "invalid_archive_line")
    return parse_saved_entries(split_df, archive_cols)


class ArchiveStore(LoadTable):
    """Table of all archives of one type. Only lines are stored, so an archive cannot be empty."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "id_range bigint, packed string"
        super().__init__(spark, path, schema, ["id_range"], "text", {"lineSep": "\n"})

    def lines(self) -> DataFrame:
        """Return ``(archive, item_id, line)`` for every stored line."""
        return _decode_entries(self.read()).select(*ENTRY_KEY, "line")

    def entries(self) -> DataFrame:
        """Return ``(archive, item_id, rest)`` for every stored line."""
        return _decode_entries(self.read()).select(*ENTRY_KEY, "rest")

    def upsert(
        self, incoming: DataFrame, imported: DataFrame | None = None
    ) -> DataFrame:
        """Upsert entries. On conflict, precedence is ``incoming``, then stored, then ``imported``.

        Returns a lazily evaluated DataFrame of total and newly added post counts per archive.
        """
        updates_df = incoming.withColumn("edition", lit(1))
        if imported is not None:
            updates_df = updates_df.unionByName(imported.withColumn("edition", lit(-1)))
        updates_df, partitions = self.locate(
            updates_df.withColumn("id_range", id_range("item_id"))
        )

        def merge_updates(stored_df: DataFrame) -> DataFrame:
            existing_df = (
                _decode_entries(stored_df)
                .withColumn("edition", lit(0))
                .select(updates_df.columns)
            )
            merged_df = merge_entries(
                updates_df.union(existing_df), key=["id_range", *ENTRY_KEY]
            )
            return merged_df.select("id_range", _packed().alias("packed"))

        previous_df = self.entries()
        self.rewrite(merge_updates, partitions)
        return compute_merge_stats(previous_df, updates_df)

    def export(self, path: str, archives: Sequence[str] | None = None) -> None:
        """Export ``archives`` (default: all) as plain text in ``archive=<name>`` directories."""
        lines = self.lines()
        if archives is not None:
            lines = lines.filter(col("archive").isin(*archives))
        write_text(lines, "line", path, order=["item_id"], folders=["archive"])


def _packed() -> Column:
    line = concat_ws(" ", col("item_id").cast("string"), "rest")
    encoded = concat(lit(_ENCODED_MARKER), url_encode(line))
    payload = when(col("rest").contains("\n"), encoded).otherwise(line)
    return concat_ws("\t", url_encode("archive"), payload)


def _decode_entries(stored_df: DataFrame) -> DataFrame:
    encoded_name = substring_index("packed", "\t", 1)
    payload = substr("packed", length(encoded_name) + 2)
    decoded = url_decode(substr(payload, lit(2)))
    line = when(payload.startswith(_ENCODED_MARKER), decoded).otherwise(payload)
    return stored_df.withColumns(
        {"archive": url_decode(encoded_name), "line": line}
    ).withColumns(
        {
            "item_id": substring_index("line", " ", 1).cast("bigint"),
            "rest": substr("line", instr("line", " ") + 1),
        }
    )
