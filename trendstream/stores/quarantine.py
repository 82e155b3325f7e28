"""Dead-letter storage that keeps invalid input unchanged for inspection and repair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from trendstream.stores.load_table import LoadTable

MALFORMED_JSON = "malformed_json"


class Quarantine(LoadTable):
    """Table of ``(origin, reason, raw)`` rows: source location, rejection reason and raw bytes.

    Streaming jobs pass a ``batch`` label to make replays idempotent. Jobs that process their
    full input omit it and overwrite the rows quarantined by the previous run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "origin string, reason string, raw binary")

    def hold_lines(
        self,
        lines: DataFrame,
        source_col: str,
        reason: str | Column,
        batch: str | None = None,
    ) -> None:
        """Quarantine rejected text lines, using ``source_col`` and ``line_id`` as their origin."""
        self._hold(lines, [source_col, "line_id"], lit(reason), "line", batch)

    def hold_records(self, records: DataFrame, batch: str | None = None) -> None:
        """Quarantine topic records whose value is not a valid JSON message."""
        origin_cols = ["topic", "partition_id", "offset_no"]
        self._hold(records, origin_cols, lit(MALFORMED_JSON), "record_value", batch)

    def _hold(
        self,
        df: DataFrame,
        origin_cols: Sequence[str],
        reason: Column,
        raw_col: str,
        batch: str | None,
    ) -> None:
        quarantined_df = df.select(
            concat_ws("/", *[col(name).cast("string") for name in origin_cols]).alias(
                "origin"
            ),
            reason.alias("reason"),
            col(raw_col).cast("binary").alias("raw"),
        )
        if batch is None:
            self.replace(
                [folder for folder in self.folders() if folder.is_edition],
                quarantined_df,
            )
        else:
            self.append(quarantined_df, batch)
