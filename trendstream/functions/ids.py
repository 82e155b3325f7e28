"""Helpers for time-ordered post and direct message IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import shiftright

from trendstream.functions.columns import ColumnOrName

# Each range spans 2^54 IDs: about 50 days for IDs with a millisecond timestamp from bit 22 up.
_RANGE_BITS = 54


def id_range(item_id: ColumnOrName) -> Column:
    """Bucket an ID into one of 1,024 contiguous ranges, used to partition rows by age."""
    return shiftright(item_id, _RANGE_BITS)
