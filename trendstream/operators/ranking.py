"""Top-k row selection, globally or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from trendstream.functions.columns import ColumnOrName


def top_k(
    df: DataFrame,
    k: int,
    by: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies the limit in every task before the shuffle, for ``k`` up to its
    ``windowGroupLimitThreshold``, so even a very large group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest(df: DataFrame, by: Sequence[str], version_cols: Sequence[str]) -> DataFrame:
    """Return the latest row in each group, as ordered by ``version_cols``."""
    return top_k(df, 1, by, [desc(name) for name in version_cols], "_place").drop(
        "_place"
    )


def take_first_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order``, with a 1-based ``position``.

    A plain ``orderBy().limit()`` sends ``n`` full rows from every task to a single task. To avoid
    that, this buckets the leading sort column by second or integer, finds a cutoff from the bucket
    counts, and fetches only the rows up to that cutoff.
    """
    bucket = floor(col(order[0]).cast("double"))
    counts = df.groupBy(bucket.alias("bucket")).count().orderBy("bucket").limit(n)
    preceding_count = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    cutoff = (
        counts.withColumn("before", preceding_count)
        .filter(col("before") < n)
        .agg(F.max("bucket"))
    )
    first_rows = (
        df.filter(bucket.isNull() | (bucket <= cutoff.scalar()))
        .orderBy(*order)
        .limit(n)
    )
    return first_rows.withColumn(
        "position", F.row_number().over(Window.orderBy(*order))
    )
