"""Deterministic hash-based sampling that is unaffected by partitioning or task retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, conv, lit, md5, pmod, substring, xxhash64

_HASH_RANGE = 1 << 32


def sample_rows(
    df: DataFrame, fraction: float, seed: int, identity: Sequence[str]
) -> DataFrame:
    """Sample each row with probability ``fraction`` by hashing its ``identity`` columns."""
    row_hash = pmod(xxhash64(lit(seed), *identity), _HASH_RANGE)
    return df.filter(row_hash < _hash_threshold(fraction))


def sample_by_key(df: DataFrame, fraction: float, key: str) -> DataFrame:
    """Keep all rows for a ``fraction`` of the keys, and add each key's hash as ``draw``.

    The hash is the first 32 bits of the key's MD5 digest, so other systems can reproduce it. The
    sample for a larger fraction is a superset of the sample for a smaller one.
    """
    digest = md5(col(key).cast("string"))
    hashed = df.withColumn("draw", conv(substring(digest, 1, 8), 16, 10).cast("bigint"))
    return hashed.filter(col("draw") < _hash_threshold(fraction))


def _hash_threshold(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, got {fraction}")
    return fraction * _HASH_RANGE
