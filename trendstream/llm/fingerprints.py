"""Compact MinHash text fingerprints, built from Spark column expressions with no shuffle.

Each shingle is hashed once. The hash's high bits select a bin, and each bin keeps its minimum hash
(Li et al., "One Permutation Hashing", 2012). An empty bin is filled from the first non-empty bin in
its own random probe sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", 2017). Only the low bits of each bin are stored, and the similarity estimate is corrected
for the resulting chance collisions (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from trendstream.functions.columns import ColumnOrName, as_column, let, evaluate_once

# Number of probes for an empty bin before falling back to ranking all non-empty bins.
_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``bins`` bins of ``bits`` bits, over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(
                "expected a shingle of 1 or more words, and 1, 2, 4, 8 or 16 bits"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError(
                "expected a power of two of bins that hold 64 bits or more"
            )

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Return the fingerprint of the entire ``text``, packed into an array of longs.

        The text is lower-cased and split on ASCII whitespace. A text shorter than one shingle is
        treated as a single shingle, so null, empty and blank texts share a fingerprint.
        """
        lowered = lower(coalesce(as_column(text), lit("")))
        hashes = let(array_remove(split(lowered, r"\s"), ""), self._shingle_hashes)
        return let(let(self._least_per_bin(hashes), self._densified), self._packed)

    def likeness(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity, in [0, 1], of two fingerprints' shingle sets."""
        lsb_mask = (
            sum(1 << shift for shift in range(0, 63, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(a: Column, b: Column) -> Column:
            shifted = [
                shiftrightunsigned(a.bitwiseXOR(b), shift) for shift in range(self.bits)
            ]
            return bit_count(
                reduce(lambda x, y: x.bitwiseOR(y), shifted).bitwiseAND(lsb_mask)
            )

        mismatches = aggregate(
            zip_with(left, right, count_mismatches), lit(0), lambda acc, x: acc + x
        )
        return greatest(1 - mismatches / (self.bins * (1 - 0.5**self.bits)), lit(0.0))

    @property
    def _value_bits(self) -> int:
        """The number of hash bits below those that select the bin."""
        return 65 - self.bins.bit_length()

    def _bin(self, value: Column) -> Column:
        return shiftright(value, self._value_bits)

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(word: Column, i: Column) -> Column:
            return xxhash64(
                word, *[get(words, i + n) for n in range(1, self.shingle_words)]
            )

        count = greatest(size(words) - self.shingle_words + 1, lit(1))
        first_words = when(size(words) > 0, F.slice(words, 1, count)).otherwise(
            lit([""])
        )
        return transform(first_words, hash_shingle)

    def _least_per_bin(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null if empty, using its upper bound as a sentinel."""
        mask = (1 << self._value_bits) - 1
        sentinels = lit(
            [bin_start + mask for bin_start in range(-(2**63), 2**63, mask + 1)]
        )

        def take_first_per_bin(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda value, i: ~self._bin(value).eqNullSafe(
                    self._bin(get(ordered, i - 1))
                ),
            )

        min_hashes = let(sort_array(concat(hashes, sentinels)), take_first_per_bin)
        return transform(
            min_hashes, lambda value: when(value.bitwiseAND(mask) != mask, value)
        )

    def _densified(self, min_hashes: Column) -> Column:
        def fill_empty_bin(bin_id: Column, non_empty: Column) -> Column:
            probes = [
                F.hash(bin_id, lit(n)).bitwiseAND(self.bins - 1) for n in range(_PROBES)
            ]
            ranked = transform(
                non_empty,
                lambda value: struct(
                    xxhash64(bin_id, self._bin(value)), value.alias("value")
                ),
            )
            fill_value = coalesce(
                *[get(min_hashes, probe) for probe in probes],
                array_min(ranked)["value"],
            )
            # Rehash with the bin id so bins with the same fill value collide independently.
            return xxhash64(fill_value, bin_id)

        return let(
            array_compact(min_hashes),
            lambda non_empty: transform(
                min_hashes,
                lambda value, i: coalesce(value, fill_empty_bin(i, non_empty)),
            ),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        return transform(
            sequence(lit(1), lit(self.bins), lit(bins_per_long)),
            lambda start: aggregate(
                F.slice(values, start, bins_per_long), lit(0).cast("long"), append_bits
            ),
        )


def with_fingerprints(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of ``text_col`` to ``documents`` as ``output_col``.

    Every row, including duplicates, is fingerprinted without a shuffle. Identical texts get
    identical fingerprints.
    """
    return documents.withColumn(
        output_col, evaluate_once(minhash.fingerprint(text_col))
    )


def to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lower-case hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda n: lpad(F.hex(n), 16, "0")), "")
    )
