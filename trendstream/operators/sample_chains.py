"""Executor-side steps for splitting series into samples, vectorized with NumPy.

Input rows contain the series keys; ``at``, the timestamp in microseconds; ``tie``, the tiebreaker
for equal timestamps; and ``sample_no`` and ``held``, the number and size of the sample the row
would open if it were first in its series. Both are 1 unless the row represents a carried-over
sample.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd


class SampleChain:
    """Builds samples that close at ``max_age`` microseconds or, if set, ``max_count`` readings."""

    def __init__(
        self,
        keys: Sequence[str],
        slice_column: str,
        max_age: int,
        max_count: int | None,
    ) -> None:
        self.keys = list(keys)
        self.slice = slice_column
        self.max_age = max_age
        self.max_count = max_count

    def outcomes(self, slice_pdf: pd.DataFrame) -> pd.DataFrame:
        """Compute a series' end-of-slice state for each candidate first sample start, ``entry``."""
        slice_pdf, _, next_start = self._linked(slice_pdf)
        row_indices = np.arange(len(slice_pdf))
        has_next = next_start < len(slice_pdf)
        last_start = np.where(has_next, next_start, row_indices)
        hops = has_next.astype(np.int64)
        while not np.array_equal(last_start[last_start], last_start):
            last_start, hops = last_start[last_start], hops + hops[last_start]

        suffix_counts = slice_pdf["held"].to_numpy()[::-1].cumsum()[::-1]
        outcomes = slice_pdf[[*self.keys, self.slice, "at"]].assign(
            entry=row_indices,
            size=suffix_counts[0],
            first_no=slice_pdf["sample_no"].iloc[0],
            opened=hops + 1,
            last_at=slice_pdf["at"].to_numpy()[last_start],
            last_held=suffix_counts[last_start] if self.max_count else 1,
        )
        # A carried-over sample closes no later than a sample opened by the first row.
        candidates = outcomes.iloc[: next_start[0] + 1]
        return candidates.drop_duplicates(
            ["opened", "last_at", "last_held"], keep="last"
        )

    def carried_samples(self, outcomes: pd.DataFrame) -> pd.DataFrame:
        """Return the open sample carried into each slice of a series after the first."""
        sorted_outcomes = outcomes.rename(columns={self.slice: "slice"}).sort_values(
            ["slice", "entry"]
        )
        slices = groupby(
            sorted_outcomes.itertuples(index=False), key=attrgetter("slice")
        )
        first = next(next(slices)[1])
        series_key = [getattr(first, key) for key in self.keys]
        sample_no = first.first_no + first.opened - 1
        opened_at = first.last_at
        sample_size = first.last_held
        carryover = []
        for slice_no, candidates in slices:
            carryover.append((*series_key, slice_no, opened_at, sample_no, sample_size))
            for outcome in candidates:
                is_full = (
                    self.max_count and sample_size + outcome.entry >= self.max_count
                )
                if is_full or outcome.at >= opened_at + self.max_age:
                    sample_no = sample_no + outcome.opened
                    opened_at = outcome.last_at
                    sample_size = outcome.last_held
                    break
            else:
                sample_size += outcome.size
        return pd.DataFrame(
            carryover, columns=[*self.keys, self.slice, "at", "sample_no", "held"]
        )

    def assign(self, slice_pdf: pd.DataFrame) -> pd.DataFrame:
        """Assign each row in a slice the ``sample_no`` and ``opened_at`` of its sample."""
        slice_pdf, is_series_start, next_start = self._linked(slice_pdf)
        next_start = next_start.tolist()
        sample_starts = []
        row_idx = 0
        while row_idx < len(next_start):
            sample_starts.append(row_idx)
            row_idx = next_start[row_idx]

        sample_idx = (
            np.searchsorted(sample_starts, np.arange(len(slice_pdf)), side="right") - 1
        )
        series_start = np.flatnonzero(is_series_start)[np.cumsum(is_series_start) - 1]
        return slice_pdf.assign(
            sample_no=slice_pdf["sample_no"].to_numpy()[series_start]
            + sample_idx
            - sample_idx[series_start],
            opened_at=slice_pdf["at"].to_numpy()[sample_starts][sample_idx],
        )

    def _linked(
        self, slice_pdf: pd.DataFrame
    ) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
        """Sort the rows and, for a sample starting at each row, find where the next one starts."""
        series_ids = (
            slice_pdf.groupby(self.keys, sort=False, dropna=False).ngroup().to_numpy()
        )
        order = np.lexsort((slice_pdf["tie"], slice_pdf["at"], series_ids))
        slice_pdf = slice_pdf.iloc[order]
        is_series_start = np.diff(series_ids[order], prepend=-1) != 0

        # Put all series on one timeline, ``max_age`` apart, so that no sample spans two series.
        gaps = np.minimum(np.diff(slice_pdf["at"].to_numpy(), prepend=0), self.max_age)
        timeline = np.where(is_series_start, self.max_age, gaps).cumsum()
        next_start = np.searchsorted(timeline, timeline + self.max_age)
        if self.max_count:
            remaining_capacity = np.maximum(
                self.max_count - slice_pdf["held"].to_numpy(), 0
            )
            next_start = np.minimum(
                next_start, np.arange(len(slice_pdf)) + remaining_capacity + 1
            )
        return slice_pdf, is_series_start, next_start
