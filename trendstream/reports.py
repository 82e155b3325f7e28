"""The ranked report definition and the four standard reports."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace
from datetime import timedelta

from trendstream.functions.times import HOUR, MINUTE, SECOND, in_seconds


@dataclass(frozen=True)
class Report:
    """At each UTC multiple T of ``every``, rank the top ``size`` terms in ``[T - lookback, T)``."""

    name: str
    lookback: timedelta
    every: timedelta
    size: int = 10

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"a report's name must be fit for a folder and a view: {self.name!r}"
            )
        if self.size < 1:
            raise ValueError(f"a report lists at least one term, got {self.size}")

    @property
    def pane(self) -> timedelta:
        """The pane duration: the greatest common divisor of ``lookback`` and ``every``."""
        return math.gcd(in_seconds(self.lookback), in_seconds(self.every)) * SECOND


HASHTAGS_REPORT = Report("hashtags", lookback=HOUR, every=10 * MINUTE)
WORDS_REPORT = Report("words", lookback=HOUR, every=10 * MINUTE)
PARTICIPANTS_REPORT = Report("participants", lookback=12 * HOUR, every=HOUR)
KEYWORDS_REPORT = Report("keywords", lookback=HOUR, every=HOUR, size=6)

STANDARD_REPORTS = (HASHTAGS_REPORT, WORDS_REPORT, PARTICIPANTS_REPORT, KEYWORDS_REPORT)


def build_standard_reports(num_keywords: int) -> tuple[Report, ...]:
    """Return the standard reports, with the keyword report sized to fit ``num_keywords`` terms."""
    return (
        HASHTAGS_REPORT,
        WORDS_REPORT,
        PARTICIPANTS_REPORT,
        replace(KEYWORDS_REPORT, size=max(num_keywords, 1)),
    )
