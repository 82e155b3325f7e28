"""Small helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, transform

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that is evaluated once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on it, which
    repeats expensive work such as parsing. The generator acts as an optimizer barrier.
    """
    return explode(array(value))


def is_finite(number: ColumnOrName) -> Column:
    """Return whether ``number`` is neither NaN nor infinite, or null for null input."""
    return F.abs(number) < float("inf")
