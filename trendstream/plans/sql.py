"""Independent statements, in DuckDB's SQL, of what the queries return. The tests compare the two.

A query's statement is the file of its name beside its module. It may use the input tables and
the views defined in ``shared_views.sql``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")


def get_equivalent_sql(query: Callable) -> str | None:
    """One self-contained statement for ``query``; none if its result is not exactly fixed."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_shared_views(statement: str) -> str:
    """``statement`` with the shared views in scope."""
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
