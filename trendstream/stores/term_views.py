"""Expose the term tables as the SQL views ``<report>_terms`` and ``terms``.

Views reference the table directory rather than individual loads, so queries see the latest data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from trendstream.filesystem import literal_path
from trendstream.reports import STANDARD_REPORTS, Report
from trendstream.stores.load_table import EDITION_PREFIX, REPLACED_NAMES
from trendstream.stores.term_tables import EMPTY_LOAD_ID, TermTables


def create_views(
    tables: TermTables,
    database: str | None = None,
    reports: Sequence[Report] = STANDARD_REPORTS,
) -> None:
    """Create persistent views in ``database``, or temporary views if no database is given.

    The database and the tables are created if they are missing.
    """
    create_clause, prefix = "CREATE OR REPLACE TEMPORARY VIEW", ""
    if database is not None:
        if not re.fullmatch(r"\w+", database):
            raise ValueError(
                f"a database's name holds letters, digits and '_': {database!r}"
            )
        tables.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        create_clause, prefix = "CREATE OR REPLACE VIEW", f"{database}."
    for report in reports:
        tables.create(report)
        tables.spark.sql(
            f"{create_clause} {prefix}{report.name}_terms AS {_build_active_rows_sql(tables, report)}"
        )
    union_sql = " UNION ALL ".join(
        f"SELECT * FROM {prefix}{report.name}_terms" for report in reports
    )
    tables.spark.sql(f"{create_clause} {prefix}terms AS {union_sql}")


def _build_active_rows_sql(tables: TermTables, report: Report) -> str:
    """Build a query that uses partition pruning to skip replaced directories."""
    table_path = tables.files.qualified(f"{tables.path}/report={report.name}")
    root = literal_path(table_path).replace("`", "``")
    return f"""
        SELECT '{report.name}' AS report, CAST(term_date AS date) AS term_date,
            term_time, batch_time, term, load_id
        FROM parquet.`{root}`
        WHERE NOT array_contains(
            (
                SELECT collect_set(concat(split_part(_metadata.file_path, '/', -4), '/', value))
                FROM text.`{root}/*/load={{{EDITION_PREFIX}*,{EMPTY_LOAD_ID}}}/{REPLACED_NAMES}`
            ),
            concat('term_date=', term_date, '/', `load`)
        )
    """
