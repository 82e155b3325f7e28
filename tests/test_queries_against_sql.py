"""Tests that each query with a SQL equivalent returns exactly the same rows as that SQL."""

import pytest

from tests.support import assert_matches_sql
from trendstream.plans.catalogue import discover_queries
from trendstream.plans.sql import get_equivalent_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(name, spark, data_dir):
    assert_matches_sql(QUERIES_WITH_SQL[name], spark, data_dir)
