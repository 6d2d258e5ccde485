"""Tests that each named query with a SQL definition returns the same result as that SQL."""

import pytest

from caseledger.catalog import discover_queries
from caseledger.definitions import load_definition, has_definition
from tests.comparison import assert_tables_equal, run_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_its_sql_definition(spark, data_dir, name):
    assert_tables_equal(
        QUERIES[name](spark, data_dir), run_sql(load_definition(name), data_dir)
    )
