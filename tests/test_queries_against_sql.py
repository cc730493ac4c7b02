"""Compare each query with its reference SQL statement, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from flowcast.queries.catalog import discover_queries
from tests.compare import assert_matches_sql


def find_queries_with_sql():
    for name, query in discover_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "awkward_dir", "empty_dir"]
)
@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, query, sql, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
