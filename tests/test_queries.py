"""Test catalog queries against their SQL definitions and on empty input tables."""

import re

import pytest

from tests.support import assert_same_rows, connect_duckdb, get_physical_plan
from tickloom import catalog

ALL_QUERIES = catalog.get_queries()
QUERIES_WITH_SQL = [
    name for name, query in ALL_QUERIES.items() if catalog.get_sql_definition(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_dir, name):
    expected = (
        connect_duckdb(data_dir)
        .sql(catalog.get_sql_definition(ALL_QUERIES[name]))
        .to_arrow_table()
    )
    assert expected.num_rows
    result = ALL_QUERIES[name](spark, data_dir)
    assert_same_rows(result, expected)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize("name", ALL_QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = ALL_QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_same_rows(
            result,
            connect_duckdb(empty_dir)
            .sql(catalog.get_sql_definition(ALL_QUERIES[name]))
            .to_arrow_table(),
        )
    else:
        assert not any(any(row) for row in result.collect())
