"""Tests that every query with a DuckDB reference statement returns exactly the same rows as that statement."""

from pathlib import Path

import pytest

import skytally
from skytally.catalog import all_queries
from skytally.sql_statements import load_statement
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name for name in QUERIES if any(Path(skytally.__file__).parent.rglob(f"{name}.sql"))
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, data_dir, load_statement(name))
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result)
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, empty_dir, load_statement(name))
    else:
        heading_count = 5 if name == "report_lines" else 0
        assert len(result.collect()) == heading_count
