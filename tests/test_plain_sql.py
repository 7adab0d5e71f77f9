"""Tests that each query matches its reference SQL implementation, where one exists."""

import re

import pytest

from tests.support import assert_matches_sql, sample_dir
from tickbook import catalog, plain_sql

QUERIES = catalog.discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & plain_sql.names())
# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition shuffles.
UNSCALABLE_PLAN_PATTERN = (
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|SinglePartition"
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_case_data(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_with_scalable_plan_on_sample_data(spark, name, capsys):
    data_dir = sample_dir("sf0.001")
    result = QUERIES[name](spark, data_dir)
    result.explain()
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, capsys.readouterr().out)
    assert_matches_sql(result, name, data_dir)
