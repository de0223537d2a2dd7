"""Tests that compare registered queries with their reference SQL on sample, edge-case and empty datasets."""

import re

import pytest

from emotally.plans.registry import all_queries, sql_files
from tests.background import run_selected
from tests.compare import assert_same, run_expected_sql, physical_plan

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]
CASES = [("data_dir", name) for name in QUERIES_WITH_SQL] + [
    (archive, name) for archive in ("odd_dir", "empty_dir") for name in QUERIES
]


@pytest.fixture(scope="module")
def query_results(request, spark, data_dir, odd_dir, empty_dir):
    archive_dirs = {"data_dir": data_dir, "odd_dir": odd_dir, "empty_dir": empty_dir}

    def run_query(archive, name):
        result = QUERIES[name](spark, archive_dirs[archive])
        return physical_plan(result), result.toArrow()

    yield from run_selected(request, run_query)


@pytest.mark.parametrize(("archive", "name"), CASES)
def test_query_has_scalable_plan_and_matches_reference_sql(
    request, query_results, archive, name
):
    plan, result = query_results[archive, name].result()
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython|ShuffledHashJoin|SinglePartition", plan
    )
    if name in QUERIES_WITH_SQL:
        assert_same(result, run_expected_sql(name, request.getfixturevalue(archive)))
        assert result.num_rows or archive == "empty_dir"


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
