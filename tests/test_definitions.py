"""Check named queries against their reference SQL definitions, where one exists."""

import pytest

from offertrail import Store
from offertrail.plans.catalog import QUERIES, sql_definition
from tests.support import assert_same_records, collect_records, run_duckdb_query

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def store(request, cluster):
    """Return each dataset. Edge cases use large-cluster plans: many partitions, no broadcasts."""
    store = request.getfixturevalue(request.param)
    return Store(cluster, store.folder) if request.param == "awkward" else store


@pytest.fixture(scope="module")
def results(store, start_all):
    return start_all(
        lambda name: collect_records(QUERIES[name](store.spark, store.folder))
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(store, results, name):
    expected = run_duckdb_query(store.folder, sql_definition(QUERIES[name]))
    assert_same_records(results[name].result(), expected)
