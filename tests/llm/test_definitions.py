"""Check corpus queries against their reference SQL definitions, where one exists."""

import duckdb
import pytest

from offertrail.llm import queries
from offertrail.plans.catalog import sql_definition
from tests.support import assert_same_records, collect_records


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_neighbours,
        queries.repeated_bytes,
        queries.near_duplicate_groups,
    ],
)
def test_query_matches_sql_definition(sample, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{sample.folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql_definition(query))
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_records(collect_records(query(sample.spark, sample.folder)), expected)
