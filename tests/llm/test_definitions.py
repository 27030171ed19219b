"""Check corpus queries that are expressible in plain SQL against their SQL definitions."""

import duckdb
import pytest

from tests.support import assert_same_rows
from velolake.definitions import load_sql_definition
from velolake.llm import queries


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.top_inner_products]
)
def test_query_matches_sql_definition(spark, sample_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(
        load_sql_definition("velolake.llm", query.__name__)
    ).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
