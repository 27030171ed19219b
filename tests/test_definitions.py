"""Check that each built-in query with a SQL definition returns the same rows as that SQL."""

from importlib import import_module
from importlib.resources import files

import pytest

from tests.support import assert_matches_sql
from velolake.definitions import load_sql_definition


def discover_sql_queries():
    for package in ("velolake.operators", "velolake.plans", "velolake.analytics"):
        module = import_module(f"{package}.queries")
        names = sorted(path.stem for path in (files(package) / "sql").iterdir())
        for name in (name for name in names if hasattr(module, name)):
            yield pytest.param(
                getattr(module, name), load_sql_definition(package, name), id=name
            )


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_sql_definition(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)
