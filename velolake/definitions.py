"""Reference SQL definitions of the built-in queries.

Each package keeps them in its `sql` folder. They are written for DuckDB and favour clarity over
scalability: they specify each query's expected result, which the tests compare against.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{([\w.]+)/(\w+)\}\}")


def load_sql_definition(package: str, name: str) -> str:
    """Read `<package>/sql/<name>.sql` and recursively expand its `{{package/name}}` includes."""
    sql = (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_definition(*match.groups()), sql)
