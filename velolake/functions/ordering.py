"""Sort keys for selecting a row with `min` or `max`, which, unlike windows, partially aggregate."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nulls_last(columns: Iterable[str]) -> Column:
    """Build a struct of the named columns that sorts in ascending order with nulls last."""
    fields = ", ".join(
        f"{column} IS NULL AS {column}_is_null, {column}" for column in columns
    )
    return expr(f"struct({fields})")
