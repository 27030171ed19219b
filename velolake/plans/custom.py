"""User-defined gold tables, written in Spark SQL."""

from collections.abc import Mapping

from velolake.plans.load import LOAD_LOG, QUARANTINE
from velolake.sources.warehouse import Warehouse
from velolake.tables import DAILY_FACT, STAGING, STATIONS, Table

_RESERVED_TABLE_NAMES = {
    table.name for table in (STAGING, STATIONS, DAILY_FACT, QUARANTINE, LOAD_LOG)
}


def publish_queries(warehouse: Warehouse, queries: Mapping[str, str]) -> None:
    """Write each query's result to a table of the same name, and publish them atomically.

    A query can read the published tables and the results of earlier queries. An existing table is
    overwritten, including its schema.
    """
    if invalid_names := [
        name
        for name in queries
        if name.lower() in _RESERVED_TABLE_NAMES or not name.isidentifier()
    ]:
        raise ValueError(f"Not available as table names: {invalid_names}")
    with warehouse.draft() as draft:
        draft.register_views()
        for name, query in queries.items():
            result_df = warehouse.spark.sql(query)
            if invalid_cols := [
                column for column in result_df.columns if not column.isidentifier()
            ]:
                raise ValueError(
                    f"Give these columns of {name} a name with AS: {invalid_cols}"
                )
            table = Table(name, dict(result_df.dtypes))
            draft.drop(table)
            draft.append(table, result_df).createOrReplaceTempView(name)
