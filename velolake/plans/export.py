"""Export staged trips as CSV, for a database bulk load or a dashboard tool."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from velolake.layouts import TRIP_COLUMNS, TRIP_TYPES
from velolake.sources.warehouse import Release, Warehouse
from velolake.tables import STAGING, Table, to_ddl

# Single-row table that points to the directory of the current export.
EXPORT = Table("trip_export", {"location": "string"})

_CSV_FORMAT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_trips(warehouse: Warehouse) -> DataFrame:
    """Write all of staging as CSV with headers, partitioned by start month, and return `EXPORT`.

    Nulls and empty strings become empty cells; all other values round-trip exactly. Each export
    goes to a new directory and replaces the previous one only once complete, when a release that
    points to it is published.
    """
    location = f"{warehouse.folder.uri}/{EXPORT.name}_csv/{uuid4().hex}"
    month_expr = (
        "coalesce(left(CAST(starttime AS STRING), 7), 'unknown') AS export_month"
    )
    column_exprs = [
        f"nullif({name}, '') AS {name}" if dtype == "string" else name
        for name, dtype in TRIP_TYPES.items()
    ]
    with warehouse.draft() as draft:
        export_df = (
            draft.read(STAGING)
            .selectExpr(month_expr, *column_exprs)
            .hint("rebalance", "export_month")
        )
        export_df.write.options(**_CSV_FORMAT).partitionBy("export_month").csv(location)
        location_df = warehouse.spark.range(1).select(lit(location).alias("location"))
        return draft.replace(EXPORT, location_df)


def read_export(release: Release) -> DataFrame:
    """Read the release's CSV export with the trip schema, plus the `export_month` column."""
    reader = release.warehouse.spark.read.options(
        **_CSV_FORMAT, multiLine="true", mode="FAILFAST"
    )
    location = release.read(EXPORT).first().location
    export_df = reader.schema(f"{to_ddl(TRIP_TYPES)}, export_month string").csv(
        location
    )
    return export_df.select("export_month", *TRIP_COLUMNS)
