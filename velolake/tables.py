"""Schemas, keys and file layouts of the core warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from velolake.layouts import TRIP_COLUMNS, TRIP_TYPES


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    A table with a `time_column` is partitioned by month, so jobs can read and overwrite individual
    months. Writes shuffle rows by month, unless `arrive_by_month` marks them as already clustered.
    Files are sorted by `sort_by`, which enables data skipping based on Parquet statistics.

    `version` names a column that increases whenever a key's row changes. Upserts then only append,
    and readers select the latest version of each key (merge-on-read).
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    time_column: str | None = None
    arrive_by_month: bool = False
    sort_by: tuple[str, ...] = ()
    version: str | None = None

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)


def trip_table(name: str, columns: Mapping[str, str] = TRIP_TYPES) -> Table:
    """Define a trip table optimized for lookups by start time and start station."""
    return Table(
        name,
        columns,
        time_column="starttime",
        sort_by=("start_station_id", "starttime"),
    )


def year_slice_table(year: int, arrive_by_month: bool = False) -> Table:
    """Define the table of trips that started in `year`; it inherits the staging sort order."""
    name = f"stg_trips_{year}"
    return Table(
        name, TRIP_TYPES, time_column="starttime", arrive_by_month=arrive_by_month
    )


STAGING = trip_table(
    "stg_trips", {**TRIP_TYPES, "source_file": "string", "loaded_at": "timestamp_ntz"}
)

STATIONS = Table(
    "dim_station",
    {
        "station_id": "bigint",
        "station_name": "string",
        "lat": "double",
        "lon": "double",
    },
    key=("station_id",),
    sort_by=("station_id",),
)

DAILY_FACT = Table(
    "fact_station_day",
    {
        "trip_date": "date",
        "station_id": "bigint",
        "trips_started": "bigint",
        "trips_ended": "bigint",
        "avg_trip_duration_sec": "bigint",
    },
    key=("trip_date", "station_id"),
    time_column="trip_date",
    sort_by=("station_id", "trip_date"),
)

CROSSWALK = Table(
    "station_crosswalk",
    {
        "station_code": "string",
        "trip_ends": "bigint",
        "loaded_id": "bigint",
        "votes": "bigint",
        "station_id": "bigint",
    },
    key=("station_code",),
    sort_by=("station_code",),
)

# Columns shared by all quarantine tables: rejection reason, per-field errors and raw field values.
REJECTION_COLUMNS = {
    "rejection": "string",
    "faults": "map<string,string>",
    **{f"raw_{column}": "string" for column in TRIP_COLUMNS},
}
