"""Readers for the *data folder* that the built-in queries take as input.

A data folder has one Parquet dataset, `<table name>.parquet`, per table. Queries that only read
staging and the station dimension also accept a warehouse root.
"""

from pyspark.sql import DataFrame, SparkSession

from velolake.layouts import TRIP_COLUMNS
from velolake.operators.normalize import union_layouts
from velolake.sources.scratch import new_scratch_path
from velolake.sources.warehouse import Warehouse
from velolake.tables import STAGING, STATIONS, Table

# Reporting year for the built-in queries, and the maximum birth year that their loads accept.
REPORT_YEAR = 2025

# Columns that identify a source file across both raw layouts.
SOURCE = ("layout", "source_file")

_ROW_ID = {"source_file": "string", "row_no": "bigint"}
_LEGACY_CELLS = [
    column for column in TRIP_COLUMNS if column not in ("ride_id", "rideable_type")
]
_CURRENT_CELLS = (
    "ride_id rideable_type started_at ended_at start_station_name start_station_id"
    " end_station_name end_station_id start_lat start_lng end_lat end_lng member_casual"
).split()

LEGACY_ROWS = Table(
    "legacy_trip_rows", _ROW_ID | dict.fromkeys(_LEGACY_CELLS, "string")
)
CURRENT_ROWS = Table(
    "current_trip_rows", _ROW_ID | dict.fromkeys(_CURRENT_CELLS, "string")
)
TRIP_FILES = Table(
    "trip_files",
    {"file_path": "string", "arrived_at": "timestamp_ntz", "file_bytes": "binary"},
)


def dataset_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table from the latest warehouse release, falling back to its Parquet dataset."""
    release = Warehouse(spark, data_dir).latest()
    if table.name in release.tables:
        return release.read(table)
    return spark.read.schema(table.schema).parquet(dataset_path(data_dir, table))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, STAGING)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, STATIONS)


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, TRIP_FILES)


def read_both_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the legacy and current raw rows, with a `layout` column to distinguish them."""
    return union_layouts(
        legacy=read_dataset(spark, data_dir, LEGACY_ROWS),
        current=read_dataset(spark, data_dir, CURRENT_ROWS),
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse that exists for the lifetime of the application."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse seeded with `tables`. The source datasets are never modified."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.draft() as draft:
        for table in tables:
            draft.adopt(table, dataset_path(data_dir, table))
    return warehouse
