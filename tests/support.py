"""Shared test data builders and assertion helpers."""

import io
import math
import warnings
import zipfile
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from velolake.sources.datasets import (
    CURRENT_ROWS,
    LEGACY_ROWS,
    TRIP_FILES,
    dataset_path,
)
from velolake.tables import STAGING, STATIONS

INPUT_TABLES = (STAGING, STATIONS, LEGACY_ROWS, CURRENT_ROWS, TRIP_FILES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

parse_timestamp = datetime.fromisoformat


def to_arrow_table(table, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark, table, rows):
    """Create a DataFrame with the table's schema, filling missing fields with null."""
    return spark.createDataFrame(to_arrow_table(table, rows), table.schema)


def trip(start=None, stop=None, origin=None, goal=None, **overrides):
    """Build a staging row, parsing `start` and `stop` from ISO timestamp strings."""
    return {
        "starttime": start and parse_timestamp(start),
        "stoptime": stop and parse_timestamp(stop),
        "start_station_id": origin,
        "end_station_id": goal,
        "source_file": "trips.csv",
        "loaded_at": parse_timestamp("2026-01-01"),
        **overrides,
    }


def file_rows(files, arrived_at="2025-01-01"):
    return [
        {
            "file_path": path,
            "arrived_at": parse_timestamp(arrived_at),
            "file_bytes": data,
        }
        for path, data in files.items()
    ]


def write_files(folder: Path, files) -> str:
    for path, data in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(data)
    return str(folder)


def build_zip(*entries, method=zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive from (name, bytes) entries. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", method
    ) as archive:
        for name, data in entries:
            archive.writestr(name, data)
    return buffer.getvalue()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(dataset_path(data_dir, table)).create_view(table.name)
    return connection


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, using Arrow to avoid local time zone conversion."""
    return df.toArrow().to_pylist()


def _to_tuples(rows):
    rows = collect_records(rows) if isinstance(rows, DataFrame) else rows
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_key,
        [value for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a small tolerance for floats."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir, sql):
    """Assert that the schema and rows of `df` match the result of running `sql` in DuckDB on `data_dir`."""
    actual = df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    actual_schema, expected_schema = (
        [f"{col.name} {col.type}" for col in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(actual.to_pylist(), expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
