"""Reference reader that parses drop folder files in memory with the standard library to verify job output."""

import csv
import io
import zipfile
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa

from tests.support import connect_duckdb
from velolake.definitions import load_sql_definition
from velolake.layouts import COLUMN_BY_HEADER, TRIP_COLUMNS


@dataclass
class Source:
    name: str
    arrived_at: datetime
    data: bytes = b""
    problem: str | None = None

    def _records(self):
        text = self.data.decode("utf-8-sig", errors="ignore")
        return [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]

    def header(self):
        return [
            name.strip().lower() for record in self._records()[:1] for name in record
        ]

    def raw_rows(self):
        index_by_column = {
            COLUMN_BY_HEADER.get(name): i for i, name in enumerate(self.header())
        }
        indexed_records = (dict(enumerate(record)) for record in self._records()[1:])
        return [
            {"source_file": self.name}
            | {
                column: cells.get(index_by_column.get(column)) or None
                for column in TRIP_COLUMNS
            }
            for cells in indexed_records
        ]


def read_archive_entries(data):
    """Map each entry name to its bytes (None if corrupt). Return None if the archive is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(data)):
        return None
    entries = {}
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        for name in (name for name in archive.namelist() if not name.endswith("/")):
            try:
                entries[name] = archive.read(name)
            except zipfile.BadZipFile:
                entries[name] = None
    return entries


def read_trip_files(data_dir):
    return (
        connect_duckdb(data_dir)
        .sql("SELECT file_path, arrived_at, file_bytes FROM trip_files")
        .fetchall()
    )


def sources(data_dir):
    source_files = []
    for path, arrived_at, data in read_trip_files(data_dir):
        if path.endswith(".csv"):
            source_files.append(Source(path, arrived_at, data))
        elif path.endswith(".zip") and (entries := read_archive_entries(data)) is None:
            source_files.append(Source(path, arrived_at, problem="unreadable"))
        elif path.endswith(".zip"):
            source_files += [
                (
                    Source(f"{path}::{name}", arrived_at, entry_bytes)
                    if entry_bytes is not None
                    else Source(f"{path}::{name}", arrived_at, problem="unreadable")
                )
                for name, entry_bytes in entries.items()
                if name.lower().endswith(".csv")
            ] or [Source(path, arrived_at, problem="no_csv")]
    return source_files


def connect_duckdb_with_loaded_files(data_dir):
    """Return a `connect_duckdb` connection with two additional tables.

    `file_rows` holds all file records, typed by the SQL definitions. `loaded` holds the records
    from files in which every row is valid.
    """
    rows = [row for source in sources(data_dir) for row in source.raw_rows()]
    schema = pa.schema(dict.fromkeys(["source_file", *TRIP_COLUMNS], pa.string()))
    connection = connect_duckdb(data_dir)
    connection.register("file_cells", pa.Table.from_pylist(rows, schema))
    parsed_sql, typed_sql = (
        load_sql_definition("velolake.operators", name).replace(
            load_sql_definition("velolake.operators", "raw_rows"),
            "SELECT 'file' AS layout, row_number() OVER () AS row_no, * FROM file_cells",
        )
        for name in ("parsed_cells", "typed_rows")
    )
    connection.sql(f"CREATE VIEW parsed_file_cells AS {parsed_sql}")
    connection.sql(
        f"CREATE TABLE file_rows AS SELECT * EXCLUDE (layout, row_no) FROM ({typed_sql})"
    )
    connection.sql(
        "CREATE TABLE loaded AS SELECT * EXCLUDE (is_valid) FROM file_rows"
        " QUALIFY bool_and(is_valid) OVER (PARTITION BY source_file)"
    )
    return connection
