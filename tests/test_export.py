"""Tests for CSV exports and the station crosswalk. The edge-case names are synthetic."""

import csv
from pathlib import Path

from tests.support import assert_same_rows, frame, trip
from velolake.layouts import TRIP_COLUMNS
from velolake.operators.crosswalk import build_station_crosswalk
from velolake.plans.export import export_trips, read_export
from velolake.sources.datasets import CURRENT_ROWS
from velolake.tables import STAGING, STATIONS

EDGE_CASE_NAMES = [
    " a ",
    " ",
    "NULL",
    'say "hi"',
    '"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\",
    "\\N",
    "#é",
]


def export(warehouse, trips):
    with warehouse.draft() as draft:
        draft.replace(STAGING, frame(warehouse.spark, STAGING, trips))
    return Path(export_trips(warehouse).first().location.removeprefix("file:"))


def test_edge_case_values_round_trip_with_spark_and_python_csv_readers(warehouse):
    start_time = "2025-03-09 02:30:00"
    latitude = 0.1 + 0.2
    trips = [
        trip(start_time, end_station_latitude=latitude, rideable_type=name)
        for name in EDGE_CASE_NAMES
    ]
    (csv_path,) = export(warehouse, trips).glob("export_month=2025-03/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        rows = list(csv.DictReader(csv_file))
    assert sorted(row["rideable_type"] for row in rows) == sorted(EDGE_CASE_NAMES)
    assert {(row["starttime"], float(row["end_station_latitude"])) for row in rows} == {
        (start_time, latitude)
    }
    exported_df = read_export(warehouse.latest()).drop("export_month")
    assert_same_rows(exported_df, warehouse.read(STAGING).select(*TRIP_COLUMNS))


def test_export_replaces_previous_export_and_leaves_empty_fields_unquoted(warehouse):
    export(warehouse, [trip("2025-01-05")])
    (csv_path,) = export(warehouse, [trip(ride_id="")]).glob("*/*.csv")
    assert csv_path.read_text() == f"{','.join(TRIP_COLUMNS)}\n{',' * 16}\n"
    assert_same_rows(read_export(warehouse.latest()), [("unknown", *[None] * 17)])


def test_crosswalk_maps_code_by_majority_of_nearby_name_matches(spark):
    station_rows = [
        (1, "Elm St", 40.0, 5.0),
        (2, "Elm St", 40.0, 5.0),
        (3, "Oak", 41.0, 5.0),
    ]
    stations = [
        dict(zip(STATIONS.columns, row))
        for row in [*station_rows, (4, "Zero", 0.0, 0.0)]
    ]
    # 0.001 degrees of latitude is about 111 m.
    endpoints = [
        ("512.10", " ELM  st", "40.001", "5"),
        (" 512.10", "elmst", "40", "5"),
        ("512.10", "Oak", "41", "5"),
        ("512.1", "Elm St", "40", "5"),
        ("512.1", "Oak", "41", "5"),
        ("WQ1", "Elm St", "40.002", "5"),
        ("WQ1", "Elm St", "40", "365"),
        ("WQ1", "Zero", "0", "0"),
        ("N/A", "Oak", "41", "5"),
    ]
    columns = ("end_station_id", "end_station_name", "end_lat", "end_lng")
    raw_df = frame(
        spark, CURRENT_ROWS, [dict(zip(columns, endpoint)) for endpoint in endpoints]
    )
    assert_same_rows(
        build_station_crosswalk(raw_df, frame(spark, STATIONS, stations)),
        [
            ("512.10", 3, 512, 3, 1),
            ("512.1", 2, 512, 2, None),
            ("WQ1", 3, None, 0, None),
        ],
    )
