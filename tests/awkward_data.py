"""Edge-case test data that still conforms to the table schemas.

All values, including the malformed text and corrupt archives, are synthetic.
"""

import csv
import io
import random
import zipfile
from datetime import timedelta

import pyarrow.parquet as pq

from tests.support import (
    INPUT_TABLES,
    to_arrow_table,
    parse_timestamp,
    file_rows,
    build_zip,
)
from velolake.layouts import COLUMN_BY_HEADER, HEADERS
from velolake.sources.datasets import CURRENT_ROWS, LEGACY_ROWS, dataset_path

NO_BREAK_SPACE, EM_SPACE = chr(0xA0), chr(0x2003)

# Timestamps near day, month and year boundaries and both daylight saving time transitions.
EDGE_CASE_TIMESTAMPS = [
    "2024-02-28 23:50:00",
    "2024-12-31 23:45:00",
    "2025-01-31 23:55:00",
    "2025-02-28 23:50:00",
    "2025-03-09 01:50:00",
    "2025-03-09 02:45:00",
    "2025-11-02 00:55:00",
    "2025-11-02 01:50:00",
    "2025-12-31 23:50:00",
]
STATION_NAMES = [
    "Alder St",
    "alder st",
    "Alder  St",
    "Zinc Quay",
    "Élan",
    "",
    " Pier",
    "ｚ",
    "𝒜 Yard",
]
POSITIONS = [
    (0.0, 0.0),
    (0.0, 0.0004),
    (-0.0004, -0.0004),
    (44.6, -38.4),
    (44.6005, -38.4015),
    (44.6015, -38.4025),
    (44.61, -38.41),
    (-44.6, 141.6),
    (10.0, 179.9995),
    (10.0, -180.0),
    (89.999, 20.0),
    (90.0, 0.0),
    (None, 3.0),
    (3.0, None),
]

VALID_CELLS = {
    "tripduration": ["680", "+5", "0", "-0", "007", "9223372036854775807"],
    "time": [
        "2025-03-09 02:30:00",
        "2024-12-31T23:59:59.9999Z",
        "2025-01-01 10:11+05:00",
        "2025-06-01 10",
        "2025-06-01",
        "1/2/2025 8:01",
        "2025-02-30 00:00:00",
        "2025-01-01 24:00:00",
    ],
    "station_id": [
        "1",
        "2.03",
        "2.1",
        "2.10",
        "0_2.5",
        "2e0",
        "3.",
        "WQ16",
        "nan",
        "2147483647.9",
    ],
    "name": ["Alder St", 'The "Yard", East', "two\nlines", "NA", "Élan"],
    "latitude": ["44.6", "-90", "9e1", ".5", "+0"],
    "longitude": ["-38.4", "180", "-1.8E+2"],
    "bikeid": ["-3", "17.9", "3000000000", "9007199254740993", "12d"],
    "usertype": [
        "member",
        "CASUAL",
        "One Day",
        "NA",
        "rider's guest",
        "day-pass2x",
        "ÉTUDIANT",
    ],
    "birth_year": ["1900", "2025.9", "1_983", "0x10"],
    "gender": ["0", "-0.9", "2.9", "m"],
    "ride_id": ["R1", "R2", "r1", "R40", "R41", "R99"],
    "rideable_type": ["classic_bike", "Electric_Bike"],
}
INVALID_CELLS = {
    "tripduration": ["680.0", "-5", "12 min", "9223372036854775808", "1_0"],
    "station_id": ["0.9", "-1", "inf", "2147483648", "-2147483648", "1e30"],
    "latitude": ["90.0001", "NaN", "-Infinity", "NA", "1e999", "4_4"],
    "longitude": ["-38,41", "181"],
    "bikeid": ["+INF", "9223372036854775808"],
    "birth_year": ["1899.9", "2026", "19831983198"],
    "gender": ["3", "-1"],
}
MISSING_VALUES = [None, "", "  ", "NULL", "null", "\\N", "N/A", "na"]


def _generate_staged_trips(rng):
    def maybe_null(value):
        return None if rng.random() < 0.12 else value

    rows = []
    for _ in range(700):
        start = parse_timestamp(rng.choice(EDGE_CASE_TIMESTAMPS)) + timedelta(
            seconds=rng.choice([0, 300, 600, 601, 900])
        )
        seconds = rng.choice([-300, 0, 1, 300, 300, 300, 600, 900, 3600, 86_400 * 40])
        row = {
            "tripduration": rng.choice(
                [None, None, None, 0, 2, 3, 361, 4095, 4096, 90_000]
            ),
            "starttime": maybe_null(start),
            "stoptime": maybe_null(start + timedelta(seconds=seconds)),
            "bikeid": maybe_null(
                rng.choice([-1, -1, 2**40, rng.randrange(12), rng.randrange(12)])
            ),
            "usertype": maybe_null(
                rng.choice(["Subscriber", "Customer", "customer", ""])
            ),
            "birth_year": rng.choice([None, 1900, 1985, 2025]),
            "gender": rng.choice([None, 0, 1, 2]),
            "ride_id": rng.choice([None, None, "R1", "", f"R{rng.randrange(60)}"]),
            "rideable_type": maybe_null(rng.choice(["classic_bike", "electric_bike"])),
        }
        for prefix in ("start", "end"):
            row[f"{prefix}_station_id"] = maybe_null(
                rng.choice([1, 1, 1, 2, rng.randrange(1, 30)])
            )
            row[f"{prefix}_station_name"] = maybe_null(rng.choice(STATION_NAMES))
            position = rng.choice(POSITIONS)
            row[f"{prefix}_station_latitude"], row[f"{prefix}_station_longitude"] = (
                position
            )
        rows.append(row)
    max_duration_trip = {
        "starttime": parse_timestamp("2025-05-05"),
        "start_station_id": 2**40,
        "tripduration": 2**63 - 1,
    }
    rows += rng.choices(rows, k=150) + [{}] * 3 + [max_duration_trip] * 2
    load_times = [
        "2025-01-03",
        "2025-03-31 23:59:59",
        "2025-04-01",
        "2025-07-01",
        "2026-02-01",
    ]
    return [
        row
        | {
            "source_file": rng.choice(["a.csv", "B.csv"]),
            "loaded_at": parse_timestamp(rng.choice(load_times)),
        }
        for row in rows
    ]


def _generate_stations(rng):
    positions = [
        *POSITIONS[:4],
        POSITIONS[3],
        (10.0, -179.999),
        (89.998, -150.0),
        (None, None),
    ]
    return [
        {
            "station_id": 1 + 6 * i,
            "station_name": rng.choice([None, *STATION_NAMES]),
            "lat": lat,
            "lon": lon,
        }
        for i, (lat, lon) in enumerate(positions)
    ]


def _generate_cell(rng, header, bad_share):
    column = COLUMN_BY_HEADER.get(header, header)
    field_type = next(suffix for suffix in VALID_CELLS if column.endswith(suffix))
    if rng.random() < 0.1:
        return rng.choice(MISSING_VALUES)
    is_invalid = field_type in INVALID_CELLS and rng.random() < bad_share
    padding = ["", "", "", " ", "\t", NO_BREAK_SPACE, EM_SPACE]
    text = rng.choice((INVALID_CELLS if is_invalid else VALID_CELLS)[field_type])
    return rng.choice(padding) + text + rng.choice(padding)


def _generate_raw_rows(rng, table, bad_share_by_source):
    return [
        {"source_file": source, "row_no": row_no}
        | {
            header: _generate_cell(rng, header, bad_share)
            for header in list(table.columns)[2:]
        }
        for source, bad_share in bad_share_by_source.items()
        for row_no in range(1, 41)
    ]


def _generate_csv(rng, headers, bad_share=0.0, **dialect):
    buffer = io.StringIO()
    rows = [
        [_generate_cell(rng, name.strip().lower(), bad_share) for name in headers]
        for _ in range(15)
    ]
    csv.writer(buffer, **dialect).writerows([headers, *rows])
    return buffer.getvalue().encode()


def drop_folder(rng) -> dict[str, bytes]:
    """Return file contents by path for every CSV and archive variant seen in a landing folder."""
    legacy_headers = [names[0] for names in HEADERS.values()][:15]
    current_headers = list(CURRENT_ROWS.columns)[2:]
    duplicate_csv = _generate_csv(rng, current_headers)
    uncompressed_zip = build_zip(
        ("hit.csv", b"bikeid\n12345\n"),
        ("whole.csv", duplicate_csv),
        method=zipfile.ZIP_STORED,
    )
    return {
        "legacy.csv": _generate_csv(rng, legacy_headers, lineterminator="\n"),
        "loose copy.csv": duplicate_csv,
        "2025/resent 100%/quoted.csv": b"\xef\xbb\xbf"
        + _generate_csv(rng, current_headers, quoting=csv.QUOTE_ALL),
        "shouting.csv": _generate_csv(
            rng, [f" {name.upper()} " for name in reversed(legacy_headers)]
        ),
        "two for one.csv": _generate_csv(
            rng, ["usertype", "bikeid", "member_casual", "bikeid"]
        ),
        "ragged.csv": b"\n\nbikeid,fare_zone,gender\n\n7\n8,A,1,surplus\n9\xff9,B,\n,,\n \n10,C,2",
        "unknown.csv": b"dock,faults\n1,2\n",
        "bad.csv": _generate_csv(rng, legacy_headers, bad_share=0.05),
        "header only.csv": b"ride_id,started_at",
        "blank.csv": b"\r\n\r\n",
        "no bytes.csv": b"",
        "upper.CSV": duplicate_csv,
        "notes.txt": b"not a trip file",
        "mixed.zip": build_zip(
            ("inner/", b""),
            ("inner/Süd.CSV", duplicate_csv),
            ("trips.csv", b"bikeid\n1\n"),
            ("trips.csv", _generate_csv(rng, legacy_headers)),
            ("bad.csv", b"gender\n1\n3\n"),
            ("nested.zip", build_zip(("deep.csv", duplicate_csv))),
        ),
        "2025/deeper.zip": build_zip(
            ("trips.csv", _generate_csv(rng, current_headers)), ("nothing.csv", b"")
        ),
        "checksum.zip": uncompressed_zip.replace(b"12345", b"54321"),
        "cut short.zip": build_zip(("trips.csv", duplicate_csv))[:-30],
        "no csv.zip": build_zip(("about.txt", b"hello")),
    }


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    files = file_rows(drop_folder(rng))
    return {
        "stg_trips": _generate_staged_trips(rng),
        "dim_station": _generate_stations(rng),
        "legacy_trip_rows": _generate_raw_rows(
            rng, LEGACY_ROWS, {"a": 0, "A": 0.01, "b": 0.5}
        ),
        "current_trip_rows": _generate_raw_rows(
            rng, CURRENT_ROWS, {"a": 0.03, "b": 0, "c": 0.4}
        ),
        "trip_files": [
            row | {"arrived_at": parse_timestamp(rng.choice(EDGE_CASE_TIMESTAMPS))}
            for row in files
        ],
    }


def write_tables(output_dir, rows_by_table) -> str:
    """Write all input tables as Parquet; tables missing from `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        arrow_table = to_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, dataset_path(str(output_dir), table))
    return str(output_dir)
