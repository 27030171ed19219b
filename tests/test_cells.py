"""Boundary value tests for cell parsing and validation. All edge-case and malformed inputs are synthetic."""

import pytest

from tests.awkward_data import EM_SPACE, NO_BREAK_SPACE
from tests.support import parse_timestamp, frame, collect_records, trip
from velolake.functions.measures import rounded_mean
from velolake.operators.normalize import derive_durations, normalize_trips
from velolake.operators.validate import validate_trips
from velolake.tables import STAGING, Table

OVERFLOW_DIGITS = "9" * 20

# Test cases by column: (raw text, expected parsed value, expected validation error or None).
CASES = {
    "ride_id": [
        *(
            (text, None, None)
            for text in ["NULL", "null", "\\N", "N/A", " na ", "", "  ", None]
        ),
        *((text, text, None) for text in ["Null", "NA", "nan", "a  b", "~é"]),
        ("\t x ", "x", None),
        (f"{EM_SPACE}é{NO_BREAK_SPACE}\r\n", "é", None),
    ],
    "start_station_id": [
        *((text, 123, None) for text in ["123", "123.0", "+123", "00123", "123."]),
        *((text, 123, None) for text in ["1.23e2", "1_23"]),
        ("6926.99", 6926, None),
        ("2147483647.9", 2147483647, None),
        *(
            (text, None, None)
            for text in ["JC115", "0x10", "12d", "nan", "1__0", "_1", "1e", "."]
        ),
        *((text, 0, "range") for text in ["0", "-0.5", ".5", "1e-999999999"]),
        ("-2147483648", -2147483648, "range"),
        ("3000000000", 3_000_000_000, "type"),
        *((text, None, "type") for text in ["inf", "-Infinity", "1e19", "1e999999999"]),
    ],
    "bikeid": [
        ("-7.9", -7, None),
        ("9223372036854775807", 2**63 - 1, None),
        ("-9223372036854775808.5", -(2**63), None),
        ("9223372036854775808", None, "type"),
        *(
            (text.format(OVERFLOW_DIGITS), 0, None)
            for text in ["0.{}", " 0.{}", "-.{}", "+0.{}", "9.{}e-1"]
        ),
        *(
            (text.format(OVERFLOW_DIGITS), 41, None)
            for text in ["41.{}", "\t41.{} ", "0.41{}E+2"]
        ),
        (f"4_1{OVERFLOW_DIGITS}e-20", 41, None),
        (f"-41.{OVERFLOW_DIGITS}", -41, None),
        (f"+9223372036854775807.{OVERFLOW_DIGITS}", 2**63 - 1, None),
        ("0.000000000000000000000000000000000000000012e45", 12_000, None),
    ],
    "birth_year": [
        ("1899", 1899, "range"),
        ("1900", 1900, None),
        ("2025.5", 2025, None),
        ("2026", 2026, "range"),
        ("3000000000", None, "type"),
    ],
    "gender": [
        ("2", 2, None),
        ("-0.5", 0, None),
        ("3", 3, "range"),
        ("female", None, None),
    ],
    "tripduration": [
        ("680", 680, None),
        ("+0", 0, None),
        ("-5", -5, "range"),
        *((text, None, "type") for text in ["680.0", "1e3", "12 min", "NA", "9" * 20]),
    ],
    "start_station_latitude": [
        ("-90", -90.0, None),
        ("4.46e+1", 44.6, None),
        ("90.000001", 90.000001, "range"),
        *((text, None, "range") for text in ["NaN", "-inf", "+Infinity", "1e999"]),
        *((text, None, "type") for text in ["abc", "NA", "-38,41", "44.6d", "4_4"]),
    ],
    "starttime": [
        ("2025-01-01 00:00:01.9996", parse_timestamp("2025-01-01 00:00:01"), None),
        ("2025-01-01T10:00:00Z", parse_timestamp("2025-01-01 10:00"), None),
        ("2025-01-01 10:00:00-0500", parse_timestamp("2025-01-01 10:00"), None),
        ("2025-01-01 10:11+05:00", parse_timestamp("2025-01-01 10:11"), None),
        ("2025-01-01T10", parse_timestamp("2025-01-01 10:00"), None),
        ("2024-02-29", parse_timestamp("2024-02-29"), None),
        ("2025-03-09 02:30:00", parse_timestamp("2025-03-09 02:30"), None),
        *(
            (text, None, None)
            for text in ["1/1/2015 0:01", "2025", "2025-01", "2025-1-1 1:2:3"]
        ),
        *(
            (text, None, None)
            for text in ["2025-02-29", "2025-01-01 24:00", "0000-01-01"]
        ),
        ("2025-01-01 23:59:60", None, None),
    ],
    "usertype": [
        *(
            (text, "Subscriber", None)
            for text in ["member", "SUBSCRIBER", " Annual Member"]
        ),
        *(
            (text, "Customer", None)
            for text in ["casual", "Customer", "One Day", "day pass"]
        ),
        ("NA", "Na", None),
        ("N/A", None, None),
        ("annual  member", "Annual  Member", None),
        ("o'neil day-pass2x", "O'Neil Day-Pass2X", None),
        ("ÉTUDIANT", "Étudiant", None),
    ],
}


@pytest.mark.parametrize("column", CASES)
def test_cells_are_parsed_and_validated(spark, column):
    raw_rows = [{column: text} for text, _, _ in CASES[column]]
    raw_df = frame(spark, Table("cells", {column: "string"}), raw_rows)
    validated_df = validate_trips(raw_df, load_year=2025)
    actual_df = validated_df.selectExpr(
        f"raw_{column}", column, f"try_element_at(faults, '{column}')"
    )
    assert [tuple(row.values()) for row in collect_records(actual_df)] == CASES[column]


def test_csv_headers_map_to_columns_and_last_alias_takes_precedence(spark):
    raw_df = spark.sql(
        "SELECT 7 AS line, 'member' AS usertype, '5' AS `Start Station ID`, '' AS member_casual"
    )
    (row,) = collect_records(normalize_trips(raw_df))
    assert (row["line"], row["start_station_id"], row["usertype"]) == (7, 5, None)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ("array(1, 2)", 2),
        ("array(2, 3)", 3),
        ("array(2, NULL)", 2),
        ("array(NULL)", None),
        ("array_repeat(1, 49999) || array_repeat(0, 50001)", 0),
        (f"array({2**63 - 1}, {2**63 - 2})", 2**63 - 1),
    ],
)
def test_mean_is_exact_and_rounded_half_up(spark, values, expected):
    df = spark.sql(f"SELECT explode(CAST({values} AS ARRAY<BIGINT>)) AS value")
    assert df.agg(rounded_mean("value")).first()[0] == expected


def test_duration_derivation_uses_wall_clock_time_and_is_idempotent(spark):
    rows = [
        trip("2025-03-09 01:59:00", "2025-03-09 03:00:40"),
        trip("2025-01-01 10:00:00", "2025-01-01 10:00:00"),
        trip("2025-01-01 10:00:00", "2025-01-01 11:00:00", tripduration=0),
    ]
    derived_df = derive_durations(frame(spark, STAGING, rows))
    actual = [
        (row["tripduration"], row["derived"]) for row in collect_records(derived_df)
    ]
    assert actual == [(3700, True), (None, False), (0, False)]
    assert [
        row["tripduration"] for row in collect_records(derive_durations(derived_df))
    ] == [3700, None, 0]
