"""Tests for loading files and rows. The invalid values are synthetic."""

from datetime import date
from zipfile import ZIP_STORED

import pytest

from tests import plain_files
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    file_rows,
    frame,
    get_physical_plan,
    trip,
    build_zip,
)
from velolake.layouts import TRIP_COLUMNS
from velolake.operators.queries import load_audit
from velolake.operators.repeats import merge_by_ride_id
from velolake.plans import queries
from velolake.plans.gold import update_gold
from velolake.plans.load import (
    LOAD_LOG,
    QUARANTINE,
    LoadRules,
    load_files,
    load_rows,
    load_sources_idempotently,
    find_new_files,
)
from velolake.plans.repair import (
    dedupe_staging,
    reset_failed_files,
    merge_delivery,
    salvage_sources,
    undo_load,
)
from velolake.sources.datasets import (
    CURRENT_ROWS,
    LEGACY_ROWS,
    TRIP_FILES,
    read_files,
    read_trips,
    create_seeded_warehouse,
)
from velolake.tables import DAILY_FACT, STAGING, STATIONS, year_slice_table

RULES = LoadRules(load_year=2025)
FILES = {
    "good.csv": b"bikeid\n1\n",
    "both.zip": build_zip(
        ("good.csv", b"bikeid\n2\n"), ("bad.csv", b"bikeid,gender\n3,1\n4, 7\n")
    ),
    "broken.zip": b"PK",
    "empty.csv": b"bikeid\n",
}


def get_staged_bike_ids(warehouse):
    return sorted(row.bikeid for row in warehouse.read(STAGING).collect())


def test_stages_only_rows_from_valid_sources(spark, data_dir):
    expected = (
        plain_files.connect_duckdb_with_loaded_files(data_dir)
        .sql("FROM loaded")
        .fetchall()
    )
    assert_same_rows(queries.load_trip_files(spark, data_dir), expected)


def test_invalid_row_quarantines_its_source_and_all_sources_are_logged(
    spark, warehouse
):
    load_files(warehouse, frame(spark, TRIP_FILES, file_rows(FILES)), RULES)
    assert get_staged_bike_ids(warehouse) == [1, 2]
    assert_same_rows(
        warehouse.read(QUARANTINE).select(
            "source_file", "rejection", "faults", "raw_gender"
        ),
        [
            ("both.zip::bad.csv", "source_rejected", None, "1"),
            ("both.zip::bad.csv", "invalid_cells", [("gender", "range")], " 7"),
        ],
    )
    assert_same_rows(
        warehouse.read(LOAD_LOG).select("source_file", "status", "rows_loaded"),
        [
            ("good.csv", "loaded", 1),
            ("both.zip::good.csv", "loaded", 1),
            ("both.zip::bad.csv", "rejected", 0),
            ("broken.zip", "unreadable", 0),
            ("empty.csv", "empty", 0),
        ],
    )


def test_load_tracks_files_by_path_and_supports_row_level_rejection(spark, warehouse):
    rules = LoadRules(load_year=2025, reject="row")
    load_files(warehouse, frame(spark, TRIP_FILES, file_rows(FILES)), rules)
    files_with_copy = FILES | {"copy.csv": FILES["good.csv"]}
    load_files(warehouse, frame(spark, TRIP_FILES, file_rows(files_with_copy)), rules)
    assert get_staged_bike_ids(warehouse) == [1, 1, 2, 3]
    assert_same_rows(warehouse.read(QUARANTINE).select("raw_bikeid"), [("4",)])
    second_run_df = warehouse.read(LOAD_LOG).filter("run_no = 2")
    assert_same_rows(second_run_df.select("source_file"), [("copy.csv",)])


def test_corrected_file_loads_after_failed_files_are_reset(spark, warehouse):
    load_files(warehouse, frame(spark, TRIP_FILES, file_rows(FILES)), RULES)
    assert_same_rows(reset_failed_files(warehouse), [("broken.zip",), ("empty.csv",)])
    corrected_files = FILES | {"broken.zip": build_zip(("a.csv", b"bikeid\n5\n"))}
    load_files(warehouse, frame(spark, TRIP_FILES, file_rows(corrected_files)), RULES)
    assert get_staged_bike_ids(warehouse) == [1, 2, 5]


def test_load_rejects_birth_year_after_load_year_and_sets_loaded_at(spark, warehouse):
    rows = [
        {"source_file": year, "row_no": 1, "birth_year": year}
        for year in ("2030", "2031")
    ]
    rules = LoadRules(load_year=2030, loaded_at=parse_timestamp("2030-06-01"))
    load_rows(warehouse, frame(spark, LEGACY_ROWS, rows), rules)
    staged_df = warehouse.read(STAGING).select("birth_year", "loaded_at")
    assert_same_rows(staged_df, [(2030, parse_timestamp("2030-06-01"))])
    assert_same_rows(warehouse.read(QUARANTINE).select("raw_birth_year"), [("2031",)])


def test_unknown_reject_scope_raises():
    with pytest.raises(ValueError, match="reject"):
        LoadRules(reject="file")


def test_dedupe_is_idempotent(spark, awkward_dir):
    warehouse = create_seeded_warehouse(spark, awkward_dir, STAGING)
    deduped_df = dedupe_staging(warehouse).drop("copies")
    assert dedupe_staging(warehouse).filter("copies > 1").isEmpty()
    assert_same_rows(warehouse.read(STAGING), deduped_df)


def test_merge_is_idempotent_for_staged_trips(spark, warehouse):
    with warehouse.draft() as draft:
        existing = [trip(ride_id="A"), trip(ride_id="A"), trip(ride_id="B"), trip()]
        draft.append(STAGING, frame(spark, STAGING, existing))
    updates = [("A", "4"), ("A", "5"), ("B", "-1"), ("C", "6"), ("NULL", "7")]
    rows = [
        {
            "source_file": "new.csv",
            "row_no": i,
            "ride_id": ride_id,
            "end_station_id": station_id,
        }
        for i, (ride_id, station_id) in enumerate(updates, 1)
    ]
    merge_delivery(warehouse, frame(spark, CURRENT_ROWS, rows), RULES)
    merged_df = warehouse.read(STAGING).select(*TRIP_COLUMNS)
    assert_same_rows(
        merged_df.select("ride_id", "end_station_id"),
        [("A", 5), ("B", None), ("C", 6), (None, None)],
    )
    assert_same_rows(
        warehouse.read(QUARANTINE).select("raw_ride_id", "rejection"),
        [("B", "invalid_cells"), ("NULL", "no_ride_id")],
    )
    merge_delivery(warehouse, frame(spark, CURRENT_ROWS, rows), RULES)
    assert_same_rows(warehouse.read(STAGING).select(*TRIP_COLUMNS), merged_df)


def test_merge_rewrites_only_affected_month_partitions(spark, warehouse):
    existing = [
        trip(f"2025-0{month}-05", ride_id=ride_id)
        for month, ride_id in [(1, "A"), (1, "B"), (3, "C")]
    ]
    with warehouse.draft() as draft:
        draft.append(STAGING, frame(spark, STAGING, existing))
    march_files = warehouse.read(STAGING, [202503]).inputFiles()
    update = {
        "source_file": "new.csv",
        "row_no": 1,
        "ride_id": "A",
        "started_at": "2025-02-05",
    }
    merged_df = merge_delivery(warehouse, frame(spark, CURRENT_ROWS, [update]), RULES)
    assert_same_rows(
        merged_df.selectExpr("ride_id", "month(starttime)", "action"),
        [("A", 2, "replaced"), ("B", 1, "kept"), ("C", 3, "kept")],
    )
    assert_same_rows(warehouse.read(STAGING), merged_df.drop("action"))
    assert warehouse.read(STAGING, [202503]).inputFiles() == march_files


def test_salvage_recovers_sources_within_invalid_row_threshold(spark, data_dir):
    expected = plain_files.connect_duckdb_with_loaded_files(data_dir).sql(
        """SELECT source_file, IF(is_salvaged, 'salvaged', 'rejected'), total, invalid,
               IF(is_salvaged, total - invalid, 0), IF(is_salvaged, invalid, total)
           FROM (SELECT source_file, count(*) AS total, count(*) FILTER (NOT is_valid) AS invalid,
                     10 * invalid <= total AS is_salvaged
                 FROM file_rows GROUP BY source_file HAVING invalid > 0)"""
    )
    assert_same_rows(
        queries.salvage_rejected_sources(spark, data_dir), expected.fetchall()
    )


def test_salvaged_rows_are_cast_and_staged_only_once(spark, warehouse):
    load_files(warehouse, frame(spark, TRIP_FILES, file_rows(FILES)), RULES)
    salvage_sources(warehouse, RULES, max_invalid_share=0.4)
    assert get_staged_bike_ids(warehouse) == [1, 2]
    for _ in range(2):
        salvage_sources(warehouse, RULES, max_invalid_share=0.5)
        assert get_staged_bike_ids(warehouse) == [1, 2, 3]
    assert_same_rows(warehouse.read(QUARANTINE).select("raw_bikeid"), [("4",)])
    assert_same_rows(warehouse.read(LOAD_LOG).selectExpr("sum(rows_loaded)"), [(3,)])


@pytest.mark.parametrize("loaded_at", [None, parse_timestamp("2025-06-01")])
def test_retried_file_is_quarantined_and_salvaged_once(spark, warehouse, loaded_at):
    rules = LoadRules(2025, loaded_at=loaded_at)
    files_df = frame(
        spark, TRIP_FILES, file_rows({"a.csv": b"gender\n9\n" + b"1\n" * 19})
    )
    load_files(warehouse, files_df, rules)
    reset_failed_files(warehouse)
    load_files(warehouse, files_df, rules)
    salvage_sources(warehouse, rules)
    assert [warehouse.read(table).count() for table in (STAGING, QUARANTINE)] == [19, 1]


def test_reload_skips_loaded_sources_and_replaces_quarantined_sources(spark, warehouse):
    def load_batch(run_no, **genders):
        rows = [
            {"source_file": name, "row_no": 1, "gender": gender}
            for name, gender in genders.items()
        ]
        load_sources_idempotently(
            warehouse, frame(spark, LEGACY_ROWS, rows), RULES, run_no
        )

    load_batch(1, fine="0", mended="7", worse="8", absent="6")
    for _ in range(2):
        load_batch(2, fine="1", mended="2", worse="9")
        staged_df = warehouse.read(STAGING)
        quarantined_df = warehouse.read(QUARANTINE)
        assert_same_rows(
            staged_df.select("source_file", "gender"), [("fine", 0), ("mended", 2)]
        )
        assert_same_rows(quarantined_df.select("raw_gender"), "69")


def test_find_new_files_does_not_shuffle_file_contents(spark, warehouse, tiny_dir):
    load_files(warehouse, frame(spark, TRIP_FILES, file_rows(FILES)), RULES)
    plan = get_physical_plan(
        find_new_files(warehouse.latest(), read_files(spark, tiny_dir))
    )
    assert "hashpartitioning" not in plan and LOAD_LOG.name not in plan


def test_merge_scans_existing_rows_once(spark, tiny_dir):
    updates_df = frame(spark, STAGING, [trip(ride_id="A")])
    merged_df = merge_by_ride_id(
        read_trips(spark, tiny_dir), updates_df, updates_df.select("ride_id")
    )
    assert get_physical_plan(merged_df).count("FileScan") == 1


def test_load_log_records_nulled_value_counts_and_failure_causes(spark, warehouse):
    header = b"started_at,start_station_id,gender\n"
    lossy_csv = header + b"1/2/2025 8:01,WQ0016,female\n2025-02-30, N/A ,1.5\n"
    uncompressed_zip = build_zip(("hit.csv", lossy_csv), method=ZIP_STORED)
    files = {
        "lossy.csv": lossy_csv,
        "refused.csv": lossy_csv + b",inf,3\n,,4\n",
        "damaged.zip": uncompressed_zip.replace(b"WQ0016", b"WQ0061"),
        "cut.zip": uncompressed_zip[:40],
    }
    load_files(warehouse, frame(spark, TRIP_FILES, file_rows(files)), RULES)
    columns = [
        "file_path",
        "lost_times",
        "lost_station_ids",
        "lost_other",
        "cause",
        "error_text",
    ]
    rejection_message = "Refused cells: 1 in start_station_id, 2 in gender"
    assert_same_rows(
        warehouse.read(LOAD_LOG).select(columns),
        [
            ("lossy.csv", 2, 1, 1, None, None),
            ("refused.csv", 2, 1, 1, "invalid_cell", rejection_message),
            (
                "damaged.zip",
                0,
                0,
                0,
                "damaged",
                "BadZipFile: Bad CRC-32 for file 'hit.csv'",
            ),
            ("cut.zip", 0, 0, 0, "bad_archive", "BadZipFile: File is not a zip file"),
        ],
    )


def test_logged_nulled_value_counts_match_reference_per_source(spark, data_dir):
    reference = plain_files.connect_duckdb_with_loaded_files(data_dir).sql(
        """SELECT source_file, count(*) FILTER (column_name LIKE 'st%time' AND moment IS NULL),
               count(*) FILTER (column_name LIKE '%station_id' AND whole IS NULL),
               count(*) FILTER (column_name IN ('bikeid', 'birth_year', 'gender') AND whole IS NULL)
           FROM parsed_file_cells WHERE txt IS NOT NULL AND reason IS NULL GROUP BY ALL"""
    )
    nulled_counts = {source: counts for source, *counts in reference.fetchall()}
    expected = [
        (
            source,
            status,
            *nulled_counts.get(source, (0, 0, 0)),
            *[status in ("rejected", "unreadable")] * 2,
        )
        for source, status, *_ in load_audit(spark, data_dir).collect()
    ]
    log_df = queries.log_load_losses(spark, data_dir)
    not_null_flags = {
        name: log_df[name].isNotNull() for name in ("cause", "error_text")
    }
    assert_same_rows(log_df.withColumns(not_null_flags), expected)


def test_undo_load_rolls_back_gold_and_skips_files_until_reset(spark, warehouse):
    def run_load(loaded_at, files):
        load_files(
            warehouse,
            frame(spark, TRIP_FILES, file_rows(files)),
            LoadRules(loaded_at=loaded_at),
        )
        update_gold(warehouse, 2025)

    def get_row_counts():
        tables = (STAGING, year_slice_table(2025), DAILY_FACT, STATIONS)
        return [warehouse.read(table).count() for table in tables]

    header = b"started_at,start_station_id\n"
    files_to_undo = {"b.csv": header + b"2025-02-05,8\n"}
    run_load(
        parse_timestamp("2025-03-01 23:59:59"), {"a.csv": header + b"2025-01-05,7\n"}
    )
    base_release = warehouse.latest()
    run_load(parse_timestamp("2025-03-02"), files_to_undo)
    undo_load(warehouse, date(2025, 3, 2), 2025)
    undo_release = warehouse.latest()
    assert get_row_counts() == [1, 1, 1, 2]
    assert all(
        undo_release.parts(table) == base_release.parts(table)
        for table in (STAGING, DAILY_FACT)
    )

    undo_load(warehouse, date(2025, 3, 2), 2025)
    run_load(parse_timestamp("2025-03-03"), files_to_undo)
    assert warehouse.latest().number == undo_release.number
    reset_failed_files(warehouse)
    run_load(parse_timestamp("2025-03-04"), files_to_undo)
    assert get_row_counts() == [2, 2, 2, 2]
