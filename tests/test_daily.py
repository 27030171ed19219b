import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from tests import plain_files
from tests.support import assert_same_rows, file_rows, frame, write_files, build_zip
from velolake.definitions import load_sql_definition
from velolake.plans import daily, queries
from velolake.plans.load import LOAD_LOG, LoadRules, land_new_files
from velolake.sources.datasets import TRIP_FILES
from velolake.sources.drop_folder import list_drop_folder
from velolake.sources.warehouse import Warehouse
from velolake.tables import DAILY_FACT, STAGING, year_slice_table

SINGLE_TRIP_CSV = b"started_at,start_station_id\n2025-01-05 08:00,7\n"


def test_daily_job_builds_fact_from_existing_and_new_trips(spark, data_dir):
    connection = plain_files.connect_duckdb_with_loaded_files(data_dir)
    connection.sql(
        "CREATE TABLE everything AS FROM stg_trips UNION ALL BY NAME FROM loaded"
    )
    expected = connection.sql(
        "WITH stg_trips AS (FROM everything) SELECT fact.*, station_name"
        f" FROM ({load_sql_definition('velolake.plans', 'build_daily_fact')}) fact"
        f" JOIN ({load_sql_definition('velolake.plans', 'upsert_station_dim')}) USING (station_id)"
    )
    assert_same_rows(queries.daily_run(spark, data_dir), expected.fetchall())


@pytest.mark.parametrize("failing_table", ["landing", "load_log", DAILY_FACT.name])
def test_restart_after_step_failure_does_not_duplicate_rows(
    spark, warehouse, monkeypatch, failing_table
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    class FailingWarehouse(Warehouse):
        def write_parts(self, table, df):
            if table.name == failing_table:
                raise OSError("disk full")
            return super().write_parts(table, df)

    def run_job(target_warehouse):
        files = file_rows(
            {"a.csv": SINGLE_TRIP_CSV, "b.zip": build_zip(("a.csv", SINGLE_TRIP_CSV))}
        )
        daily.run_daily(
            target_warehouse, frame(spark, TRIP_FILES, files), LoadRules(2025), 2025, 0
        )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        if failing_table == "landing":
            patch.setattr(daily, "land_new_files", raise_disk_full)
        run_job(FailingWarehouse(spark, warehouse.folder.uri))
    run_job(warehouse)
    assert_same_rows(
        warehouse.read(STAGING).select("source_file"), [("a.csv",), ("b.zip::a.csv",)]
    )
    assert_same_rows(
        warehouse.read(DAILY_FACT).select("station_id", "trips_started"), [(7, 2)]
    )


def test_large_zip_member_is_split_across_partitions(spark, warehouse):
    rng = random.Random(1)
    csv_text = "ride_id\n" + "".join(
        f"{rng.getrandbits(512):x}\n" for _ in range(150_000)
    )
    files = file_rows({"big.zip": build_zip(("big.csv", csv_text))})
    with land_new_files(
        warehouse.latest(), frame(spark, TRIP_FILES, files)
    ) as landed_df:
        assert landed_df.select(spark_partition_id()).distinct().count() > 2


def test_daily_job_processes_entire_drop_folder_and_cleans_up_landing_files(
    spark, warehouse, tmp_path, monkeypatch
):
    landed_files = []
    original_load_blocks = daily.load_blocks

    def spy_load_blocks(draft, landed_df, *args):
        landed_files.extend(landed_df.inputFiles())
        original_load_blocks(draft, landed_df, *args)

    monkeypatch.setattr(daily, "load_blocks", spy_load_blocks)
    trip_files = dict.fromkeys(["a.csv", "_b.csv", "_resent/c.csv"], SINGLE_TRIP_CSV)
    drop = write_files(
        tmp_path / "drop", trip_files | {"empty.csv": b"", "empty.zip": b""}
    )
    daily.run_daily(warehouse, list_drop_folder(spark, drop), LoadRules(2025), 2025, 0)
    statuses = dict.fromkeys(trip_files, "loaded") | {
        "empty.csv": "empty",
        "empty.zip": "unreadable",
    }
    assert_same_rows(
        warehouse.read(LOAD_LOG).select("file_path", "status"), statuses.items()
    )
    assert_same_rows(warehouse.read(STAGING).select("source_file"), zip(trip_files))
    landing_paths = [Path(uri.removeprefix("file://")) for uri in landed_files]
    assert landing_paths and not any(path.exists() for path in landing_paths)


def test_incremental_load_matches_full_load_and_rewrites_only_affected_months(
    spark, data_dir
):
    connection = plain_files.connect_duckdb_with_loaded_files(data_dir)
    connection.sql(
        """CREATE TABLE everything AS SELECT *, false AS is_new FROM stg_trips UNION ALL BY NAME
           SELECT loaded.*, arrived_at >= '2026-02-01' AS is_new
           FROM loaded JOIN trip_files ON file_path = split_part(source_file, '::', 1)"""
    )
    fact_sql = load_sql_definition("velolake.plans", "build_daily_fact")
    expected = connection.sql(f"""WITH stg_trips AS (FROM everything)
            SELECT fact.*, station_name, lat, lon,
                if(year(trip_date) = 2025, fact.trips_started, 0), earlier.trips_started,
                EXISTS (FROM everything WHERE is_new AND last_day(starttime) = last_day(trip_date))
            FROM ({fact_sql}) fact
            JOIN ({load_sql_definition("velolake.plans", "upsert_station_dim")}) USING (station_id)
            LEFT JOIN (WITH stg_trips AS (FROM everything WHERE NOT is_new) {fact_sql}) earlier
                USING (trip_date, station_id)""")
    assert_same_rows(
        queries.update_gold_after_load(spark, data_dir), expected.fetchall()
    )


def test_unchanged_partitions_are_reused_and_noop_run_publishes_nothing(
    spark, warehouse
):
    def run_job(files):
        files_df = frame(spark, TRIP_FILES, file_rows(files))
        daily.run_daily(warehouse, files_df, LoadRules(2025), 2025, 0)
        return warehouse.latest()

    all_files = {
        "a.csv": SINGLE_TRIP_CSV,
        "b.csv": SINGLE_TRIP_CSV.replace(b"-01-", b"-02-"),
        "notes.txt": b"",
    }
    first_release = run_job({"a.csv": SINGLE_TRIP_CSV})
    second_release = run_job(all_files)
    for table in (DAILY_FACT, year_slice_table(2025)):
        assert first_release.parts(table).items() < second_release.parts(table).items()
    assert run_job(all_files).number == second_release.number


def test_step_is_retried_once_and_second_failure_aborts_run():
    calls = []

    def make_step(name, failures):
        def run():
            calls.append(name)
            if calls.count(name) <= failures:
                raise OSError(name)

        return run

    steps = {
        name: make_step(name, failures)
        for name, failures in [("a", 1), ("b", 2), ("c", 0)]
    }
    with pytest.raises(OSError, match="b"):
        daily.run_steps(steps, retry_delay_sec=0)
    assert calls == ["a", "a", "b", "b"]
