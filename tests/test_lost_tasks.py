"""Check that retries are idempotent when a task fails after processing, as on executor loss."""

from pyspark import TaskContext

from tests.support import assert_same_rows, file_rows, frame, build_zip
from velolake.plans.daily import run_daily
from velolake.plans.load import LoadRules
from velolake.sources.archives import extract_archives
from velolake.sources.datasets import TRIP_FILES
from velolake.tables import DAILY_FACT

SINGLE_TRIP_CSV = b"started_at,start_station_id\n2025-01-05 08:00,7\n"


def create_files_with_task_failure(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure that is made up for the test")

    archives = {f"{i}.zip": build_zip(("trips.csv", SINGLE_TRIP_CSV)) for i in range(3)}
    files_df = frame(spark, TRIP_FILES, file_rows(archives))
    return files_df.mapInArrow(fail_first_attempt, TRIP_FILES.schema)


def test_daily_job_counts_each_trip_once_after_task_retry(spark, warehouse):
    run_daily(
        warehouse,
        create_files_with_task_failure(spark),
        LoadRules(2025),
        2025,
        retry_delay_sec=0,
    )
    assert_same_rows(warehouse.read(DAILY_FACT).select("trips_started"), [(3,)])


def test_extracts_each_entry_once_after_task_retry(spark, tmp_path):
    manifest_df = extract_archives(create_files_with_task_failure(spark), str(tmp_path))
    assert_same_rows(manifest_df.select("status"), [("extracted",)] * 3)
    assert [path.read_bytes() for path in tmp_path.rglob("*.csv")] == [
        SINGLE_TRIP_CSV
    ] * 3
