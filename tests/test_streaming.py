"""Test that streaming jobs handle late data, restarts and replayed micro-batches."""

from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    to_arrow_table,
    assert_same_rows,
    parse_timestamp,
    frame,
    trip,
    write_files,
    build_zip,
)
from velolake.layouts import TRIP_COLUMNS
from velolake.plans.load import QUARANTINE, LoadRules
from velolake.plans.reports import staged_sources
from velolake.sources.folder import Folder
from velolake.streaming import trips as jobs
from velolake.streaming.files import watch_drop_folder
from velolake.streaming.sink import Sink
from velolake.tables import DAILY_FACT, STAGING, STATIONS

NEWER_TRIP = trip(
    "2025-03-09 02:30",
    "2025-03-09 02:40",
    origin=1,
    goal=2,
    bikeid=7,
    tripduration=2,
    usertype="Customer",
    start_station_name="Ash",
    loaded_at=parse_timestamp("2025-05-01"),
)
OLDER_TRIP = trip(
    "2025-03-09 02:29:59",
    origin=1,
    bikeid=7,
    tripduration=5,
    start_station_name="Zinc",
    start_station_latitude=44.0,
    loaded_at=parse_timestamp("2025-04-01"),
)
LATE_TRIP = trip("2025-03-09 00:10", origin=2, bikeid=8)
FEBRUARY_TRIP = trip(
    "2025-02-01 00:00", origin=1, loaded_at=parse_timestamp("2025-04-01")
)
MICRO_BATCHES = [
    [NEWER_TRIP, FEBRUARY_TRIP, trip()],
    [OLDER_TRIP, NEWER_TRIP, OLDER_TRIP],
    [LATE_TRIP, trip()],
]

EXPECTED_BY_JOB = {
    jobs.maintain_daily_fact: (
        DAILY_FACT,
        [
            (date(2025, 2, 1), 1, 1, 0, None),
            (date(2025, 3, 9), 1, 4, 0, 4),
            (date(2025, 3, 9), 2, 1, 2, None),
        ],
    ),
    jobs.maintain_bike_register: (
        jobs.BIKE_REGISTER,
        [
            (
                7,
                4,
                14,
                OLDER_TRIP["starttime"],
                NEWER_TRIP["starttime"],
                NEWER_TRIP["stoptime"],
                2,
            ),
            (8, 1, 0, LATE_TRIP["starttime"], LATE_TRIP["starttime"], None, None),
        ],
    ),
    jobs.maintain_stations: (
        jobs.LIVE_STATIONS,
        [
            (1, "Ash", 44.0, -38.0, parse_timestamp("2025-05-01")),
            (2, None, None, None, parse_timestamp("2026-01-01")),
            (3, "Retired", None, None, None),
        ],
    ),
    jobs.maintain_sliding_departures: (
        jobs.SLIDING_DEPARTURES,
        [
            (
                1,
                parse_timestamp("2025-01-31 23:30"),
                parse_timestamp("2025-02-01 00:30"),
                1,
                0,
            ),
            (
                1,
                parse_timestamp("2025-02-01 00:00"),
                parse_timestamp("2025-02-01 01:00"),
                1,
                0,
            ),
            (
                1,
                parse_timestamp("2025-03-09 01:30"),
                parse_timestamp("2025-03-09 02:30"),
                2,
                0,
            ),
            (
                1,
                parse_timestamp("2025-03-09 02:00"),
                parse_timestamp("2025-03-09 03:00"),
                4,
                2,
            ),
            (
                1,
                parse_timestamp("2025-03-09 02:30"),
                parse_timestamp("2025-03-09 03:30"),
                2,
                2,
            ),
            (
                2,
                parse_timestamp("2025-03-08 23:30"),
                parse_timestamp("2025-03-09 00:30"),
                1,
                0,
            ),
            (
                2,
                parse_timestamp("2025-03-09 00:00"),
                parse_timestamp("2025-03-09 01:00"),
                1,
                0,
            ),
        ],
    ),
    jobs.maintain_distinct_trips: (
        jobs.DISTINCT_TRIPS,
        [
            [row.get(name) for name in TRIP_COLUMNS]
            for row in (NEWER_TRIP, OLDER_TRIP, LATE_TRIP, FEBRUARY_TRIP, {})
        ],
    ),
}


@pytest.fixture
def crash_after_publishing(monkeypatch):
    """Return a runner that fails a stream between publishing a batch and its checkpoint commit."""
    publish = Folder.create_text

    def publish_then_fail(*args):
        publish(*args)
        raise OSError("power cut")

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "create_text", publish_then_fail)
            start_query().awaitTermination()

    return run


@pytest.mark.parametrize("job", EXPECTED_BY_JOB)
def test_trip_stream_produces_expected_rows_after_crash_recovery(
    spark, warehouse, tmp_path, crash_after_publishing, job
):
    def write_batch(rows):
        pq.write_table(
            to_arrow_table(STAGING, rows), input_dir / f"{uuid4().hex}.parquet"
        )

    def start_query():
        return job(jobs.read_trip_stream(spark, str(input_dir)), Sink(warehouse))

    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    stations = [
        dict(zip(STATIONS.columns, row))
        for row in [(1, "Old", 50.0, -38.0), (3, "Retired")]
    ]
    with warehouse.draft() as draft:
        draft.append(STATIONS, frame(spark, STATIONS, stations))

    write_batch(MICRO_BATCHES[0])
    start_query().awaitTermination()
    write_batch(MICRO_BATCHES[1])
    crash_after_publishing(start_query)
    write_batch(MICRO_BATCHES[2])
    start_query().awaitTermination()

    table, expected = EXPECTED_BY_JOB[job]
    assert_same_rows(warehouse.read(table), expected)


def test_state_partitions_apply_to_stream_without_changing_session(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "feed")
    original = spark.conf.get("spark.sql.shuffle.partitions")
    frame(spark, STAGING, [NEWER_TRIP]).write.parquet(input_dir)
    sink = Sink(warehouse, state_partitions=3)
    query = jobs.maintain_bike_register(jobs.read_trip_stream(spark, input_dir), sink)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == original


def test_new_files_are_loaded_exactly_once(
    spark, warehouse, tmp_path, crash_after_publishing
):
    def start_query():
        return watch_drop_folder(
            str(tmp_path / "drop"), Sink(warehouse), LoadRules(2025)
        )

    # The invalid gender value is synthetic test data.
    valid_csv = b"bikeid\n1\n1\n"
    invalid_csv = b"gender\n9\n"
    write_files(tmp_path / "drop", {"a.csv": valid_csv})
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    start_query().awaitTermination()
    assert set(checkpoint_dir.glob("*/*")) == existing_checkpoints
    write_files(
        tmp_path / "drop",
        {"_ folder/b.zip": build_zip(("a.csv", valid_csv), ("bad.csv", invalid_csv))},
    )
    crash_after_publishing(start_query)
    start_query().awaitTermination()
    start_query().awaitTermination()

    loaded_df = staged_sources(warehouse.latest()).select(
        "source_file", "run_no", "rows_loaded"
    )
    assert_same_rows(loaded_df, [("a.csv", 1, 2), ("_ folder/b.zip::a.csv", 2, 2)])
    assert warehouse.read(QUARANTINE).count() == 1


@pytest.mark.parametrize("folder", ["", STAGING.name])
def test_read_trip_stream_rejects_warehouse_paths(spark, warehouse, folder):
    with warehouse.draft() as draft:
        draft.append(STAGING, frame(spark, STAGING, [NEWER_TRIP]))
    with pytest.raises(ValueError, match="belongs to a warehouse"):
        jobs.read_trip_stream(spark, f"{warehouse.folder.uri}/{folder}")


def test_micro_batch_writes_only_updated_bikes(spark, warehouse, tmp_path):
    def run_batch(bike_ids):
        batch_df = frame(
            spark, STAGING, [trip("2025-01-05", bikeid=bike) for bike in bike_ids]
        )
        batch_df.write.parquet(input_dir, mode="append")
        stream = jobs.read_trip_stream(spark, input_dir)
        jobs.maintain_bike_register(
            stream, Sink(warehouse, state_partitions=2)
        ).awaitTermination()
        return warehouse.latest().parts(jobs.BIKE_REGISTER).keys()

    input_dir = str(tmp_path / "feed")
    parts_before = run_batch(range(500))
    parts_after = run_batch([7])
    assert parts_before < parts_after
    assert (
        warehouse.read_parts(
            jobs.BIKE_REGISTER.columns, parts_after - parts_before
        ).count()
        == 1
    )
    warehouse.latest().register_views()
    assert_same_rows(
        spark.sql("SELECT count(*), sum(trips) FROM bike_register"), [(500, 501)]
    )


def test_late_trip_deduplication_avoids_full_month_scan(spark, warehouse):
    start_expr = "TIMESTAMP_NTZ '2025-03-01' + id * INTERVAL 5 SECONDS AS starttime"
    null_exprs = [f"NULL AS {name}" for name in TRIP_COLUMNS if name != "starttime"]
    with warehouse.draft() as draft:
        jobs.append_with_start_day(
            draft, spark.range(500_000).selectExpr(start_expr, *null_exprs)
        )
    existing_df = jobs.read_trips_on_same_days(
        warehouse.latest(), frame(spark, STAGING, [LATE_TRIP, trip()])
    )
    assert len(existing_df.collect()) == 24 * 3600 / 5
    scan = existing_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 50_000
