from datetime import date

import pytest

from tests.support import assert_same_rows, frame, trip
from velolake.operators.facts import daily_fact
from velolake.operators.keys import find_key_violations
from velolake.operators.stations import stations_from_trips
from velolake.plans import gold, reports
from velolake.sources.datasets import read_trips, create_seeded_warehouse
from velolake.tables import DAILY_FACT, STAGING, STATIONS, year_slice_table

GOLD_TABLES = (STATIONS, year_slice_table(2025), DAILY_FACT)
DAY = date(2025, 1, 5)


def test_failed_refresh_leaves_gold_unchanged_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    def get_row_counts():
        return [warehouse.read(table).count() for table in GOLD_TABLES]

    jan_trip = trip("2025-01-05", origin=1)
    feb_trip = trip("2025-02-05", origin=2, goal=3)
    gold.publish_gold(warehouse, frame(spark, STAGING, [jan_trip]), 2025)
    all_trips_df = frame(spark, STAGING, [jan_trip, feb_trip])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(gold, "daily_fact", lambda df: 1 / 0)
        gold.publish_gold(warehouse, all_trips_df, 2025)
    assert get_row_counts() == [1, 1, 1]
    gold.publish_gold(warehouse, all_trips_df, 2025)
    assert get_row_counts() == [3, 2, 2]
    gold.publish_gold(warehouse, frame(spark, STAGING, [feb_trip]), 2025)
    assert get_row_counts() == [3, 1, 1]


def test_gold_with_key_violations_is_not_published(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        gold, "daily_fact", lambda df: daily_fact(df).union(daily_fact(df))
    )
    with pytest.raises(gold.KeyConstraintError, match="fact_duplicate_key"):
        gold.publish_gold(
            warehouse, frame(spark, STAGING, [trip("2025-01-05", origin=1)]), 2025
        )
    assert warehouse.latest().tables == {}


def test_refresh_is_idempotent_regardless_of_row_order(spark, warehouse, awkward_dir):
    trips_df = read_trips(spark, awkward_dir)
    gold.publish_gold(warehouse, trips_df, 2025)
    first_release = warehouse.latest()
    gold.publish_gold(warehouse, trips_df.repartition(5), 2025)
    for table in GOLD_TABLES:
        assert_same_rows(warehouse.read(table), first_release.read(table))


def test_incremental_update_matches_full_rebuild(spark, awkward_dir):
    updated, rebuilt = (
        create_seeded_warehouse(spark, awkward_dir, STAGING, STATIONS) for _ in range(2)
    )
    gold.update_gold(updated, 2025)
    base_release = updated.latest()
    late_trips = [
        trip(
            "2025-01-31 23:59:00", origin=1, goal=77, start_station_name="A lesser name"
        ),
        trip("2023-05-01", origin=2, start_station_longitude=180.0),
        trip(goal=78, end_station_name="Seen only without a time"),
    ]
    with updated.draft() as draft:
        draft.append(STAGING, frame(spark, STAGING, late_trips))
    gold.update_gold(updated, 2025)
    gold.publish_gold(rebuilt, updated.read(STAGING), 2025)
    for table in GOLD_TABLES:
        assert_same_rows(updated.read(table), rebuilt.read(table))
    for table in (DAILY_FACT, year_slice_table(2025), gold.MONTHLY_OBSERVATIONS):
        new_parts = (
            updated.latest().parts(table).items() - base_release.parts(table).items()
        )
        assert {month for _, month in new_parts} <= {0, 202305, 202501}


def test_reconciliation_detects_stale_fact_table(spark, warehouse):
    published = [trip("2025-01-05", origin=1, goal=2), trip("2025-02-05", origin=1)]
    staged = [
        published[0],
        trip("2025-01-06", origin=1),
        trip("2025-01-07"),
        trip(origin=1),
    ]
    with warehouse.draft() as draft:
        gold.replace_daily_fact(draft, frame(spark, STAGING, published))
        draft.append(STAGING, frame(spark, STAGING, staged))
    expected = [
        (date(2025, 1, 1), 3, 1, 0, 1, 1, 1),
        (date(2025, 2, 1), 0, 1, 0, 0, 0, -1),
        (None, 1, 0, 0, 1, 0, 0),
    ]
    assert_same_rows(reports.fact_reconciliation(warehouse.latest()), expected)


def test_reports_each_key_violation_type(spark):
    stations_df = frame(
        spark, STATIONS, [{"station_id": station_id} for station_id in (1, 1, 2, None)]
    )
    keys = [(DAY, 1), (DAY, 2), (DAY, 2), (DAY, None), (None, 9)]
    fact_df = frame(spark, DAILY_FACT, [dict(zip(DAILY_FACT.key, key)) for key in keys])
    expected = [
        ("station_duplicate_key", None, 1, 2),
        ("station_null_key", None, None, 1),
        ("fact_duplicate_key", DAY, 2, 2),
        ("fact_null_key", DAY, None, 1),
        ("fact_null_key", None, 9, 1),
        ("fact_unknown_station", None, 9, 1),
    ]
    assert_same_rows(find_key_violations(stations_df, fact_df), expected)


def test_applying_late_trips_is_idempotent_and_rewrites_only_affected_months(
    spark, warehouse
):
    existing = [
        trip("2025-01-05", origin=1, goal=2),
        trip("2025-01-09", origin=1),
        trip("2025-02-01", origin=1),
    ]
    late_trips = [
        trip("2025-01-05 23:59:59", origin=2, tripduration=60),
        trip(origin=3),
    ]
    with warehouse.draft() as draft:
        gold.replace_daily_fact(draft, frame(spark, STAGING, existing))
    february_files = warehouse.read(DAILY_FACT, [202502]).inputFiles()
    all_df = frame(spark, STAGING, existing + late_trips)
    new_df = frame(spark, STAGING, late_trips)

    changes_df = gold.apply_new_trips(warehouse, all_df, new_df)
    assert_same_rows(changes_df, [(DAY, 2, 1, 1, 60, "inserted", None)])
    assert gold.apply_new_trips(warehouse, all_df, new_df).isEmpty()
    assert_same_rows(warehouse.read(DAILY_FACT), daily_fact(all_df))
    assert warehouse.read(DAILY_FACT, [202502]).inputFiles() == february_files


@pytest.mark.parametrize(("collation", "greatest"), [(None, "a"), ("UNICODE", "B")])
def test_max_station_name_respects_collation(spark, collation, greatest):
    rows = [trip(origin=1, start_station_name=name) for name in ("a", "B", None)]
    stations_df = stations_from_trips(frame(spark, STAGING, rows), collation)
    assert stations_df.first().station_name == greatest


def test_year_slice_writes_one_file_per_month_for_unordered_input(
    spark, warehouse, tiny_dir
):
    with warehouse.draft() as draft:
        slice_df = gold.replace_year_slice(
            draft, read_trips(spark, tiny_dir).repartition(8), 2025
        )
    assert len(slice_df.inputFiles()) == 12
