"""Test the physical plan properties that determine whether queries scale."""

import re

import pytest

from tests.support import assert_same_rows, get_physical_plan
from velolake.analytics import queries as analytics
from velolake.operators import queries as operators
from velolake.operators.facts import daily_fact, slice_year
from velolake.operators.validate import validate_trips, filter_validated
from velolake.sources.datasets import LEGACY_ROWS, read_dataset, read_trips


def get_scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_daily_fact_uses_one_pruned_scan_and_one_pre_aggregated_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(daily_fact(read_trips(spark, sample_dir)))
    required_columns = {
        "tripduration",
        "starttime",
        "start_station_id",
        "end_station_id",
    }
    assert get_scanned_columns(plan) == [required_columns]
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_year_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(slice_year(read_trips(spark, sample_dir), 2025))
    assert "GreaterThanOrEqual(starttime,2025-01-01T00:00)" in plan


@pytest.mark.parametrize(
    "query", [operators.normalize_legacy_rows, operators.validate_trip_rows]
)
def test_cleaning_avoids_python_udfs_and_shuffles(spark, sample_dir, query):
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(query(spark, sample_dir))
    )


def test_filter_validated_does_not_reparse_fields(spark, sample_dir):
    validated_df = validate_trips(read_dataset(spark, sample_dir, LEGACY_ROWS), 2025)
    valid_df = filter_validated(validated_df, "faults IS NULL")
    assert "Filter " not in get_physical_plan(valid_df)
    assert_same_rows(valid_df, validated_df.filter("faults IS NULL"))


@pytest.mark.parametrize(
    "query", [analytics.bike_trip_chains, analytics.bike_utilization]
)
def test_bike_timelines_use_one_shuffle_without_skew(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        analytics.overlapping_bike_trips,
        analytics.snap_ends_to_stations,
        analytics.station_idle_spells,
        analytics.usage_by_user_type,
        analytics.weekday_hour_profile,
    ],
)
def test_reports_avoid_cartesian_and_nested_loop_joins(spark, sample_dir, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(query(spark, sample_dir))
    )
