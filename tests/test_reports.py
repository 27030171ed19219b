"""Test each report's edge cases on small inputs against hand-calculated results."""

import math
from datetime import date, timedelta

import pytest

from tests import awkward_data
from tests.support import assert_same_rows, parse_timestamp, trip
from velolake.analytics import queries

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def report(spark, tmp_path):
    def run(query, trips, stations=()):
        rows = [
            dict(zip(["station_id", "station_name", "lat", "lon"], row))
            for row in stations
        ]
        tables = {"stg_trips": trips, "dim_station": rows}
        return query(spark, awkward_data.write_tables(tmp_path, tables))

    return run


def day(day_of_year):
    """Return the date for a 1-based day of the year in 2025."""
    return JANUARY + timedelta(day_of_year - 1)


def time(time_of_day):
    return parse_timestamp(f"2025-01-01 {time_of_day}")


def make_new_year_trip(start, stop, origin=None, goal=None, bikeid=7):
    """Build a trip record on 2025-01-01 from start and stop times of day."""
    return trip(
        f"2025-01-01 {start}",
        stop and f"2025-01-01 {stop}",
        origin,
        goal,
        bikeid=bikeid,
    )


def between(start_coords, end_coords, **overrides):
    cols = [
        f"{side}_station_{axis}itude"
        for side in ("start", "end")
        for axis in ("lat", "long")
    ]
    return trip("2025-01-01", **dict(zip(cols, start_coords + end_coords)), **overrides)


def test_station_pairs_break_ties_by_id_and_keep_top_twenty(report):
    trips = [trip(origin=9, goal=9)] * 2 + [
        trip(origin=1, goal=end_id) for end_id in range(1, 25)
    ]
    pairs_df = report(
        queries.station_pair_popularity, trips + [trip(origin=5)] * 3, [(1, "Ash")]
    )
    expected = [(9, 9, 1, 2, None, None), (1, 1, 2, 1, "Ash", "Ash")]
    assert_same_rows(
        pairs_df, expected + [(1, i, i + 1, 1, "Ash", None) for i in range(2, 20)]
    )


def test_hourly_durations_include_zero_and_round_half_up(report):
    trips = [
        trip("2025-01-01 08:00:00", "2025-01-01 09:00:00", tripduration=0),
        make_new_year_trip("08:59:59", "09:00:04"),
        make_new_year_trip("08:30:00", "08:30:00"),
        make_new_year_trip("09:00:00", None),
        trip(tripduration=60),
    ]
    assert_same_rows(
        report(queries.duration_by_hour, trips), [(8, 3, 2, 3), (9, 1, 0, None)]
    )


def test_user_types_are_grouped_by_exact_value_including_null(report):
    trips = [
        trip(usertype=user_type)
        for user_type in ["Customer", "Customer", "customer ", None]
    ]
    expected = [("Customer", 2, 0.5), ("customer ", 1, 0.25), (None, 1, 0.25)]
    assert_same_rows(report(queries.usage_by_user_type, trips), expected)


def test_monthly_volume_groups_trips_by_start_month(report):
    start_times = [
        "2024-12-31 23:59:59",
        "2025-01-01",
        "2025-12-31 23:59:59",
        "2026-01-01",
        None,
    ]
    trips = [trip(start, "2025-06-01") for start in start_times]
    assert_same_rows(report(queries.monthly_volume_2025, trips), [(1, 1), (12, 1)])


def test_cube_distinguishes_data_nulls_from_rollup_nulls(report):
    trips = [
        trip("2025-01-05 08:00", origin=1, tripduration=1, usertype="Customer"),
        trip("2025-01-06 08:30", origin=1, tripduration=2),
    ]
    cube_df = report(queries.dashboard_cube, trips)
    assert cube_df.count() == 8 * 2 + 8
    expected = [
        (3, JANUARY, 8, None, None, 2, 1, 2),
        (13, None, None, "Customer", None, 1, 1, 1),
        (13, None, None, None, None, 1, 1, 2),
        (15, None, None, None, None, 2, 1, 2),
    ]
    assert_same_rows(cube_df.filter("rolled_up IN (3, 13, 15)"), expected)


def test_ages_are_banded_by_decade_and_negative_age_has_null_band(report):
    riders = [
        (1996, 1, 10),
        (2005, 1, 15),
        (1995, 1, None),
        (2026, 0, 7),
        (None, None, 7),
    ]
    trips = [
        trip(
            "2025-01-01",
            "2025-01-02",
            birth_year=birth_year,
            gender=gender,
            tripduration=seconds,
        )
        for birth_year, gender, seconds in riders
    ]
    expected = [(1, 20, 2, 0.5, 12.5), (1, 30, 1, 0.25, None), (0, None, 1, 0.25, 7.0)]
    assert_same_rows(
        report(queries.rider_demographics, trips).drop("usertype"), expected
    )


def test_previous_rank_can_exceed_ten_and_is_null_after_empty_month(report):
    trips = [trip("2024-12-31 23:59:59", origin=station) for station in range(1, 12)]
    trips += [trip("2025-01-01", origin=11), trip("2025-03-01", origin=11)]
    expected = [(date(2024, 12, 1), rank, rank, 1, None, None) for rank in range(1, 11)]
    expected += [(JANUARY, 11, 1, 1, 11, "Ash"), (MARCH, 11, 1, 1, None, "Ash")]
    assert_same_rows(
        report(queries.top_stations_by_month, trips, [(11, "Ash")]), expected
    )


def test_weekday_hour_profile_includes_all_hours_and_starts_on_monday(report):
    trips = [trip("2025-01-05 23:59:59", origin=1)] + [
        trip("2025-01-06 00:00", origin=1)
    ] * 3
    expected = [(1, 0, 3, 0, 0, 0, 0, 0, 0, 0.75), (1, 23, 0, 0, 0, 0, 0, 0, 1, 0.25)]
    expected += [(1, hour, *[0] * 7, 0.0) for hour in range(1, 23)]
    assert_same_rows(report(queries.weekday_hour_profile, trips), expected)


def test_growth_compares_calendar_months_and_resets_running_total_each_year(report):
    starts = (
        ["2024-01-31"] * 2 + ["2024-12-31"] * 4 + ["2025-01-01"] * 3 + ["2025-03-01"]
    )
    expected = [
        (1, date(2024, 1, 1), 2, 0, 0, None, None, 2),
        (1, date(2024, 12, 1), 4, 0, 0, None, None, 6),
        (1, JANUARY, 3, 4, 2, -0.25, 0.5, 3),
        (1, MARCH, 1, 0, 0, None, None, 4),
    ]
    assert_same_rows(
        report(queries.monthly_growth, [trip(ts, None, 1) for ts in starts]), expected
    )


def test_moving_averages_require_full_window_and_include_zero_trip_days(report):
    trips = [trip("2025-01-01", origin=1)] * 7 + [trip("2025-01-28", origin=1)] * 14
    rolling_df = report(queries.station_rolling_demand, trips)
    assert rolling_df.count() == 28
    expected = [
        (1, day(6), 0, None, None, 7),
        (1, day(7), 0, 1.0, None, 7),
        (1, day(8), 0, 0.0, None, 7),
        (1, day(28), 14, 2.0, 0.75, 21),
    ]
    assert_same_rows(rolling_df.filter("day(trip_date) IN (6, 7, 8, 28)"), expected)


def test_anomaly_requires_twofold_change_and_three_trip_difference(report):
    weekly_counts = {
        1: [3] * 8 + [6],
        2: [2] * 8 + [4],
        3: [6] * 8 + [3],
        4: [4] * 8 + [7],
        5: [3] * 4 + [4] * 4 + [7],
        6: [1] * 7 + [50],
    }
    trips = [
        trip(str(day(1 + 7 * week)), origin=station)
        for station, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    anomalies = [(1, 6, 3.0, "spike"), (3, 3, 6.0, "drop"), (5, 7, 3.5, "spike")]
    expected = [(station, day(57), *rest) for station, *rest in anomalies]
    assert_same_rows(report(queries.station_demand_anomalies, trips), expected)


def test_idle_period_requires_at_least_seven_days(report):
    trips = [trip(str(day(day_of_year)), origin=1) for day_of_year in (1, 8, 16)]
    trips += [trip(str(day(17)), origin=3), trip(None, f"{day(23)} 23:59:59", goal=2)]
    expected = [(1, day(9), day(15), 7, False), (1, day(17), day(23), 7, True)]
    assert_same_rows(report(queries.station_idle_spells, trips), expected)


def test_daily_swing_nets_simultaneous_events_and_reports_earliest_minimum(report):
    departures = [
        make_new_year_trip(start, None, origin=1)
        for start in ("08:00", "09:00", "11:00")
    ]
    arrivals = [
        make_new_year_trip("07:00", stop, goal=1)
        for stop in ("09:00", "10:00", *["12:00"] * 3)
    ]
    trips = [
        *departures,
        *arrivals,
        trip("2025-01-01 23:00", "2025-01-02 00:00", goal=1),
    ]
    expected = [(1, day(1), 1, 2, 2, time("08:00")), (1, day(2), 0, 1, 1, None)]
    assert_same_rows(report(queries.station_daily_swing, trips), expected)


def test_peak_concurrency_uses_half_open_intervals_and_carries_over_midnight(report):
    trips = [
        make_new_year_trip("08:00", "09:00"),
        make_new_year_trip("09:00", "10:00"),
        make_new_year_trip("08:30", "08:30"),
    ]
    trips += [trip("2025-01-02 23:00", "2025-01-05 00:00")] * 2
    expected = [
        (day(1), 1, time("08:00")),
        (day(2), 2, parse_timestamp("2025-01-02 23:00")),
    ]
    expected += [
        (day(day_num), 2, parse_timestamp(f"{day(day_num)} 00:00"))
        for day_num in (3, 4)
    ]
    assert_same_rows(report(queries.peak_concurrent_trips, trips), expected)


def test_overlaps_exclude_adjacent_and_duplicate_trips(report):
    intervals = [
        ("08:00", "12:00"),
        ("08:00", "12:00"),
        ("09:00", "10:00"),
        ("10:00", "12:30"),
    ]
    trips = [make_new_year_trip(*interval) for interval in intervals] + [
        make_new_year_trip("08:00", "09:00", bikeid=8)
    ]
    expected = [
        (7, *map(time, ["08:00", "12:00", "09:00", "10:00"]), 3600),
        (7, *map(time, ["08:00", "12:00", "10:00", "12:30"]), 7200),
    ]
    assert_same_rows(report(queries.overlapping_bike_trips, trips), expected)


def test_relocations_count_in_later_month_and_exclude_negative_gaps_from_mean(report):
    trips = [
        trip("2025-01-31 23:00", "2025-01-31 23:30", 1, 2, bikeid=7),
        trip("2025-02-01 00:00", "2025-02-01 02:00", 3, 2, bikeid=7),
        trip("2025-02-01 01:00", "2025-02-01 03:00", 3, None, bikeid=7),
        trip("2025-02-01 04:00", None, 5, 6, bikeid=7),
    ]
    assert_same_rows(
        report(queries.bike_relocations, trips * 2), [(FEBRUARY, 2, 3, 2, 1, 1800.0)]
    )


def test_utilization_merges_overlaps_and_splits_at_month_boundary(report):
    trips = [
        trip("2025-01-31 23:00", "2025-02-01 01:00", bikeid=7),
        trip("2025-02-01 00:30", "2025-02-01 02:00", bikeid=7),
        trip("2025-02-01 00:00", "2025-03-01 00:00", bikeid=8),
    ]
    expected = [
        (7, JANUARY, 3600, 1 / (31 * 24)),
        (7, FEBRUARY, 7200, 2 / (28 * 24)),
        (8, FEBRUARY, 28 * 86_400, 1.0),
    ]
    assert_same_rows(report(queries.bike_utilization, trips), expected)


def test_trip_chain_breaks_when_gap_exceeds_300_seconds(report):
    trips = [
        make_new_year_trip("08:00:00", "08:10:00", 1, 2),
        make_new_year_trip("08:15:00", "08:20:00", 2, 3),
        make_new_year_trip("08:25:01", "08:30:00", 3, 4),
        make_new_year_trip("08:30:00", None, 4, None),
        make_new_year_trip("08:31:00", "08:40:00", None, 5),
    ]
    expected = [(7, 1, 2, time("08:00"), time("08:20"), 1, 3)]
    expected += [(7, 2, 2, time("08:25:01"), None, 3, None)]
    assert_same_rows(report(queries.bike_trip_chains, trips * 2), expected)


def test_speed_uses_only_trips_with_positive_duration(report):
    trips = [
        between((0.0, 1.0), (0.0, 2.0), tripduration=7200),
        between((1.0, 5.0), (3.0, 5.0), tripduration=0),
        between((0.0, 0.0), (0.0, 2.0), tripduration=60),
    ]
    expected = [(JANUARY, None, None, 2, 3 * KM_PER_DEGREE, KM_PER_DEGREE / 2)]
    assert_same_rows(report(queries.trip_distance_and_speed, trips), expected)


def test_grid_cells_floor_negative_coordinates(report):
    west, east = (0.015, -0.001), (0.015, 0.001)
    trips = [between(west, east)] * 3 + [between(west, west), between(east, west)]
    expected = [
        (1, -1, 1, 0, 3, 1, 0.75),
        (1, -1, 1, -1, 1, 1, 0.25),
        (1, 0, 1, -1, 1, 3, 1.0),
    ]
    assert_same_rows(report(queries.grid_cell_flows, trips), expected)


def test_endpoints_snap_within_500_metres_including_across_antimeridian(report):
    stations = [(2, "B", 10.0, 5.0), (1, "A", 10.0, 5.0), (3, "C", 0.0, -179.999)]
    trips = [
        between((10.0044, 5.0), (10.0045, 5.0)),
        between((0.0, 179.999), (10.0044, 5.0)),
        between((0.0, 0.0), (10.0, 5.0), goal=9),
    ]
    expected = [
        (10.0044, 5.0, 2, 1, 4.4 * KM_PER_DEGREE),
        (10.0045, 5.0, 1, None, None),
        (0.0, 179.999, 1, 3, 2 * KM_PER_DEGREE),
    ]
    assert_same_rows(report(queries.snap_ends_to_stations, trips, stations), expected)


def test_hotspots_connect_diagonally_but_not_through_cells_at_mean_count(report):
    cell_counts = {
        (1, 2): 3,
        (2, 1): 3,
        (3, 1): 2,
        (4, 1): 3,
        (7, 7): 1,
        (8, 8): 1,
        (9, 9): 1,
    }
    trips = [
        between((None, None), ((lat + 0.5) / 1000, (lon + 0.5) / 1000))
        for (lat, lon), count in cell_counts.items()
        for _ in range(count)
    ]
    expected = [(1, 2, 3, 1, 2, 2, 6), (2, 1, 3, 1, 2, 2, 6), (4, 1, 3, 4, 1, 1, 3)]
    assert_same_rows(report(queries.undocked_hotspots, trips), expected)
