"""Predefined reports on the staged trips in a data directory.

Staged rows are not deduplicated, except in reports that track individual bikes, so a trip loaded
twice counts twice. Trips are assigned to an hour, day and month by start time. Duration is the
reported value, falling back to the elapsed time if the trip stops after it starts. Ranking ties
are broken by lowest station id.
"""

from pyspark.sql import DataFrame, SparkSession

from velolake.analytics import dashboard, demand, fleet, network, places
from velolake.sources.datasets import (
    read_stations,
    read_trips,
    create_scratch_warehouse,
)


def station_pair_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 station pairs by trip count, with station names, for the dashboard."""
    return dashboard.rank_station_pairs(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def duration_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean duration by start hour for the dashboard."""
    return dashboard.hourly_durations(read_trips(spark, data_dir))


def usage_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and share by user type for the dashboard."""
    return dashboard.user_type_shares(read_trips(spark, data_dir))


def monthly_volume_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts in 2025 for the dashboard."""
    return dashboard.monthly_volume(read_trips(spark, data_dir), 2025)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the dashboard metrics for every combination of its four dimensions."""
    with create_scratch_warehouse(spark).draft() as draft:
        return draft.replace(
            dashboard.CUBE, dashboard.build_dashboard_cube(read_trips(spark, data_dir))
        )


def rider_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and median reported duration by user type, gender and ten-year age band."""
    return dashboard.demographics(read_trips(spark, data_dir))


def top_stations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 10 start stations with their previous month's rank."""
    return demand.monthly_top_stations(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's departures by hour and weekday for a heat map."""
    return demand.pivot_departures_by_weekday(read_trips(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in departures per station."""
    return demand.growth_by_month(read_trips(spark, data_dir))


def station_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily departures per station, with moving averages and a running total."""
    return demand.rolling_demand(read_trips(spark, data_dir))


def station_demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-days with demand far above or below the same-weekday baseline."""
    return demand.detect_demand_anomalies(read_trips(spark, data_dir))


def station_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely outages and closures: a week or more without a trip at a station."""
    return demand.find_idle_periods(read_trips(spark, data_dir))


def station_daily_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and docks each station needs to meet daily demand without rebalancing."""
    return demand.compute_daily_inventory_needs(read_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak number of concurrent trips, for fleet sizing."""
    return fleet.daily_peak_concurrency(read_trips(spark, data_dir))


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid records: pairs of trips on the same bike that overlap in time."""
    return fleet.overlapping_trips(read_trips(spark, data_dir))


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rebalancing from trips that start at a station other than the bike's last stop."""
    return fleet.relocations(read_trips(spark, data_dir))


def bike_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month that each bike was in use."""
    return fleet.monthly_utilization(read_trips(spark, data_dir))


def bike_trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each bike's back-to-back trips into chains."""
    return fleet.trip_chains(read_trips(spark, data_dir))


def trip_distance_and_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute straight-line distance and speed by month, user type and bike type."""
    return places.distance_and_speed(read_trips(spark, data_dir))


def grid_cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips between origin and destination grid cells, along with the reverse flow."""
    return places.cell_flows(read_trips(spark, data_dir))


def snap_ends_to_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known station for trip endpoints with coordinates but no station id."""
    return places.snap_to_stations(
        read_trips(spark, data_dir), read_stations(spark, data_dir)
    )


def undocked_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas where many trips end without a station, as candidates for new stations."""
    return places.find_hotspots(read_trips(spark, data_dir))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score stations by PageRank, with edges weighted by trip count."""
    return network.compute_station_page_rank(read_trips(spark, data_dir))


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find service areas: connected components of stations linked by trips in both directions."""
    return network.find_service_areas(read_trips(spark, data_dir))


def fastest_times_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the busiest station using median trip durations."""
    return network.compute_travel_times_from_hub(read_trips(spark, data_dir))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station communities for use as planning zones."""
    return network.detect_station_communities(read_trips(spark, data_dir))
