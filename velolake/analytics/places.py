"""Geospatial reports based on trip coordinates, including trips with no station id."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnull

from velolake.functions.clock import truncate_to_month
from velolake.functions.geo import (
    TRIP_END,
    TRIP_START,
    Position,
    distance_km,
    grid_cell,
    has_valid_coordinates,
    grid_cell_3d,
)
from velolake.functions.measures import trip_duration
from velolake.graph.components import connected_components
from velolake.operators.skew import lookup_join, repartition_by_keys
from velolake.operators.stations import trip_ends
from velolake.sources.scratch import materialize

_POINT_POSITION = Position("lat", "lon")
_DOCK_POSITION = Position("dock_lat", "dock_lon")


def located_trips(trips: DataFrame) -> DataFrame:
    """Return trips with valid start and end coordinates."""
    return trips.filter(
        has_valid_coordinates(TRIP_START) & has_valid_coordinates(TRIP_END)
    )


def distance_and_speed(trips: DataFrame) -> DataFrame:
    """Compute straight-line distance and speed per month, user type and bike type."""
    duration_filter = "FILTER (WHERE duration > 0)"
    return (
        located_trips(trips.filter("starttime IS NOT NULL"))
        .withColumns(
            {"km": distance_km(TRIP_START, TRIP_END), "duration": trip_duration()}
        )
        .groupBy(
            truncate_to_month("starttime").alias("trip_month"),
            "usertype",
            "rideable_type",
        )
        .agg(
            count("*").alias("trips"),
            F.sum("km").alias("total_km"),
            expr(
                f"3600 * sum(km) {duration_filter} / sum(double(duration)) {duration_filter} AS speed_kmh"
            ),
        )
    )


def cell_flows(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Count trips between grid cells, with the reverse flow and the share of the origin's trips."""
    origin = ["from_lat_cell", "from_lon_cell"]
    destination = ["to_lat_cell", "to_lon_cell"]
    cell_cols = [
        grid_cell(coordinate, cells_per_degree).alias(name)
        for name, coordinate in zip(origin + destination, TRIP_START + TRIP_END)
    ]
    flows = materialize(
        located_trips(trips).groupBy(*cell_cols).agg(count("*").alias("trips"))
    )
    origin_totals = flows.groupBy(*origin).agg(F.sum("trips").alias("leaving"))
    return (
        flows.join(
            flows.toDF(*destination, *origin, "reverse_trips"),
            origin + destination,
            "left",
        )
        .join(origin_totals, origin)
        .selectExpr(
            *origin,
            *destination,
            "trips",
            "coalesce(reverse_trips, 0) AS reverse_trips",
            "trips / leaving AS origin_share",
        )
    )


def snap_to_stations(
    trips: DataFrame, stations: DataFrame, radius_m: float = 500
) -> DataFrame:
    """Find the nearest station within `radius_m` of each start or end position with no station id.

    Each station is replicated to its 3D grid cell and the 26 adjacent cells, so an equi-join on the
    cell compares each position only with nearby stations.
    """
    join_keys = ["x", "y", "z"]
    positions = (
        trip_ends(trips)
        .filter(isnull("station_id") & has_valid_coordinates(_POINT_POSITION))
        .groupBy(*_POINT_POSITION)
        .agg(count("*").alias("trip_ends"))
        .select("*", *grid_cell_3d(_POINT_POSITION, radius_m / 1000))
    )
    neighbour_cells = ", ".join(
        f"struct(x + {dx} AS x, y + {dy} AS y, z + {dz} AS z)"
        for dx, dy, dz in product((-1, 0, 1), repeat=3)
    )
    station_lookup = (
        stations.filter(has_valid_coordinates(_POINT_POSITION))
        .groupBy(*_POINT_POSITION)
        .agg(F.min("station_id"))
        .toDF(*_DOCK_POSITION, "station_id")
        .select("*", *grid_cell_3d(_DOCK_POSITION, radius_m / 1000))
        .selectExpr(*_DOCK_POSITION, "station_id", f"inline(array({neighbour_cells}))")
    )
    nearest = (
        f"min(struct(distance_m, station_id)) FILTER (WHERE distance_m <= {radius_m})"
    )
    # Repartition and sort by the grouping keys before the join to avoid sorting its larger output.
    group_cols = [*_POINT_POSITION, "trip_ends"]
    positions = repartition_by_keys(positions, *group_cols).sortWithinPartitions(
        *group_cols
    )
    return (
        lookup_join(positions, station_lookup, join_keys, "left")
        .withColumn("distance_m", distance_km(_POINT_POSITION, _DOCK_POSITION) * 1000)
        .groupBy(*group_cols)
        .agg(expr(f"{nearest} AS nearest"))
        .select(*group_cols, "nearest.station_id", "nearest.distance_m")
    )


def find_hotspots(trips: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Cluster adjacent grid cells with an above-average count of undocked trip ends."""
    counts = (
        trips.filter(isnull("end_station_id") & has_valid_coordinates(TRIP_END))
        .groupBy(
            grid_cell(TRIP_END.lat, cells_per_degree).alias("lat_cell"),
            grid_cell(TRIP_END.lon, cells_per_degree).alias("lon_cell"),
        )
        .agg(count("*").alias("trip_ends"))
    )
    # Row-major node ids preserve the cells' sort order and put neighbours at constant offsets.
    stride = 1 << 32
    dense_cells = materialize(
        counts.filter(
            col("trip_ends") > counts.agg(avg("trip_ends")).scalar()
        ).withColumn("node", expr(f"lat_cell * {stride} + lon_cell"))
    )
    neighbour_ids = ", ".join(
        f"node + {offset}" for offset in (1, stride - 1, stride, stride + 1)
    )
    edges = dense_cells.selectExpr(
        "node AS src", f"explode(array({neighbour_ids})) AS dst"
    ).join(dense_cells.selectExpr("node AS dst"), "dst", "left_semi")
    cells = connected_components(dense_cells, edges)
    hotspot_totals = cells.groupBy("component").agg(
        expr("min_by(lat_cell, node) AS hotspot_lat_cell"),
        expr("min_by(lon_cell, node) AS hotspot_lon_cell"),
        expr("count(*) AS hotspot_cells"),
        expr("sum(trip_ends) AS hotspot_ends"),
    )
    return cells.join(hotspot_totals, "component").drop("component", "node")
