"""Positions and distances on a spherical Earth."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


class Position(NamedTuple):
    """The names of a latitude and a longitude column, both in degrees."""

    lat: str
    lon: str


TRIP_START = Position("start_station_latitude", "start_station_longitude")
TRIP_END = Position("end_station_latitude", "end_station_longitude")


def has_valid_coordinates(position: Position) -> Column:
    """Check that coordinates are non-null and not (0, 0), which trackers send without a GPS fix."""
    lat, lon = position
    return expr(
        f"{lat} IS NOT NULL AND {lon} IS NOT NULL AND ({lat} <> 0 OR {lon} <> 0)"
    )


def distance_km(start: Position, end: Position) -> Column:
    """Return the haversine (great-circle) distance, or null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians({end.lat} - {start.lat}) / 2), 2) + cos(radians({start.lat}))"
        f" * cos(radians({end.lat})) * pow(sin(radians({end.lon} - {start.lon}) / 2), 2)"
    )
    # For antipodal points, rounding error can push the haversine above 1, where asin is NaN.
    return expr(f"{2 * EARTH_RADIUS_KM}D * nanvl(asin(sqrt({haversine})), pi() / 2)")


def grid_cell(degrees: str, cells_per_degree: int) -> Column:
    """Return the index of the grid cell containing a coordinate, rounding down."""
    return expr(f"CAST(floor({degrees} * {cells_per_degree}D) AS INT)")


def grid_cell_3d(position: Position, cell_size_km: float) -> list[Column]:
    """Return the x, y and z cell indices of a position in an Earth-centred 3D grid.

    Positions at most `cell_size_km` apart fall in the same or adjacent cells. Unlike with a
    latitude/longitude grid, this also holds at the poles and across the antimeridian.
    """
    lat = f"radians({position.lat})"
    lon = f"radians({position.lon})"
    axes = {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }
    scale = EARTH_RADIUS_KM / cell_size_km
    return [
        expr(f"floor({coord} * {scale}D) AS {axis}") for axis, coord in axes.items()
    ]
