"""Mapping of raw station codes to stored stations by name and position.

Loading truncates `512.03` to 512 and parses `WQ0016` as null. The crosswalk recovers the station
that such a code refers to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, when

from velolake.functions import cells
from velolake.functions.geo import Position, distance_km, has_valid_coordinates
from velolake.operators.normalize import to_trip_columns
from velolake.operators.skew import lookup_join
from velolake.operators.stations import trip_ends

_REPORTED = Position("lat", "lon")
_STORED = Position("stored_lat", "stored_lon")


def _normalize_name(name: str) -> Column:
    """Lowercase the name and remove all whitespace, returning null if the result is empty."""
    return expr(
        f"nullif(translate(lower({name}), '{cells.WHITE_SPACE}', ''), '') AS name_key"
    )


def _is_valid_position(position: Position) -> Column:
    return (
        has_valid_coordinates(position)
        & (F.abs(position.lat) <= 90)
        & (F.abs(position.lon) <= 180)
    )


def build_station_crosswalk(
    raw_df: DataFrame, stations: DataFrame, radius_m: float = 200
) -> DataFrame:
    """Map each `station_code` to a `station_id`, with its `trip_ends`, `loaded_id` and `votes`.

    Each trip end votes for the nearest station with the same name within `radius_m`, breaking ties
    by lowest id. A code maps to the station with a strict majority of its votes, if any.
    """
    code = expr(cells.plain_text("station_id")).alias("station_code")
    position_cols = [expr(cells.decimal_number(name)).alias(name) for name in _REPORTED]
    observation_keys = ["station_code", "name_key", *_REPORTED]
    observations = (
        trip_ends(to_trip_columns(raw_df))
        .select(code, _normalize_name(cells.plain_text("station_name")), *position_cols)
        .groupBy(*observation_keys)
        .agg(count("*").alias("ends"))
    )
    lookup = stations.select(_normalize_name("station_name"), "station_id", *_REPORTED)
    distance_m = distance_km(_REPORTED, _STORED) * 1000
    is_match = (
        _is_valid_position(_REPORTED)
        & _is_valid_position(_STORED)
        & (distance_m <= radius_m)
    )
    nearest_id = F.min(when(is_match, struct(distance_m, "station_id")))["station_id"]
    matched_filter = "FILTER (WHERE station_id IS NOT NULL)"
    return (
        lookup_join(
            observations,
            lookup.toDF("name_key", "station_id", *_STORED),
            ["name_key"],
            "left",
        )
        .groupBy(*observation_keys, "ends")
        .agg(nearest_id.alias("station_id"))
        .groupBy("station_code", "station_id")
        .agg(F.sum("ends").alias("ends"))
        .groupBy("station_code")
        .agg(
            F.sum("ends").alias("trip_ends"),
            expr(f"coalesce(sum(ends) {matched_filter}, 0) AS votes"),
            expr(f"max(struct(ends, station_id)) {matched_filter} AS leader"),
        )
        .filter("station_code IS NOT NULL")
        .selectExpr(
            "station_code",
            "trip_ends",
            f"{cells.truncated_number('station_code')} AS loaded_id",
            "votes",
            "IF(2 * leader.ends > votes, leader.station_id, NULL) AS station_id",
        )
    )
