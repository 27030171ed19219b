"""The station dimension, and what it loses by truncating ids and keeping only greatest values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    expr,
    floor,
    lag,
    lead,
    max_by,
    when,
)

from velolake.functions import cells
from velolake.functions.clock import truncate_to_month
from velolake.functions.geo import Position, distance_km, has_valid_coordinates
from velolake.operators.normalize import to_trip_columns
from velolake.sources.scratch import materialize

ATTRIBUTES = ("station_name", "lat", "lon")


def trip_ends(trips: DataFrame, *keep: str) -> DataFrame:
    """Two rows per trip, from one scan: `is_start`, `time`, `station_id` and its attributes."""
    sides = {
        "time": ("starttime", "stoptime"),
        "station_id": ("start_station_id", "end_station_id"),
        "station_name": ("start_station_name", "end_station_name"),
        "lat": ("start_station_latitude", "end_station_latitude"),
        "lon": ("start_station_longitude", "end_station_longitude"),
    }
    # Choosing per column, rather than exploding structs, lets unused columns be pruned.
    chosen = [
        f"IF(is_start, {start}, {end}) AS {name}"
        for name, (start, end) in sides.items()
    ]
    both = trips.withColumn("is_start", expr("explode(array(true, false))"))
    return both.selectExpr(*keep, "is_start", *chosen)


def station_sightings(trips: DataFrame, *periods: Column) -> DataFrame:
    """The greatest lat and lon per station id and name on either end, within any `periods`.

    Grouping by name keeps the per-trip work in a hash table; taking a max of text would sort.
    """
    return (
        trip_ends(trips, "starttime")
        .filter("station_id IS NOT NULL")
        .groupBy(*periods, "station_id", "station_name")
        .agg(F.max("lat").alias("lat"), F.max("lon").alias("lon"))
    )


def stations_from_observations(
    sightings: DataFrame, collation: str | None = None
) -> DataFrame:
    """One row per station id, with the greatest name, lat and lon among its sightings.

    Each attribute is chosen on its own. Names compare by code point unless a `collation` such as
    'UNICODE' is given.
    """
    name = collate("station_name", collation) if collation else col("station_name")
    return sightings.groupBy("station_id").agg(
        max_by("station_name", name).alias("station_name"),
        F.max("lat").alias("lat"),
        F.max("lon").alias("lon"),
    )


def stations_from_trips(trips: DataFrame, collation: str | None = None) -> DataFrame:
    """The `sighted_stations` on either end of the trips."""
    return stations_from_observations(station_sightings(trips), collation)


def merge_stations(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert stations: an incoming value replaces the stored one, and an incoming null keeps it.

    Adds `action`: 'inserted', 'updated', or 'kept' for a station that nothing came in for.
    """
    same_station = expr("old.station_id = new.station_id")
    return (
        stored.alias("old")
        .join(incoming.alias("new"), same_station, "full")
        .selectExpr(
            *(f"coalesce(new.{name}, old.{name}) AS {name}" for name in stored.columns),
            "CASE WHEN old.station_id IS NULL THEN 'inserted'"
            " WHEN new.station_id IS NULL THEN 'kept' ELSE 'updated' END AS action",
        )
    )


def build_name_history(trips: DataFrame) -> DataFrame:
    """Dated versions of each station's name; a month's name is the one sighted most in it."""
    monthly = (
        trip_ends(trips.filter("starttime IS NOT NULL"), "starttime")
        .filter("station_id IS NOT NULL AND station_name IS NOT NULL")
        .groupBy(
            "station_id", truncate_to_month("starttime").alias("month"), "station_name"
        )
        .agg(count("*").alias("sightings"))
        .groupBy("station_id", "month")
        .agg(expr("max(struct(sightings, station_name)) AS usual"))
        .select("station_id", "month", "usual.*")
    )
    by_month = Window.partitionBy("station_id").orderBy("month")
    by_version = Window.partitionBy("station_id").orderBy("version_no")
    is_renamed = ~col("station_name").eqNullSafe(lag("station_name").over(by_month))
    return (
        monthly.withColumn("is_renamed", is_renamed)
        .withColumn("version_no", count_if("is_renamed").over(by_month).cast("int"))
        .groupBy("station_id", "version_no", "station_name")
        .agg(F.min("month").alias("valid_from"), F.sum("sightings").alias("sightings"))
        .withColumn("valid_to", lead("valid_from").over(by_version))
        .select(
            "station_id",
            "version_no",
            "station_name",
            "valid_from",
            "valid_to",
            "sightings",
        )
    )


def find_misplaced_stations(trips: DataFrame, tolerance_m: float = 200) -> DataFrame:
    """The stations that the dimension would put far from where trips report them most often.

    It takes the greatest latitude and the greatest longitude ever seen, so one bad fix, such as
    0/0 for a station west of Greenwich, moves a station for good.
    """
    published = Position("lat", "lon")
    usual = Position("usual_lat", "usual_lon")
    sighting = expr(
        "struct(count AS usual_sightings, lat AS usual_lat, lon AS usual_lon)"
    )
    return (
        trip_ends(trips)
        .filter("station_id IS NOT NULL")
        .groupBy("station_id", *published)
        .count()
        .groupBy("station_id")
        .agg(
            F.max("lat").alias("lat"),
            F.max("lon").alias("lon"),
            F.max(when(has_valid_coordinates(published), sighting)).alias("top"),
        )
        .select(
            "station_id",
            *published,
            "top.usual_lat",
            "top.usual_lon",
            "top.usual_sightings",
        )
        .withColumn("distance_m", distance_km(published, usual) * 1000)
        .filter(col("distance_m") > tolerance_m)
    )


def find_id_collisions(raw_rows: DataFrame) -> DataFrame:
    """The decimal station ids, such as 512.03 and 512.1, that a load merges into one station."""
    # Equal cells are counted first, so each spelling is parsed once rather than once per trip.
    spellings = (
        trip_ends(to_trip_columns(raw_rows))
        .groupBy("station_id", "station_name")
        .agg(count("*").alias("ends"))
    )
    raw_id = expr(
        cells.decimal_number("station_id", cells.GROUPED_NUMBER_PATTERN)
    ).alias("raw_id")
    usual_name = "max(struct(ends, name)) FILTER (WHERE name IS NOT NULL)"
    raw_ids = materialize(
        spellings.groupBy(raw_id, expr(cells.plain_text("station_name")).alias("name"))
        .agg(F.sum("ends").alias("ends"))
        .filter(f"raw_id >= 1 AND raw_id < {2**31}")
        .groupBy("raw_id")
        .agg(
            F.sum("ends").alias("trip_ends"),
            expr(f"({usual_name}).name AS station_name"),
        )
        .withColumn("station_id", floor("raw_id"))
    )
    merged = raw_ids.groupBy("station_id").agg(count("*").alias("merged_ids"))
    return (
        merged.filter("merged_ids > 1")
        .join(raw_ids, "station_id")
        .select("station_id", "raw_id", "merged_ids", "trip_ends", "station_name")
    )
