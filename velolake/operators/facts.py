"""The daily station fact table and the one-year slice of staging."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from velolake.functions.clock import to_day, in_year
from velolake.functions.measures import rounded_mean
from velolake.operators.stations import trip_ends

# Whether an arrival is attributed to the trip's start date or stop date.
ArrivalDay = Literal["start", "stop"]


def slice_year(trips: DataFrame, year: int) -> DataFrame:
    """Return the trips that started in the given year."""
    return trips.filter(in_year("starttime", year))


def departures(trips: DataFrame) -> DataFrame:
    """Return trips with a non-null start time and start station id, renamed to `station_id`."""
    valid_trips = trips.filter("starttime IS NOT NULL AND start_station_id IS NOT NULL")
    return valid_trips.withColumnRenamed("start_station_id", "station_id")


def daily_departures(trips: DataFrame) -> DataFrame:
    """Compute `trips_started` and the rounded mean duration per start date and start station."""
    return (
        departures(trips)
        .groupBy(to_day("starttime").alias("trip_date"), "station_id")
        .agg(
            count("*").alias("trips_started"),
            rounded_mean("tripduration").alias("avg_trip_duration_sec"),
        )
    )


def daily_arrivals(trips: DataFrame, arrival_day: ArrivalDay = "start") -> DataFrame:
    """Compute `trips_ended` per day and end station."""
    time_col = {"start": "starttime", "stop": "stoptime"}[arrival_day]
    return (
        trips.filter(f"{time_col} IS NOT NULL AND end_station_id IS NOT NULL")
        .groupBy(
            to_day(time_col).alias("trip_date"), expr("end_station_id AS station_id")
        )
        .agg(count("*").alias("trips_ended"))
    )


def daily_fact(
    trips: DataFrame,
    arrival_day: ArrivalDay = "start",
    keep_arrivals_only: bool = False,
) -> DataFrame:
    """Compute departures, arrivals and mean reported duration per day and station.

    By default this is equivalent to `daily_departures` left-joined with `daily_arrivals`, so a
    station-day with only arrivals has no row. It needs one scan and one pre-aggregated shuffle, and
    also supports streaming DataFrames.
    """
    time_col = {"start": "starttime", "stop": "time"}[arrival_day]
    fact = (
        trip_ends(trips, "starttime", "tripduration")
        .filter(f"{time_col} IS NOT NULL AND station_id IS NOT NULL")
        .withColumn("duration", expr("IF(is_start, tripduration, NULL)"))
        .groupBy(to_day(time_col).alias("trip_date"), "station_id")
        .agg(
            expr("count_if(is_start) AS trips_started"),
            expr("count_if(NOT is_start) AS trips_ended"),
            rounded_mean("duration").alias("avg_trip_duration_sec"),
        )
    )
    return fact if keep_arrivals_only else fact.filter("trips_started > 0")


def find_fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new or changed rows of `after`, with `action` and `previous_trips_started`."""
    measures_sql = "struct(trips_started, trips_ended, avg_trip_duration_sec)"
    previous_df = before.selectExpr(
        "trip_date", "station_id", f"{measures_sql} AS earlier"
    )
    return (
        after.join(previous_df, ["trip_date", "station_id"], "left")
        .filter(f"earlier IS DISTINCT FROM {measures_sql}")
        .withColumn("action", expr("IF(earlier IS NULL, 'inserted', 'updated')"))
        .withColumn("previous_trips_started", col("earlier.trips_started"))
        .drop("earlier")
    )
