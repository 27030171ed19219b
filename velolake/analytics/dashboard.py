"""Aggregations for the dashboard."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    desc,
    expr,
    grouping_id,
    hour,
    month,
    row_number,
    shiftright,
    struct,
)

from velolake.analytics.routes import ROUTE, route_counts
from velolake.functions.clock import truncate_to_month
from velolake.functions.measures import (
    exact_sum,
    rounded_mean,
    rounded_ratio,
    trip_duration,
)
from velolake.operators.facts import slice_year
from velolake.operators.medians import compute_medians
from velolake.operators.skew import repartition_by_keys
from velolake.tables import Table

CUBE_DIMENSIONS = ("trip_month", "start_hour", "usertype", "rideable_type")

CUBE = Table(
    "dashboard_cube",
    {
        "rolled_up": "int",
        "trip_month": "date",
        "start_hour": "int",
        "usertype": "string",
        "rideable_type": "string",
        "trips": "bigint",
        "start_stations": "bigint",
        "avg_trip_duration_sec": "bigint",
    },
    sort_by=("rolled_up", *CUBE_DIMENSIONS),
)


def rank_station_pairs(
    trips: DataFrame, stations: DataFrame, top_n: int = 20
) -> DataFrame:
    """Rank the `top_n` station pairs by trip count, with names from the station dimension."""
    sort_cols = [desc("trips"), *ROUTE]
    pairs = route_counts(trips).orderBy(*sort_cols).limit(top_n)
    pairs = pairs.withColumn("pair_rank", row_number().over(Window.orderBy(*sort_cols)))
    for prefix in ("start", "end"):
        names = stations.select("station_id", "station_name")
        names = names.toDF(f"{prefix}_station_id", f"{prefix}_station_name")
        pairs = pairs.join(names, f"{prefix}_station_id", "left")
    return pairs.select(
        *ROUTE, "pair_rank", "trips", "start_station_name", "end_station_name"
    )


def hourly_durations(trips: DataFrame) -> DataFrame:
    """Return the trip count, non-null duration count and rounded mean duration per start hour."""
    return (
        trips.filter("starttime IS NOT NULL")
        .withColumn("duration", trip_duration())
        .groupBy(hour("starttime").alias("start_hour"))
        .agg(
            count("*").alias("trips"),
            count("duration").alias("timed_trips"),
            rounded_mean("duration").alias("avg_trip_duration_sec"),
        )
    )


def user_type_shares(trips: DataFrame) -> DataFrame:
    """Return the count and share of trips per user type, treating null as its own group."""
    counts = trips.groupBy("usertype").agg(count("*").alias("trips"))
    return counts.withColumn(
        "trip_share", col("trips") / counts.agg(F.sum("trips")).scalar()
    )


def monthly_volume(trips: DataFrame, year: int) -> DataFrame:
    """Count trips per month for the given year."""
    by_month = slice_year(trips, year).groupBy(month("starttime").alias("month_no"))
    return by_month.agg(count("*").alias("trips"))


def build_dashboard_cube(trips: DataFrame) -> DataFrame:
    """Aggregate dashboard metrics for every grouping set, identified by the `rolled_up` bitmask.

    Trips are pre-aggregated at the finest grain, so the cube's 16x row expansion applies to the
    aggregate instead of the raw trips. Distinct stations are tracked in 64-bit bitmaps, which roll
    up exactly and need far fewer rows than individual station ids.
    """
    station_bit = "shiftleft(1L, int(start_station_id & 63))"
    sum_exprs = [
        F.sum(name).alias(name) for name in ("trips", "timed_trips", "seconds")
    ]
    pre_aggregated = (
        trips.filter("starttime IS NOT NULL")
        .withColumns(
            {
                "trip_month": truncate_to_month("starttime"),
                "start_hour": hour("starttime"),
                "duration": trip_duration(),
                "word_no": shiftright("start_station_id", 6),
            }
        )
        .groupBy("word_no", *CUBE_DIMENSIONS)
        .agg(
            count("*").alias("trips"),
            count("duration").alias("timed_trips"),
            exact_sum("duration").alias("seconds"),
            expr(f"bit_or({station_bit}) AS stations"),
        )
    )
    grouping_sets = [
        ["word_no", *subset]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    return (
        repartition_by_keys(pre_aggregated, "word_no")
        .groupingSets(grouping_sets, "word_no", *CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            bit_or("stations").alias("stations"),
            *sum_exprs,
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            F.sum("trips").alias("trips"),
            expr("coalesce(sum(bit_count(stations)), 0) AS start_stations"),
            rounded_ratio(F.sum("seconds"), F.sum("timed_trips")).alias(
                "avg_trip_duration_sec"
            ),
        )
    )


def demographics(trips: DataFrame) -> DataFrame:
    """Return trip count, share within user type and median reported duration by gender and age."""
    group_cols = ["usertype", "gender", "age_band"]
    age = "year(starttime) - birth_year"
    riders = trips.filter(
        "starttime IS NOT NULL AND coalesce(birth_year, gender) IS NOT NULL"
    )
    riders = riders.withColumn(
        "age_band", expr(f"IF({age} < 0, NULL, {age} - ({age}) % 10)")
    )
    # Window partitions stay small: at most one row per gender and ten-year age band.
    share = col("group_size") / F.sum("group_size").over(
        Window.partitionBy("group.usertype")
    )
    return (
        compute_medians(
            riders.withColumn("group", struct(*group_cols)), ["group"], "tripduration"
        )
        .withColumn("usertype_share", share)
        .selectExpr(
            "group.*",
            "group_size AS trips",
            "usertype_share",
            "median AS median_duration_sec",
        )
    )
