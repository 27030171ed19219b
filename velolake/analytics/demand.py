"""Time series reports on station demand.

Every report first aggregates trips by station and period. Window functions therefore process one
row per station and day, month or second, regardless of skew in the trip counts.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    expr,
    hour,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    weekday,
    year,
)

from velolake.functions.clock import to_day, month_index, truncate_to_month
from velolake.operators.facts import daily_departures, departures
from velolake.operators.skew import repartition_by_keys
from velolake.operators.stations import trip_ends
from velolake.sources.scratch import materialize

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def _station_date_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy("trip_date")


def _monthly_departures(trips: DataFrame) -> DataFrame:
    by_month = departures(trips).groupBy(
        "station_id", truncate_to_month("starttime").alias("trip_month")
    )
    return by_month.agg(count("*").alias("trips"))


def _extract_dock_events(trips: DataFrame) -> DataFrame:
    """Return departure and arrival events with a non-null station id and timestamp."""
    return trip_ends(trips).filter("station_id IS NOT NULL AND time IS NOT NULL")


def fill_daily_gaps(daily_counts: DataFrame, through: str = "trip_date") -> DataFrame:
    """Zero-fill `trips_started` for missing dates in the output of `daily_departures`.

    Each station's series runs from its first departure to its last departure or the date given by
    the SQL expression `through`, whichever is later.
    """
    last_day = f"coalesce(date_sub(next_date, 1), greatest(trip_date, {through}))"
    return (
        repartition_by_keys(daily_counts, "station_id")
        .withColumn("next_date", lead("trip_date").over(_station_date_window()))
        .withColumn(
            "day", expr(f"explode(sequence(0, datediff({last_day}, trip_date)))")
        )
        .selectExpr(
            "station_id",
            "date_add(trip_date, day) AS trip_date",
            "IF(day = 0, trips_started, 0) AS trips_started",
        )
    )


def monthly_top_stations(
    trips: DataFrame, stations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` start stations with their name and previous month's rank."""
    rank_window = Window.partitionBy("trip_month").orderBy(desc("trips"), "station_id")
    month_window = Window.partitionBy("station_id").orderBy(month_index("trip_month"))
    return (
        _monthly_departures(trips)
        .withColumn("station_rank", row_number().over(rank_window))
        .withColumn(
            "previous_rank",
            F.max("station_rank").over(month_window.rangeBetween(-1, -1)),
        )
        .filter(f"station_rank <= {top_n}")
        .join(stations, "station_id", "left")
        .select(
            "trip_month",
            "station_id",
            "station_rank",
            "trips",
            "previous_rank",
            "station_name",
        )
    )


def growth_by_month(trips: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in departures per station."""
    month_window = Window.partitionBy("station_id").orderBy("month_no")
    ytd_window = Window.partitionBy("station_id", year("trip_month")).orderBy(
        "month_no"
    )
    lagged_cols = {
        name: coalesce(
            F.sum("trips").over(month_window.rangeBetween(-months, -months)), lit(0)
        )
        for name, months in (("previous_month_trips", 1), ("previous_year_trips", 12))
    }
    return (
        _monthly_departures(trips)
        .withColumn("month_no", month_index("trip_month"))
        .withColumns(
            {**lagged_cols, "year_to_date_trips": F.sum("trips").over(ytd_window)}
        )
        .selectExpr(
            "station_id",
            "trip_month",
            "trips",
            *lagged_cols,
            "try_divide(trips - previous_month_trips, previous_month_trips) AS month_growth",
            "try_divide(trips - previous_year_trips, previous_year_trips) AS year_growth",
            "year_to_date_trips",
        )
    )


def pivot_departures_by_weekday(trips: DataFrame) -> DataFrame:
    """Pivot departures by weekday into 24 hourly rows per station, with each hour's share."""
    weekday_counts = [
        count_if(weekday("starttime") == i).alias(day) for i, day in enumerate(WEEKDAYS)
    ]
    map_entry = f"struct(start_hour, struct(trips, {', '.join(WEEKDAYS)}))"
    return (
        departures(trips)
        .groupBy("station_id", hour("starttime").alias("start_hour"))
        .agg(count("*").alias("trips"), *weekday_counts)
        .groupBy("station_id")
        .agg(
            expr(f"map_from_entries(collect_list({map_entry})) AS hours"),
            F.sum("trips").alias("total"),
        )
        .withColumn("start_hour", expr("explode(sequence(0, 23))"))
        .withColumn("counts", expr("try_element_at(hours, start_hour)"))
        .selectExpr(
            "station_id",
            "start_hour",
            *(f"coalesce(counts.{day}, 0) AS {day}" for day in WEEKDAYS),
            "coalesce(counts.trips, 0) / total AS hour_share",
        )
    )


def rolling_demand(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily departures with 7- and 28-day moving averages and a running total."""
    series = fill_daily_gaps(daily_departures(trips)).withColumn(
        "running_total", F.sum("trips_started").over(_station_date_window())
    )
    prior_total = expr("running_total - trips_started")
    moving_averages = {
        f"mean_{days}d": (
            (
                col("running_total")
                - lag(prior_total, days - 1).over(_station_date_window())
            )
            / days
        )
        for days in (7, 28)
    }
    columns = [
        "station_id",
        "trip_date",
        "trips_started",
        *moving_averages,
        "running_total",
    ]
    return series.withColumns(moving_averages).select(columns)


def detect_demand_anomalies(
    trips: DataFrame, weeks: int = 8, min_difference: int = 3
) -> DataFrame:
    """Find station-days with at least double or at most half the trailing same-weekday median."""
    lag_offsets = range(7, 7 * weeks + 1, 7)
    history = [
        lag("trips_started", days).over(_station_date_window()) for days in lag_offsets
    ]
    median = expr(f"(history[{(weeks - 1) // 2}] + history[{weeks // 2}]) / 2")
    anomaly = expr(
        "CASE WHEN trips_started >= 2 * usual_trips THEN 'spike'"
        " WHEN 2 * trips_started <= usual_trips THEN 'drop' END"
    )
    return (
        fill_daily_gaps(daily_departures(trips))
        .withColumn("history", sort_array(array(*history)))
        .filter("history[0] IS NOT NULL")
        .withColumn("usual_trips", median)
        .withColumn("anomaly", anomaly)
        .filter(
            f"anomaly IS NOT NULL AND abs(trips_started - usual_trips) >= {min_difference}"
        )
        .drop("history")
    )


def find_idle_periods(trips: DataFrame, min_days: int = 7) -> DataFrame:
    """Find periods of at least `min_days` with no trips at a previously active station.

    A period is `ongoing` if it extends to the latest date on which any station was active.
    """
    station_days = _extract_dock_events(trips).select(
        "station_id", to_day("time").alias("trip_date")
    )
    active_days = materialize(station_days.distinct())
    max_date = active_days.agg(F.max("trip_date")).scalar()
    return (
        active_days.withColumn(
            "next_date", lead("trip_date").over(_station_date_window())
        )
        .withColumn("idle_to", coalesce(date_sub("next_date", 1), max_date))
        .selectExpr(
            "station_id",
            "date_add(trip_date, 1) AS idle_from",
            "idle_to",
            "datediff(idle_to, trip_date) AS idle_days",
            "next_date IS NULL AS ongoing",
        )
        .filter(f"idle_days >= {min_days}")
    )


def compute_daily_inventory_needs(trips: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needs at midnight to meet that day's demand."""
    group_cols = ["station_id", "trip_date"]
    intraday_window = Window.partitionBy(*group_cols).orderBy("time")
    return (
        _extract_dock_events(trips)
        .groupBy("station_id", "time")
        .agg(expr("sum(IF(is_start, -1, 1)) AS change"))
        .withColumn("trip_date", to_day("time"))
        .withColumn("balance", F.sum("change").over(intraday_window))
        .groupBy(*group_cols)
        .agg(
            expr("min(struct(balance, time)) AS lowest"),
            expr("greatest(max(balance), 0) AS docks_needed"),
            expr("sum(change) AS closing_balance"),
        )
        .selectExpr(
            *group_cols,
            "greatest(-lowest.balance, 0) AS bikes_needed",
            "docks_needed",
            "closing_balance",
            "IF(lowest.balance < 0, lowest.time, NULL) AS lowest_at",
        )
    )
