"""One-step-ahead forecasts of departures, evaluated on a held-out period.

Trips are aggregated once, and the models are fitted on the counts before the test period. Every
feature uses only periods strictly before the one being predicted.

Counts are not clipped, so the forecasts can track growth of any size. The fit is robust to
outliers, such as those from a file ingested a thousand times.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    try_divide,
)

from velolake.analytics.demand import fill_daily_gaps
from velolake.functions.clock import hour_index, start_of_day
from velolake.models.linear import LinearModel
from velolake.operators.facts import daily_departures
from velolake.sources.scratch import materialize

DAY, WEEK = 24, 168

# Additive smoothing for the numerator and denominator, to keep ratios of small counts stable.
_PRIOR_TRIPS = 5

# These default weights are used when there is no training data.
_STATION_MODEL = LinearModel(
    {
        "mean_1d": 0,
        "mean_7d": 1,
        "mean_28d": 0,
        "mean_84d": 0,
        "weekday_mean": 0,
        "mean_28d * system_1d / nullif(system_28d, 0)": 0,
        "mean_84d * system_7d / nullif(system_84d, 0)": 0,
        "weekday_mean * system_7d / nullif(system_84d, 0)": 0,
    }
)
_HOURLY_MODEL = LinearModel(
    {
        "last_hour": 0,
        "daily_profile": 0,
        "weekly_profile": 1,
        "weekly_profile * pace_4h": 0,
        "weekly_profile * pace_24h": 0,
        "weekly_profile * pace_168h": 0,
    }
)

# The hourly series is partitioned into blocks; the feature lookback is shorter than one block.
_BLOCK_HOURS = 10 * WEEK


def _mean_of_lags(lags: range, window: WindowSpec) -> Column:
    """Return the mean of `actual_trips` at the given lags, using 0 before the series starts."""
    return sum(F.lag("actual_trips", lag, 0).over(window) for lag in lags) / len(lags)


def _forecast(model: LinearModel, features: DataFrame, is_test: str) -> DataFrame:
    fitted_model = model.fitted_to_counts(
        features.filter(f"NOT ({is_test})"), "actual_trips"
    )
    prediction = greatest(fitted_model.prediction(), lit(0.0))
    return features.filter(is_test).withColumn("predicted_trips", prediction)


def _filter_trips_through(trips: DataFrame, last_day: date) -> DataFrame:
    return trips.filter(col("starttime") < start_of_day(last_day + timedelta(days=1)))


def forecast_station_days(
    trips: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast each known station's departures on each test day from the preceding days.

    The model combines the station's rolling means and weekday seasonality, also scaled by the
    system-wide trend. `baseline_trips` is the seasonal naive forecast: the same day a week earlier.
    """
    station_window = Window.partitionBy("station_id").orderBy("trip_date")
    lookbacks = (1, 7, 28, 84)
    history_cols = {
        "opened_on": first("trip_date").over(station_window),
        "earlier_trips": F.sum("actual_trips").over(station_window)
        - col("actual_trips"),
        "earlier_days": count("*").over(station_window) - 1,
        "baseline_trips": F.lag("actual_trips", 7, 0).over(station_window),
        "weekday_mean": _mean_of_lags(range(7, 85, 7), station_window),
    }

    def rolling_mean(days: int) -> Column:
        """Compute the mean from running totals, since a sliding frame is re-summed for each row."""
        recent_trips = col("earlier_trips") - F.lag("earlier_trips", days, 0).over(
            station_window
        )
        return try_divide(recent_trips, least("earlier_days", lit(days)))

    is_test = f"trip_date >= DATE '{first_day}'"
    counts = materialize(
        daily_departures(_filter_trips_through(trips, last_day)).drop(
            "avg_trip_duration_sec"
        )
    )
    station_features = materialize(
        fill_daily_gaps(counts, through=f"DATE '{last_day}'")
        .withColumnRenamed("trips_started", "actual_trips")
        .withColumns(history_cols)
        .withColumns({f"mean_{days}d": rolling_mean(days) for days in lookbacks})
        .filter(f"opened_on < DATE '{first_day}'")
    )
    system_features = station_features.groupBy("trip_date").agg(
        *(F.sum(f"mean_{days}d").alias(f"system_{days}d") for days in lookbacks)
    )
    features = station_features.join(materialize(system_features), "trip_date")
    return _forecast(_STATION_MODEL, features, is_test).select(
        "station_id", "trip_date", "actual_trips", "baseline_trips", "predicted_trips"
    )


def _hourly_series(trips: DataFrame, first_hour: int, end_hour: int) -> DataFrame:
    """Return zero-filled counts per `hour`, where each `block` also includes the preceding block.

    Only blocks that overlap the test period or contain trips are generated, so that one outlier
    date far in the past does not add years of empty hours.
    """
    by_hour = trips.groupBy(hour_index("starttime").alias("hour"))
    counts = materialize(by_hour.agg(count("*").alias("actual_trips")))
    test_hours = trips.sparkSession.range(first_hour, end_hour, numPartitions=1)
    hours_expr = (
        f"sequence((block - 1) * {_BLOCK_HOURS}, (block + 1) * {_BLOCK_HOURS} - 1)"
    )
    return (
        counts.select("hour")
        .union(test_hours)
        .selectExpr(f"floor(hour / {_BLOCK_HOURS}) AS block")
        .distinct()
        .withColumn("hour", expr(f"explode({hours_expr})"))
        .filter(f"hour < {end_hour}")
        .join(counts, "hour", "left")
        .fillna(0, ["actual_trips"])
    )


def forecast_system_hours(
    trips: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forecast system-wide departures in each test hour from the preceding hours.

    The model scales the hour-of-week demand profile by the ratio of observed to expected demand in
    recent hours. `baseline_trips` is the same hour a week earlier.
    """
    epoch = date(1970, 1, 1)
    first_hour = (first_day - epoch).days * DAY
    end_hour = ((last_day - epoch).days + 1) * DAY
    block_window = Window.partitionBy("block").orderBy("hour")
    history_cols = {
        "last_hour": F.lag("actual_trips", 1, 0).over(block_window),
        "baseline_trips": F.lag("actual_trips", WEEK, 0).over(block_window),
        "daily_profile": _mean_of_lags(range(DAY, 2 * WEEK + 1, DAY), block_window),
        "weekly_profile": _mean_of_lags(range(WEEK, 8 * WEEK + 1, WEEK), block_window),
    }

    def demand_ratio(hours: int) -> Column:
        """Return observed / expected trips, trimming each maximum so a single spike is ignored."""
        trailing_window = block_window.rowsBetween(-hours, -1)
        observed, expected = (
            F.sum(column).over(trailing_window) - F.max(column).over(trailing_window)
            for column in ("actual_trips", "weekly_profile")
        )
        return (observed + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)

    features = materialize(
        _hourly_series(_filter_trips_through(trips, last_day), first_hour, end_hour)
        .withColumns(history_cols)
        .withColumns(
            {f"pace_{hours}h": demand_ratio(hours) for hours in (4, DAY, WEEK)}
        )
        .filter(f"hour >= block * {_BLOCK_HOURS}")
    )
    return _forecast(_HOURLY_MODEL, features, f"hour >= {first_hour}").selectExpr(
        f"TIMESTAMP_NTZ '{epoch}' + hour * INTERVAL 1 HOUR AS hour_start",
        "actual_trips",
        "baseline_trips",
        "predicted_trips",
    )
