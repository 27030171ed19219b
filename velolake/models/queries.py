"""Predefined queries that run the models on the staged trips in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from velolake.models import demand, duration, station_kinds, user_type
from velolake.sources.datasets import read_trips

# Holdout periods. The models are trained on earlier data.
FORECAST_DAYS = (date(2025, 11, 1), date(2026, 1, 31))
TRIP_HOLDOUT_START = date(2025, 10, 1)


def forecast_station_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's departures one day ahead over a three-month holdout period."""
    return demand.forecast_station_days(read_trips(spark, data_dir), *FORECAST_DAYS)


def forecast_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast system-wide departures one hour ahead over a three-month holdout period."""
    return demand.forecast_system_hours(read_trips(spark, data_dir), *FORECAST_DAYS)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual durations of held-out trips."""
    return duration.predict_durations(read_trips(spark, data_dir), TRIP_HOLDOUT_START)


def infer_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a casual rider took each unlabelled or held-out trip."""
    return user_type.score_user_types(read_trips(spark, data_dir), TRIP_HOLDOUT_START)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by their hourly departure profiles."""
    return station_kinds.cluster_stations(read_trips(spark, data_dir))
