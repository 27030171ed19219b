"""Predict trip duration from features available at the start of the trip."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, rint

from velolake.analytics.places import located_trips
from velolake.functions.clock import start_of_day
from velolake.functions.geo import TRIP_END, TRIP_START, distance_km
from velolake.functions.measures import trip_duration
from velolake.models.linear import LinearModel

# Distance bin width. Coordinates are no more precise, and binning lets most trips share features.
_KM_STEP = 0.02

# The target is log seconds, so effects are multiplicative and outliers such as unreturned bikes have
# little influence. Without training data, the default weights imply about 9 km/h in a straight line.
_MODEL = LinearModel(
    {
        "ln(km + 0.1)": 1,
        "ln(km + 1)": 0,
        "km < 0.025": 0,
        "start_station_id = end_station_id": 0,
        "usertype = 'Customer'": 0,
        "usertype = 'Subscriber'": 0,
        "lower(rideable_type) = 'electric_bike'": 0,
        "weekday(starttime) >= 5": 0,
        "weekday(starttime) < 5 AND hour(starttime) IN (7, 8, 9, 16, 17, 18)": 0,
        "year(starttime) - birth_year >= 50": 0,
    },
    intercept=6,
)


def predict_durations(trips: DataFrame, test_from: date) -> DataFrame:
    """Fit on trips before `test_from` and predict durations from that day on.

    Only trips with coordinates and a positive duration are used.
    """
    km = rint(distance_km(TRIP_START, TRIP_END) / _KM_STEP) * _KM_STEP
    valid_trips = (
        located_trips(trips)
        .withColumns({"km": km, "actual_sec": trip_duration()})
        .filter("actual_sec > 0")
    )
    is_test = col("starttime") >= start_of_day(test_from)
    model = _MODEL.fitted(
        valid_trips.filter(~is_test), "ln(actual_sec)", usual_error=0.15
    )
    return valid_trips.filter(is_test).select(
        "ride_id",
        "bikeid",
        "starttime",
        "start_station_id",
        "end_station_id",
        "actual_sec",
        exp(model.prediction()).alias("predicted_sec"),
    )
