"""Classification of riders as casual riders or subscribers from trip features.

All features are categorical with low cardinality, so the labelled trips aggregate into a small
number of weighted examples.
"""

from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    get,
    isnull,
    lit,
    try_divide,
    when,
)

from velolake.functions.clock import start_of_day
from velolake.functions.geo import (
    TRIP_END,
    TRIP_START,
    distance_km,
    has_valid_coordinates,
)
from velolake.functions.measures import trip_duration
from velolake.models.examples import build_weighted_examples

_IS_LABELLED = "usertype IN ('Customer', 'Subscriber')"


def _bucket_sql(value: str, max_value: int) -> str:
    """Return bucket index SQL: 0 for null, else 1 + the integer part clamped to 0..`max_value`."""
    return f"IF({value} IS NULL, 0, 1 + int(least(greatest({value}, 0), {max_value})))"


_FEATURES = {
    "hour_class": "hour(starttime) + IF(weekday(starttime) >= 5, 24, 0)",
    "speed_class": f"2 * {_bucket_sql('km_per_hour', 25)} + IF(is_electric, 1, 0)",
    "duration_class": _bucket_sql("log2(duration / 60)", 8),
    "age_class": _bucket_sql("(year(starttime) - birth_year) / 10", 7),
    "gender_class": _bucket_sql("gender", 2),
}


def _with_features(trips: DataFrame) -> DataFrame:
    km = when(
        has_valid_coordinates(TRIP_START) & has_valid_coordinates(TRIP_END),
        distance_km(TRIP_START, TRIP_END),
    )
    measures = {
        "duration": trip_duration(),
        "km_per_hour": try_divide(km * 3600, trip_duration()),
        "is_electric": expr("lower(rideable_type) = 'electric_bike'"),
    }
    feature_cols = {name: expr(feature) for name, feature in _FEATURES.items()}
    return trips.withColumns(measures).withColumns(feature_cols)


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as an expression that looks up category weights.

    Unlike the model's `transform`, this avoids building a vector per trip. Unseen categories get a
    weight of 0.
    """
    encoded_cols = [f"{name}_vector" for name in _FEATURES]
    encoder = OneHotEncoder(
        inputCols=list(_FEATURES), outputCols=encoded_cols, dropLast=False
    )
    encoder_model = encoder.fit(examples)
    assembler = VectorAssembler(inputCols=encoded_cols, outputCol="features")
    classifier = LogisticRegression(
        family="binomial", weightCol="weight", regParam=0.003, tol=1e-4
    )
    model = classifier.fit(assembler.transform(encoder_model.transform(examples)))
    weights = np.split(
        model.coefficients.toArray(), np.cumsum(encoder_model.categorySizes)[:-1]
    )
    log_odds = model.intercept + sum(
        coalesce(get(lit(category_weights.tolist()), name), lit(0.0))
        for name, category_weights in zip(_FEATURES, weights)
    )
    return 1 / (1 + exp(-log_odds))


def score_user_types(trips: DataFrame, holdout_start: date) -> DataFrame:
    """Predict the probability that a trip's user type is Customer.

    Trains on labelled trips before `holdout_start`. Scores trips with no user type and, as a test
    set, labelled trips on or after that date.
    """
    features_df = _with_features(trips.filter("starttime IS NOT NULL"))
    is_test = col("starttime") >= start_of_day(holdout_start)
    train_df = features_df.filter(expr(_IS_LABELLED) & ~is_test)
    train_df = train_df.withColumn("label", expr("double(usertype = 'Customer')"))
    examples = build_weighted_examples(train_df, [*_FEATURES, "label"])
    scoring_df = features_df.filter(isnull("usertype") | (expr(_IS_LABELLED) & is_test))
    output_cols = ["ride_id", "bikeid", "starttime", "start_station_id", "usertype"]
    probability = lit(0.5) if examples is None else _fit_probability_expr(examples)
    return scoring_df.select(*output_cols, probability.alias("customer_probability"))
