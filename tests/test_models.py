"""Test that the models beat simple baselines on held-out data without target leakage."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from tests.support import connect_duckdb, frame, collect_records, trip
from velolake.analytics.places import located_trips
from velolake.definitions import load_sql_definition
from velolake.models import demand, duration, queries, station_kinds, user_type
from velolake.models.examples import build_weighted_examples
from velolake.sources.datasets import read_trips
from velolake.tables import STAGING


@pytest.fixture(params=["tiny_dir", "sample_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def table(df):
    return df.toArrow().to_pandas()


def error_ratio(forecast):
    assert (
        np.isfinite(forecast.predicted_trips).all()
        and (forecast.predicted_trips >= 0).all()
    )
    errors = forecast[["predicted_trips", "baseline_trips"]].sub(
        forecast.actual_trips, axis=0
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean())
    return model_rmse / baseline_rmse


def test_station_forecast_beats_seasonal_naive_baseline(spark, realistic_dir):
    departures = connect_duckdb(realistic_dir).sql(
        load_sql_definition("velolake.operators", "daily_departures")
    )
    counts = {(station, day): trips for day, station, trips, _ in departures.fetchall()}
    days = pd.date_range(*queries.FORECAST_DAYS).date
    stations = sorted({station for station, day in counts if day < days[0]})
    expected = [
        (
            station,
            day,
            counts.get((station, day), 0),
            counts.get((station, day - timedelta(7)), 0),
        )
        for station in stations
        for day in days
    ]
    forecast = table(queries.forecast_station_demand(spark, realistic_dir))
    assert sorted(forecast.iloc[:, :4].itertuples(index=False, name=None)) == expected
    assert error_ratio(forecast) <= 0.95


def test_hourly_forecast_beats_seasonal_naive_baseline(spark, realistic_dir):
    hourly_sql = (
        "SELECT date_trunc('hour', starttime), count(*) FROM stg_trips GROUP BY ALL"
    )
    counts = dict(connect_duckdb(realistic_dir).sql(hourly_sql).fetchall())
    hours = pd.date_range("2025-11-01", "2026-01-31 23:00", freq="h")
    expected = [
        (hour, counts.get(hour, 0), counts.get(hour - timedelta(7), 0))
        for hour in hours
    ]
    forecast = table(queries.forecast_hourly_demand(spark, realistic_dir))
    assert sorted(forecast.iloc[:, :3].itertuples(index=False, name=None)) == expected
    assert error_ratio(forecast) <= 0.85


@pytest.mark.parametrize(
    ("forecast", "keys"),
    [
        (demand.forecast_station_days, ["trip_date", "station_id"]),
        (demand.forecast_system_hours, ["hour_start"]),
    ],
)
def test_forecasts_do_not_leak_current_or_future_trips(spark, tiny_dir, forecast, keys):
    def predict_through_cutoff(trips_df):
        df = forecast(trips_df, *queries.FORECAST_DAYS).where(
            f"{keys[0]} <= '2025-12-15'"
        )
        return table(df.orderBy(keys)).predicted_trips.to_numpy()

    trips_df = read_trips(spark, tiny_dir)
    station = trips_df.where("start_station_id IS NOT NULL").first().start_station_id
    spike_df = frame(spark, STAGING, [trip("2025-12-15 00:00", origin=station)] * 500)
    perturbed_df = trips_df.where("starttime < '2025-12-15'").union(spike_df)
    assert predict_through_cutoff(perturbed_df) == pytest.approx(
        predict_through_cutoff(trips_df)
    )


@pytest.mark.parametrize("flooded_at", ["2025-05-14 08:10", "2025-12-10 17:20"])
@pytest.mark.parametrize(
    ("forecast", "worst_ratio"),
    [(demand.forecast_station_days, 0.95), (demand.forecast_system_hours, 0.85)],
)
def test_forecasts_are_robust_to_heavily_duplicated_trip(
    spark, sample_dir, forecast, worst_ratio, flooded_at
):
    df = read_trips(spark, sample_dir)
    station = df.where("start_station_id IS NOT NULL").first().start_station_id
    spike_df = frame(
        spark, STAGING, [trip(flooded_at, origin=station)] * (df.count() // 2)
    )
    assert (
        error_ratio(table(forecast(df.union(spike_df), *queries.FORECAST_DAYS)))
        <= worst_ratio
    )


@pytest.mark.parametrize(
    ("forecast", "worst_ratio"),
    [(demand.forecast_station_days, 0.95), (demand.forecast_system_hours, 0.85)],
)
def test_forecasts_adapt_to_twentyfold_demand_increase(
    spark, large_dir, forecast, worst_ratio
):
    sample_filter = "pmod(xxhash64(starttime, start_station_id), 20) = 0"
    trips_df = read_trips(spark, large_dir).where(
        f"starttime >= '2025-11-01' OR {sample_filter}"
    )
    assert error_ratio(table(forecast(trips_df, *queries.FORECAST_DAYS))) <= worst_ratio


def test_example_weights_equal_uncapped_row_counts(spark):
    df = spark.range(1000).selectExpr("id < 900 AS is_common")
    assert dict(build_weighted_examples(df, ["is_common"]).collect()) == {
        True: 900,
        False: 100,
    }


def test_duration_model_beats_median_baseline(spark, realistic_dir):
    located_sql = load_sql_definition("velolake.analytics", "located_trips")
    trips = (
        connect_duckdb(realistic_dir)
        .sql(f"FROM ({located_sql}) WHERE duration > 0")
        .df()
    )
    predictions = table(queries.predict_trip_duration(spark, realistic_dir))
    assert sorted(predictions.actual_sec) == sorted(
        trips.duration[trips.starttime >= "2025-10-01"]
    )
    train_median = trips.duration[trips.starttime < "2025-10-01"].median()
    model_error, baseline_error = (
        np.abs(np.log(predicted / predictions.actual_sec)).to_numpy().mean()
        for predicted in (predictions.predicted_sec, train_median)
    )
    assert model_error <= 0.6 * baseline_error


def test_duration_model_is_robust_to_heavily_duplicated_outlier(spark, sample_dir):
    df = read_trips(spark, sample_dir)
    train_row = collect_records(
        located_trips(df).where("starttime < '2025-01-01'").limit(1)
    )[0]
    outliers_df = frame(
        spark, STAGING, [train_row | {"tripduration": 100_000}] * (df.count() // 2)
    )
    result = table(
        duration.predict_durations(df.union(outliers_df), queries.TRIP_HOLDOUT_START)
    )
    model_error, baseline_error = (
        np.abs(np.log(predicted / result.actual_sec)).mean()
        for predicted in (result.predicted_sec, result.actual_sec.median())
    )
    assert model_error <= 0.6 * baseline_error


def test_duration_predictions_do_not_leak_stop_time(spark, tiny_dir):
    def predict(df):
        predictions_df = duration.predict_durations(df, queries.TRIP_HOLDOUT_START)
        return sorted(table(predictions_df).predicted_sec)

    df = read_trips(spark, tiny_dir).where("stoptime > starttime")
    delayed_stop = expr(
        "IF(starttime >= '2025-10-01', stoptime + INTERVAL 1 HOUR, stoptime)"
    )
    assert predict(df.withColumn("stoptime", delayed_stop)) == pytest.approx(
        predict(df)
    )


def test_user_type_model_meets_holdout_auc_threshold(spark, realistic_dir):
    scores = table(queries.infer_user_type(spark, realistic_dir))
    expected = connect_duckdb(realistic_dir).sql(
        "SELECT starttime FROM stg_trips WHERE starttime IS NOT NULL AND (usertype IS NULL"
        " OR usertype IN ('Customer', 'Subscriber') AND starttime >= '2025-10-01')"
    )
    assert sorted(scores.starttime) == sorted(expected.df().starttime)
    labelled = scores.dropna(subset="usertype")
    is_customer = labelled.usertype == "Customer"
    mean_rank = labelled.customer_probability.rank()[is_customer].mean()
    roc_auc = (mean_rank - (is_customer.sum() + 1) / 2) / (~is_customer).sum()
    assert roc_auc >= (0.75 if len(labelled) >= 1000 else 0.6)


def test_station_clusters_are_compact_and_numbered_by_min_station_id(
    spark, realistic_dir
):
    departures = (
        connect_duckdb(realistic_dir)
        .sql("SELECT start_station_id, starttime FROM stg_trips")
        .df()
    )
    departures = departures.dropna()
    counts = pd.crosstab(departures.start_station_id, departures.starttime.dt.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    clusters = table(
        queries.cluster_station_profiles(spark, realistic_dir).orderBy("station_id")
    )
    assert list(clusters.station_id) == list(counts.index)
    assert list(clusters.departures) == list(counts.sum(axis=1))
    assert list(clusters.peak_hour) == list(counts.idxmax(axis=1))
    assert list(clusters.cluster_no.unique()) == [1, 2, 3]

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = clusters.cluster_no - 1
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(3)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.8 * total_sum_of_squares


def test_user_type_model_handles_single_training_label_and_unseen_categories(spark):
    rows = [
        trip("2025-01-06 00:10", usertype="Subscriber"),
        trip("2025-01-06 01:10", usertype="Subscriber"),
        trip("2025-12-06 23:00", tripduration=90_000, gender=2),
    ]
    scores_df = user_type.score_user_types(
        frame(spark, STAGING, rows), queries.TRIP_HOLDOUT_START
    )
    assert [row.customer_probability for row in scores_df.collect()] == [0]


@pytest.mark.parametrize(
    "query", [queries.infer_user_type, queries.cluster_station_profiles]
)
def test_models_run_in_session_with_observed_metrics(spark, tiny_dir, query):
    """Observed metrics make the session non-serialisable, so models must not send it to tasks."""
    spark.range(1).observe(Observation(), count("*")).collect()
    assert len(table(query(spark, tiny_dir))) > 0


def test_two_distinct_profiles_produce_two_clusters(spark):
    hours = {5: "17", 6: "08", 7: "17"}
    rows = [
        trip(f"2025-01-01 {hour}:00", origin=station) for station, hour in hours.items()
    ] * 20
    clusters_df = station_kinds.cluster_stations(frame(spark, STAGING, rows)).orderBy(
        "station_id"
    )
    assert [row.cluster_no for row in clusters_df.collect()] == [1, 2, 1]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "lowest", "highest"),
    [
        (queries.forecast_station_demand, 0, 1e9),
        (queries.forecast_hourly_demand, 0, 1e9),
        (queries.predict_trip_duration, 1e-9, 1e30),
        (queries.infer_user_type, 0, 1),
        (queries.cluster_station_profiles, 1, 3),
    ],
)
def test_predictions_stay_in_range_for_edge_cases(
    spark, request, folder, query, lowest, highest
):
    predictions = table(query(spark, request.getfixturevalue(folder))).iloc[:, -1]
    assert predictions.between(lowest, highest).all()
