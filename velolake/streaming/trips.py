"""Tables maintained incrementally from a stream of staged trips.

Aggregation jobs keep running aggregates in Spark's state store, pre-aggregated per task, and
upsert the keys changed by each batch. They write absolute values rather than deltas, which makes
batch replay idempotent. The stream must therefore contain the full trip history.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, lit, window
from pyspark.sql.streaming import StreamingQuery

from velolake.functions.clock import to_day, on_days
from velolake.operators.facts import daily_fact, departures
from velolake.operators.repeats import find_new_trips
from velolake.operators.stations import ATTRIBUTES, merge_stations, trip_ends
from velolake.sources.folder import Folder
from velolake.sources.scratch import materialized
from velolake.sources.warehouse import RELEASES_DIR, Draft, Release
from velolake.streaming.sink import Sink
from velolake.tables import DAILY_FACT, STAGING, STATIONS, Table, trip_table

LIVE_STATIONS = Table(
    "live_stations",
    {**STATIONS.columns, "last_loaded_at": "timestamp_ntz"},
    key=("station_id",),
    sort_by=("station_id",),
)

# Sorted by start time, so scans of a few days can skip the Parquet pages of all other days.
DISTINCT_TRIPS = replace(trip_table("distinct_trips"), sort_by=("starttime",))

SLIDING_DEPARTURES = Table(
    "sliding_departures",
    {
        "station_id": "bigint",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "departures": "bigint",
        "customer_departures": "bigint",
    },
    key=("station_id", "window_start"),
    time_column="window_start",
    sort_by=("station_id", "window_start"),
)

BIKE_REGISTER = Table(
    "bike_register",
    {
        "bikeid": "bigint",
        "trips": "bigint",
        "ridden_sec": "bigint",
        "first_start": "timestamp_ntz",
        "last_start": "timestamp_ntz",
        "last_stop": "timestamp_ntz",
        "last_station_id": "bigint",
    },
    key=("bikeid",),
    sort_by=("bikeid",),
    version="trips",
)


def read_trip_stream(spark: SparkSession, source_dir: str, **options: str) -> DataFrame:
    """Stream staged trips from Parquet files under a directory, passing `options` to the source.

    The directory must be append-only. Warehouse directories are rejected because they also contain
    superseded and uncommitted copies of rows, which the stream would double-count.
    """
    if Folder(spark, source_dir).lies_within(RELEASES_DIR):
        raise ValueError(
            f"{source_dir} belongs to a warehouse; stream from an append-only folder"
        )
    reader = spark.readStream.schema(STAGING.schema).options(**options)
    return reader.parquet(source_dir, recursiveFileLookup=True)


def _upsert_changes(
    aggregated_df: DataFrame, table: Table, sink: Sink
) -> StreamingQuery:
    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        # The upsert reads the batch several times, but state must be updated only once. It also
        # needs adaptive execution, disabled in the stream's own session, to split large months.
        with materialized(batch, reader=sink.warehouse.spark) as updates:
            draft.upsert(table, updates)

    sink.warehouse.create(table)
    return sink.start(table.name, aggregated_df, upsert_batch)


def maintain_daily_fact(trips: DataFrame, sink: Sink) -> StreamingQuery:
    """Incrementally update the daily fact table so that it matches a full rebuild.

    Arrivals are held in the state store until their station-day has its first departure.
    """
    return _upsert_changes(daily_fact(trips), DAILY_FACT, sink)


def sliding_departures(trips: DataFrame) -> DataFrame:
    """Count departures per station in 60-minute windows that slide every 30 minutes."""
    return (
        departures(trips)
        .groupBy("station_id", window("starttime", "60 minutes", "30 minutes"))
        .agg(
            count("*").alias("departures"),
            expr("count_if(usertype = 'Customer') AS customer_departures"),
        )
        .selectExpr(
            "station_id",
            "window.start AS window_start",
            "window.end AS window_end",
            "departures",
            "customer_departures",
        )
    )


def maintain_sliding_departures(trips: DataFrame, sink: Sink) -> StreamingQuery:
    """Keep the `sliding_departures` table up to date."""
    return _upsert_changes(sliding_departures(trips), SLIDING_DEPARTURES, sink)


def bike_register(trips: DataFrame) -> DataFrame:
    """Return each bike's usage totals and the end time and station of its latest trip."""
    last_trip = "struct(starttime AS last_start, stoptime AS last_stop, end_station_id AS last_station_id)"
    return (
        trips.filter("bikeid IS NOT NULL AND starttime IS NOT NULL")
        .groupBy("bikeid")
        .agg(
            count("*").alias("trips"),
            expr("coalesce(sum(tripduration), 0) AS ridden_sec"),
            F.min("starttime").alias("first_start"),
            expr(f"max({last_trip}) AS last_trip"),
        )
        .select("bikeid", "trips", "ridden_sec", "first_start", "last_trip.*")
    )


def maintain_bike_register(trips: DataFrame, sink: Sink) -> StreamingQuery:
    """Keep the `bike_register` table up to date; each batch writes only the bikes it changed."""
    return _upsert_changes(bike_register(trips), BIKE_REGISTER, sink)


def get_latest_stations(trips: DataFrame) -> DataFrame:
    """Return each station's most recently loaded non-null attributes, breaking ties by max value."""
    latest_attrs = [
        expr(
            f"max(IF({name} IS NULL, NULL, struct(loaded_at, {name}))).{name} AS {name}"
        )
        for name in ATTRIBUTES
    ]
    endpoints = trip_ends(trips, "loaded_at").filter("station_id IS NOT NULL")
    return endpoints.groupBy("station_id").agg(
        *latest_attrs, F.max("loaded_at").alias("last_loaded_at")
    )


def maintain_stations(trips: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain a dimension table with each station's latest name and coordinates.

    It is seeded from the existing station dimension, whose values remain until a load updates them.
    """
    with sink.warehouse.draft() as draft:
        if LIVE_STATIONS.name not in draft.tables:
            draft.create(STATIONS)
            seed_stations = draft.read(STATIONS).withColumn("last_loaded_at", lit(None))
            draft.append(LIVE_STATIONS, seed_stations)

    def merge_batch(draft: Draft, updates: DataFrame) -> None:
        draft.replace(LIVE_STATIONS, merge_stations(draft.read(LIVE_STATIONS), updates))

    return sink.start(LIVE_STATIONS.name, get_latest_stations(trips), merge_batch)


def append_with_start_day(draft: Draft, trips: DataFrame) -> None:
    """Append deduplicated trips with an extra `start_day` column for predicate pushdown.

    Spark can skip Parquet pages on date columns, but not on `timestamp_ntz` columns.
    """
    trips_with_day = trips.withColumn("start_day", to_day("starttime"))
    draft.append(DISTINCT_TRIPS, trips_with_day, notes=["start_day"])


def read_trips_on_same_days(release: Release, trips: DataFrame) -> DataFrame:
    """Read the stored distinct trips whose start day, including null, also occurs in `trips`."""
    days = [day for (day,) in trips.select(to_day("starttime")).distinct().collect()]
    months = {day.year * 100 + day.month if day else 0 for day in days}
    table_with_day = replace(
        DISTINCT_TRIPS, columns={**DISTINCT_TRIPS.columns, "start_day": "date"}
    )
    day_filter = isnull("start_day") | on_days("start_day", filter(None, days))
    return release.read(table_with_day, months).filter(day_filter)


def maintain_distinct_trips(trips: DataFrame, sink: Sink) -> StreamingQuery:
    """Deduplicate the stream, appending only the first occurrence of each trip.

    Each batch is deduplicated against the target table, reading only the days it touches.
    `dropDuplicates` would keep a second copy of every trip in the state store indefinitely.
    """

    def append_new_trips(draft: Draft, batch: DataFrame) -> None:
        append_with_start_day(
            draft, find_new_trips(batch, read_trips_on_same_days(draft, batch))
        )

    sink.warehouse.create(DISTINCT_TRIPS)
    return sink.start(DISTINCT_TRIPS.name, trips, append_new_trips)
