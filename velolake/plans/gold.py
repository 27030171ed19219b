"""Build and publish the gold tables: station dimension, year slice and daily fact."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from velolake.functions.clock import to_day, start_of_day, truncate_to_month
from velolake.operators.facts import daily_fact, find_fact_changes, slice_year
from velolake.operators.keys import find_key_violations
from velolake.operators.stations import (
    merge_stations,
    stations_from_observations,
    station_sightings,
)
from velolake.session import run_concurrently
from velolake.sources.warehouse import Draft, Warehouse
from velolake.tables import DAILY_FACT, STAGING, STATIONS, Table, year_slice_table

_MAX_VIOLATIONS_SHOWN = 5

# Station observations per month of staging, stored to avoid rescanning unchanged months.
MONTHLY_OBSERVATIONS = Table(
    "station_sightings",
    {"trip_month": "date", **STATIONS.columns},
    time_column="trip_month",
)


class KeyConstraintError(Exception):
    """The new gold tables violate a primary or foreign key constraint and were not published."""


def _merge_observations(draft: Draft, observations: DataFrame) -> DataFrame:
    draft.create(STATIONS)
    merged_df = merge_stations(
        draft.read(STATIONS), stations_from_observations(observations)
    )
    return draft.replace(STATIONS, merged_df, notes=["action"])


def upsert_stations(draft: Draft, trips: DataFrame) -> DataFrame:
    """Upsert the trips' stations into the dimension and return it with each station's `action`."""
    return _merge_observations(draft, station_sightings(trips))


def replace_year_slice(draft: Draft, trips: DataFrame, year: int) -> DataFrame:
    """Overwrite the year slice with the trips that started in `year`, and return them."""
    return draft.replace(year_slice_table(year), slice_year(trips, year))


def replace_daily_fact(draft: Draft, trips: DataFrame) -> DataFrame:
    """Overwrite the whole daily fact table with the aggregates of `trips`, and return it."""
    return draft.replace(DAILY_FACT, daily_fact(trips))


def _write_gold(
    draft: Draft, write_stations: Callable, write_slice: Callable, write_fact: Callable
) -> None:
    """Run the three writes concurrently, validating keys without waiting for the slice write."""

    def write_and_validate_keys() -> None:
        run_concurrently(spark, write_stations, write_fact)
        violations = find_key_violations(draft.read(STATIONS), draft.read(DAILY_FACT))
        if examples := violations.take(_MAX_VIOLATIONS_SHOWN):
            raise KeyConstraintError(
                f"Gold was not published; among the violations: {examples}"
            )

    spark = draft.warehouse.spark
    run_concurrently(spark, write_and_validate_keys, write_slice)


def publish_gold(warehouse: Warehouse, trips: DataFrame, year: int) -> None:
    """Rebuild the three gold tables from the trips, validate their keys, and publish atomically."""
    with warehouse.draft() as draft:
        _write_gold(
            draft,
            write_stations=lambda: upsert_stations(draft, trips),
            write_slice=lambda: replace_year_slice(draft, trips, year),
            write_fact=lambda: replace_daily_fact(draft, trips),
        )


def _monthly_observations(trips: DataFrame) -> DataFrame:
    return station_sightings(trips, truncate_to_month("starttime").alias("trip_month"))


def _update_stations(draft: Draft) -> None:
    if draft.derive(MONTHLY_OBSERVATIONS, STAGING, _monthly_observations):
        _merge_observations(draft, draft.read(MONTHLY_OBSERVATIONS))


def _update_slice(draft: Draft, year: int) -> None:
    table = year_slice_table(year, arrive_by_month=draft.months(STAGING) is not None)
    draft.derive(table, STAGING, lambda trips: slice_year(trips, year))


def sync_gold_from_staging(draft: Draft, year: int) -> None:
    """Rebuild the draft's gold tables for the months that changed in staging."""
    _write_gold(
        draft,
        write_stations=lambda: _update_stations(draft),
        write_slice=lambda: _update_slice(draft, year),
        write_fact=lambda: draft.derive(DAILY_FACT, STAGING, daily_fact),
    )


def update_gold(warehouse: Warehouse, year: int) -> None:
    """Update gold incrementally, with the same result as `publish_gold` on all of staging.

    Only changed months are read, so the cost scales with the few months a daily load touches
    rather than with the full history.
    """
    with warehouse.draft() as draft:
        sync_gold_from_staging(draft, year)


def apply_new_trips(
    warehouse: Warehouse, trips: DataFrame, new_trips: DataFrame
) -> DataFrame:
    """Update the daily fact table incrementally after `new_trips` were added to `trips`.

    Only the days on which new trips started are recomputed, and only their months are rewritten.
    Those days are recomputed from all trips rather than incremented, so the call is idempotent.
    Returns the fact rows that changed.
    """
    start_days = (
        new_trips.filter("starttime IS NOT NULL").select(to_day("starttime")).distinct()
    )
    days = [day for (day,) in start_days.collect()]
    months = {day.year * 100 + day.month for day in days}
    with warehouse.draft() as draft:
        draft.create(DAILY_FACT)
        existing_df = draft.read(DAILY_FACT, months)
        if days:
            date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
            # A predicate on the uncast column is pushed down, so the source may skip files.
            recent_trips = trips.filter(trips["starttime"] >= start_of_day(min(days)))
            recomputed_df = daily_fact(
                recent_trips.filter(f"CAST(starttime AS DATE) IN ({date_literals})")
            )
            unchanged_df = existing_df.filter(f"trip_date NOT IN ({date_literals})")
            draft.replace(DAILY_FACT, unchanged_df.unionByName(recomputed_df), months)
    return find_fact_changes(existing_df, draft.read(DAILY_FACT, months))
