"""Deduplication of trips delivered more than once, as exact duplicates or reissued rides.

Rows are selected with `min` and `max` rather than a window function, so partial aggregation reduces
even a very large group of duplicates to one row per task before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, count, expr, lit, struct, xxhash64

from velolake.functions.ordering import nulls_last
from velolake.layouts import TRIP_COLUMNS
from velolake.operators.skew import BROADCAST_BYTES, fits_broadcast, lookup_join

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def deduplicate_trips(staged_df: DataFrame) -> DataFrame:
    """Return one row per trip, with its original row count as `copies`.

    Trips are keyed by ride id, or by all trip columns if it is null. Rows are ranked by latest load
    time, then latest stop time, then lowest source file, then lowest values, with nulls last.
    """
    value_cols = [column for column in TRIP_COLUMNS if column != "ride_id"]
    load_order = expr(f"{_EPOCH} - loaded_at AS load_order")
    stop_order = expr(f"struct(stoptime IS NULL, {_EPOCH} - stoptime) AS stop_order")
    row_count = count("*").alias("copies")
    metadata_cols = ["best.source_file", "best.loaded_at", "copies"]

    deduped_by_values = (
        staged_df.filter("ride_id IS NULL")
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.min(struct(load_order, "source_file", "loaded_at")).alias("best"),
            row_count,
        )
        .select(*TRIP_COLUMNS, *metadata_cols)
    )
    value_order = nulls_last(value_cols).alias("trip")
    sort_key = struct(load_order, stop_order, "source_file", value_order, "loaded_at")
    deduped_by_ride_id = (
        staged_df.filter("ride_id IS NOT NULL")
        .groupBy("ride_id")
        .agg(F.min(sort_key).alias("best"), row_count)
        .select(
            "ride_id", *(f"best.trip.{column}" for column in value_cols), *metadata_cols
        )
    )
    return deduped_by_values.unionByName(deduped_by_ride_id)


def get_latest_per_ride(df: DataFrame) -> DataFrame:
    """Return the latest row for each ride id, ordering by `source_file`, then `row_no`."""
    order_cols = ["source_file", "row_no"]
    other_cols = [
        column for column in df.columns if column not in ("ride_id", *order_cols)
    ]
    latest_row = expr(
        f"max(struct({', '.join(order_cols + other_cols)})) AS last_issue"
    )
    return df.groupBy("ride_id").agg(latest_row).select("ride_id", "last_issue.*")


def merge_by_ride_id(
    target: DataFrame, source: DataFrame, matched_ids: DataFrame
) -> DataFrame:
    """Upsert `source` into `target`, replacing all rows of a matched ride with its one source row.

    `matched_ids` holds the distinct ride ids present in both and should be materialized. Adds
    `action`: 'replaced', 'inserted' for new rides, or 'kept' for unmatched target rows.
    """
    unchanged_df = lookup_join(target, matched_ids, ["ride_id"], "left_anti")
    upserts = source.join(
        matched_ids.withColumn("action", lit("replaced")), "ride_id", "left"
    )
    output_cols = [*target.columns, "action"]
    return (
        unchanged_df.withColumn("action", lit("kept"))
        .select(output_cols)
        .unionByName(upserts.fillna({"action": "inserted"}).select(output_cols))
    )


def find_new_trips(
    trips: DataFrame, existing: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return the distinct trips not in `existing`, using null-safe equality on all trip columns.

    A single aggregation replaces a `distinct` and an anti join, with one shuffle instead of three.
    If the trips' hashes are small enough to broadcast, they are used to pre-filter `existing`.
    """
    row_hash = xxhash64("starttime", "stoptime", "start_station_id").alias("row_hash")
    hashes = trips.select(row_hash)
    if fits_broadcast(hashes, broadcast_bytes):
        existing = existing.select("*", row_hash).join(
            broadcast(hashes), "row_hash", "left_semi"
        )
    return (
        trips.selectExpr(*TRIP_COLUMNS, "false AS is_seen")
        .union(existing.selectExpr(*TRIP_COLUMNS, "true AS is_seen"))
        .groupBy(*TRIP_COLUMNS)
        .agg(bool_or("is_seen").alias("is_seen"))
        .filter("NOT is_seen")
        .drop("is_seen")
    )
