"""Fleet reports: trip concurrency, bike utilization and relocations between trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lead,
    sequence,
)

from velolake.functions.clock import (
    SECONDS_PER_DAY,
    to_day,
    truncate_to_month,
    seconds_between,
)
from velolake.functions.ordering import nulls_last
from velolake.operators.stations import trip_ends
from velolake.operators.timeline import HOT_KEY_ROWS, Timeline

_INTERVAL_COLUMNS = ["starttime", "stoptime"]
_LEG_COLUMNS = [*_INTERVAL_COLUMNS, "start_station_id", "end_station_id"]
_BUCKET_SIZE = 16


def daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it was first reached.

    The running count is partitioned by day so it runs in parallel. The count carried over at
    midnight is a cumulative sum of daily net changes, which have only one row per day.
    """
    deltas = (
        trip_ends(trips.filter("stoptime > starttime"))
        .groupBy("time")
        .agg(expr("sum(IF(is_start, 1, -1)) AS change"))
        .withColumn("trip_date", to_day("time"))
    )
    date_window = Window.orderBy("trip_date")
    opening_counts = (
        deltas.groupBy("trip_date")
        .agg(F.sum("change").alias("net"))
        .withColumn("change", F.sum("net").over(date_window))
        .withColumn("next_date", lead("trip_date").over(date_window))
        .filter("change > 0")
        .selectExpr(
            "change",
            "explode(sequence(date_add(trip_date, 1), next_date)) AS trip_date",
        )
        .withColumn("time", expr("CAST(trip_date AS TIMESTAMP_NTZ)"))
    )
    concurrent_trips = F.sum("change").over(
        Window.partitionBy("trip_date").orderBy("time")
    )
    return (
        deltas.unionByName(opening_counts)
        .withColumn("under_way", concurrent_trips)
        .filter("under_way > 0")
        .groupBy("trip_date")
        .agg(
            expr("max(under_way) AS peak_trips"),
            expr("min(struct(-under_way, time)).time AS peak_at"),
        )
    )


def _get_ride_intervals(trips: DataFrame, busy_rows: int) -> tuple[DataFrame, Timeline]:
    """Return each bike's deduplicated ride intervals and their timeline."""
    intervals = trips.filter("bikeid IS NOT NULL AND stoptime > starttime").select(
        "bikeid", *_INTERVAL_COLUMNS
    )
    timeline = Timeline(intervals, "bikeid", busy_rows)
    return timeline.distinct(intervals), timeline


def _with_previous_leg(trips: DataFrame, busy_rows: int) -> tuple[DataFrame, Timeline]:
    """Deduplicate each bike's trips and add the preceding trip as the `previous` column."""
    legs = trips.filter("bikeid IS NOT NULL AND starttime IS NOT NULL").select(
        "bikeid", *_LEG_COLUMNS
    )
    timeline = Timeline(legs, "bikeid", busy_rows)
    return (
        timeline.with_previous(
            timeline.distinct(legs), _LEG_COLUMNS, "previous", _LEG_COLUMNS
        ),
        timeline,
    )


def overlapping_trips(trips: DataFrame, busy_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Find all pairs of trips on the same bike whose time intervals overlap.

    Each bike's trips are numbered by start time, so the later trips that overlap a given trip form
    a contiguous range: from the next trip to the last one that starts before it stops. A bucketed
    range join on these numbers scales with the number of matches, avoiding a quadratic self-join.
    """
    intervals, timeline = _get_ride_intervals(trips, busy_rows)
    events = intervals.selectExpr(
        "*", "stack(2, starttime, true, stoptime, false) AS (time, is_start)"
    )
    numbered_trips = (
        timeline.with_earlier_count(
            events, ["time", "is_start", *_INTERVAL_COLUMNS], "starts", "is_start"
        )
        .groupBy("bikeid", *_INTERVAL_COLUMNS)
        .agg(expr("min(starts) + 1 AS trip_no"), expr("max(starts) AS last_partner"))
    )
    buckets = (
        f"sequence((trip_no + 1) DIV {_BUCKET_SIZE}, last_partner DIV {_BUCKET_SIZE})"
    )
    left_trips = numbered_trips.filter("last_partner > trip_no").selectExpr(
        "bikeid",
        f"explode({buckets}) AS bucket",
        "trip_no + 1 AS first_partner",
        "last_partner",
        "starttime AS first_start",
        "stoptime AS first_stop",
    )
    right_trips = numbered_trips.selectExpr(
        "bikeid",
        f"trip_no DIV {_BUCKET_SIZE} AS bucket",
        "trip_no",
        "starttime AS second_start",
        "stoptime AS second_stop",
    )
    overlap_sec = seconds_between("second_start", "least(first_stop, second_stop)")
    return (
        left_trips.join(right_trips, ["bikeid", "bucket"])
        .filter("trip_no >= first_partner AND trip_no <= last_partner")
        .select("bikeid", "first_start", "first_stop", "second_start", "second_stop")
        .withColumn("overlap_sec", overlap_sec)
    )


def monthly_utilization(trips: DataFrame, busy_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Compute seconds in use and utilization per bike and month, counting overlaps once."""
    intervals, timeline = _get_ride_intervals(trips, busy_rows)
    months = sequence(
        truncate_to_month("busy_from"),
        truncate_to_month("stoptime"),
        expr("INTERVAL 1 MONTH"),
    )
    busy_seconds = seconds_between(
        "greatest(busy_from, CAST(trip_month AS TIMESTAMP_NTZ))",
        "least(stoptime, CAST(add_months(trip_month, 1) AS TIMESTAMP_NTZ))",
    )
    month_seconds = f"{SECONDS_PER_DAY} * day(last_day(trip_month))"
    return (
        timeline.with_earlier_max(
            intervals, _INTERVAL_COLUMNS, "covered_until", "stoptime"
        )
        .withColumn("busy_from", greatest("starttime", "covered_until"))
        .filter("busy_from < stoptime")
        .withColumn("trip_month", explode(months))
        .groupBy("bikeid", "trip_month")
        .agg(F.sum(busy_seconds).alias("busy_sec"))
        .filter("busy_sec > 0")
        .withColumn("utilization", expr(f"busy_sec / ({month_seconds})"))
    )


def relocations(trips: DataFrame, busy_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Count bike relocations between consecutive trips, per month and station pair."""
    legs, _ = _with_previous_leg(trips, busy_rows)
    return (
        legs.filter("previous.end_station_id <> start_station_id")
        .withColumn("gap", seconds_between("previous.stoptime", "starttime"))
        .groupBy(
            truncate_to_month("starttime").alias("trip_month"),
            expr("previous.end_station_id AS from_station_id"),
            expr("start_station_id AS to_station_id"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("bikeid").alias("bikes"),
            expr("avg(IF(gap >= 0, gap, NULL)) AS avg_gap_sec"),
        )
    )


def trip_chains(
    trips: DataFrame, max_gap_sec: int = 300, busy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Sessionize each bike's trips into chains of two or more back-to-back legs."""
    legs, timeline = _with_previous_leg(trips, busy_rows)
    gap_sec = seconds_between("previous.stoptime", "starttime")
    # A link continues the previous trip. It starts a new chain unless that trip is also a link.
    links = legs.filter("previous.end_station_id = start_station_id")
    links = links.filter(gap_sec.between(0, max_gap_sec))
    links = timeline.with_previous(links, _LEG_COLUMNS, "previous_link", _LEG_COLUMNS)
    links = links.withColumn(
        "opens_chain", expr("previous_link IS DISTINCT FROM previous")
    )
    return (
        timeline.with_earlier_count(
            links, _LEG_COLUMNS, "earlier_chains", "opens_chain"
        )
        .groupBy("bikeid", expr("int(earlier_chains) + int(opens_chain) AS chain_no"))
        .agg(
            expr("int(count(*)) + 1 AS legs"),
            expr("max(previous) FILTER (WHERE opens_chain) AS first_leg"),
            F.max(nulls_last(_LEG_COLUMNS)).alias("last_leg"),
        )
        .selectExpr(
            "bikeid",
            "chain_no",
            "legs",
            "first_leg.starttime AS chain_start",
            "last_leg.stoptime AS chain_stop",
            "first_leg.start_station_id",
            "last_leg.end_station_id",
        )
    )
