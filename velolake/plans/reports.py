"""Summary and reconciliation reports on published tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from velolake.functions.clock import to_day, truncate_to_month
from velolake.operators.stations import ATTRIBUTES
from velolake.operators.validate import SILENT_LOSS_COLUMNS
from velolake.plans.load import LOAD_LOG, QUARANTINE
from velolake.sources.warehouse import Release, month_partition_key
from velolake.tables import DAILY_FACT, STAGING, STATIONS, year_slice_table


def fact_with_station_names(release: Release) -> DataFrame:
    """Return the daily fact table with station names from the dimension."""
    enriched = release.read(DAILY_FACT).join(
        release.read(STATIONS), "station_id", "left"
    )
    return enriched.select(*DAILY_FACT.columns, "station_name")


def _with_stations(release: Release, fact: DataFrame, *extra_columns: str) -> DataFrame:
    enriched = fact.join(release.read(STATIONS), "station_id", "left")
    return enriched.select(*DAILY_FACT.columns, *ATTRIBUTES, *extra_columns)


def gold_changes_since(baseline: Release, release: Release, year: int) -> DataFrame:
    """Compare the fact table to `baseline`, adding station attributes and year-slice trip counts.

    `rewritten` is true if the row's month partition has files that are not in the baseline release.
    """
    join_keys = list(DAILY_FACT.key)
    slice_counts = (
        release.read(year_slice_table(year))
        .groupBy(
            to_day("starttime").alias("trip_date"),
            expr("start_station_id AS station_id"),
        )
        .agg(count("*").alias("slice_trips"))
    )
    baseline_fact = baseline.read(DAILY_FACT).selectExpr(
        *join_keys, "trips_started AS previous_trips_started"
    )
    new_parts = release.parts(DAILY_FACT).items() - baseline.parts(DAILY_FACT).items()
    fact = (
        release.read(DAILY_FACT)
        .join(slice_counts, join_keys, "left")
        .join(baseline_fact, join_keys, "left")
        .fillna(0, ["slice_trips"])
        .withColumn(
            "rewritten",
            month_partition_key("trip_date").isin([month for _, month in new_parts]),
        )
    )
    return _with_stations(
        release, fact, "slice_trips", "previous_trips_started", "rewritten"
    )


def fact_row_changes(baseline: Release, release: Release) -> DataFrame:
    """Return each baseline fact row's current values and `action`: deleted, updated or kept."""
    join_keys = list(DAILY_FACT.key)
    measures = "struct(trips_started, trips_ended, avg_trip_duration_sec)"
    action = (
        "CASE WHEN trips_started IS NULL THEN 'deleted'"
        f" WHEN earlier <=> {measures} THEN 'kept' ELSE 'updated' END"
    )
    baseline_fact = baseline.read(DAILY_FACT).selectExpr(
        *join_keys, f"{measures} AS earlier"
    )
    fact = baseline_fact.join(release.read(DAILY_FACT), join_keys, "left").withColumn(
        "action", expr(action)
    )
    return _with_stations(release, fact, "action")


def gold_by_station(release: Release, year: int) -> DataFrame:
    """Return each station in the dimension with its fact totals and year-slice trip count."""
    fact_totals = (
        release.read(DAILY_FACT)
        .groupBy("station_id")
        .agg(
            count("*").alias("fact_days"),
            F.sum("trips_started").alias("trips_started"),
            F.sum("trips_ended").alias("trips_ended"),
        )
    )
    slice_counts = (
        release.read(year_slice_table(year))
        .groupBy(expr("start_station_id AS station_id"))
        .agg(count("*").alias(f"trips_{year}"))
    )
    return (
        release.read(STATIONS)
        .join(fact_totals, "station_id", "left")
        .join(slice_counts, "station_id", "left")
        .fillna(0, ["fact_days", "trips_started", "trips_ended", f"trips_{year}"])
    )


def fact_reconciliation(release: Release) -> DataFrame:
    """Reconcile staging row counts with the published fact table by trip start month.

    By design, the fact table excludes `rows_without_key` (no start time or start station) and
    `arrivals_left_out` (arrivals at stations with no departures that day). `unexplained_rows` is 0
    unless the fact table is stale or incorrect.
    """
    start_time_filter = "FILTER (WHERE starttime IS NOT NULL)"
    staged_counts = (
        release.read(STAGING)
        .groupBy(truncate_to_month("starttime").alias("trip_month"))
        .agg(
            expr("count(*) AS staged_rows"),
            expr(f"count(start_station_id) {start_time_filter} AS staged_departures"),
            expr(f"count(end_station_id) {start_time_filter} AS staged_arrivals"),
        )
    )
    fact_totals = (
        release.read(DAILY_FACT)
        .groupBy(truncate_to_month("trip_date").alias("trip_month"))
        .agg(
            F.sum("trips_started").alias("fact_departures"),
            F.sum("trips_ended").alias("fact_arrivals"),
        )
    )
    return (
        staged_counts.join(fact_totals, "trip_month", "full")
        .fillna(0)
        .selectExpr(
            "trip_month",
            "staged_rows",
            "fact_departures",
            "fact_arrivals",
            "staged_rows - staged_departures AS rows_without_key",
            "staged_arrivals - fact_arrivals AS arrivals_left_out",
            "staged_departures - fact_departures AS unexplained_rows",
        )
    )


def salvaged_sources(release: Release) -> DataFrame:
    """Return the status and staged/quarantined row counts of each rejected or salvaged source."""
    table_by_metric = {"rows_staged": STAGING, "rows_quarantined": QUARANTINE}
    log_entries = release.read(LOAD_LOG).filter("status IN ('rejected', 'salvaged')")
    sources = log_entries.select("source_file", "status", "total_rows", "invalid_rows")
    for metric, table in table_by_metric.items():
        row_counts = (
            release.read(table).groupBy("source_file").agg(count("*").alias(metric))
        )
        sources = sources.join(row_counts, "source_file", "left")
    return sources.fillna(0, list(table_by_metric))


def staged_sources(release: Release) -> DataFrame:
    """Return the run number, row count and start time range of each logged source in staging."""
    source_stats = (
        release.read(STAGING)
        .groupBy("source_file")
        .agg(
            count("*").alias("rows_loaded"),
            F.min("starttime").alias("first_start"),
            F.max("starttime").alias("last_start"),
        )
    )
    return (
        release.read(LOAD_LOG)
        .select("source_file", "run_no")
        .join(source_stats, "source_file")
    )


def file_outcomes(release: Release, files: DataFrame) -> DataFrame:
    """Return the size and the loaded source and row counts of each logged file in `files`."""
    load_totals = (
        release.read(LOAD_LOG)
        .groupBy("file_path")
        .agg(
            expr("count_if(rows_loaded > 0) AS sources_loaded"),
            F.sum("rows_loaded").alias("rows_loaded"),
        )
    )
    return files.selectExpr("file_path", "size AS size_bytes").join(
        load_totals, "file_path"
    )


def source_outcomes(
    ledger: DataFrame, staged: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return each source's staged and quarantined row counts and the ledger run that staged it."""
    source_columns = ledger.drop("run_no").columns
    staged_counts = staged.groupBy(*source_columns).agg(count("*").alias("rows_staged"))
    quarantine_stats = quarantined.groupBy(*source_columns).agg(
        count("*").alias("rows_quarantined"), count("faults").alias("invalid_rows")
    )
    outcomes = ledger.join(staged_counts, source_columns).join(
        quarantine_stats, source_columns, "full"
    )
    return outcomes.fillna(0, ["rows_staged", "rows_quarantined", "invalid_rows"])


def row_outcomes(
    staged: DataFrame, quarantined: DataFrame, source_columns: Sequence[str]
) -> DataFrame:
    """Return each source's staged/quarantined row counts, first invalid row and failed columns."""
    failed_columns = "array_distinct(flatten(collect_set(map_keys(faults))))"
    staged_counts = staged.groupBy(*source_columns).agg(count("*").alias("rows_staged"))
    quarantine_stats = quarantined.groupBy(*source_columns).agg(
        count("*").alias("rows_quarantined"),
        expr("min(row_no) FILTER (WHERE faults IS NOT NULL) AS first_bad_row"),
        expr(f"array_join(sort_array({failed_columns}), ',') AS failed_columns"),
    )
    return staged_counts.join(quarantine_stats, list(source_columns), "full").fillna(
        {"rows_staged": 0, "rows_quarantined": 0, "failed_columns": ""}
    )


def run_totals(release: Release) -> DataFrame:
    """Aggregate the load log by run and status, latest run first."""
    metric_columns = ("total_rows", "invalid_rows", "rows_loaded", *SILENT_LOSS_COLUMNS)
    return (
        release.read(LOAD_LOG)
        .groupBy("run_no", "status")
        .agg(
            count("*").alias("sources"),
            *(F.sum(name).alias(name) for name in metric_columns),
        )
        .orderBy(desc("run_no"), "status")
    )
