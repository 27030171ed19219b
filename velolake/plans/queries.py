"""Entry points that run the warehouse jobs on the tables in a data directory.

Each runs its job in a scratch warehouse and returns the published result. The data directory is
never modified.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from velolake.functions.clock import start_of_day
from velolake.layouts import TRIP_COLUMNS, TRIP_TYPES
from velolake.operators.crosswalk import build_station_crosswalk
from velolake.operators.quality import profile_columns
from velolake.operators.validate import SILENT_LOSS_COLUMNS, RejectScope
from velolake.plans import daily, export, gold, load, repair, reports
from velolake.sources.datasets import (
    CURRENT_ROWS,
    REPORT_YEAR,
    SOURCE,
    read_both_layouts,
    read_dataset,
    read_files,
    read_stations,
    read_trips,
    create_scratch_warehouse,
    create_seeded_warehouse,
)
from velolake.sources.warehouse import Release
from velolake.tables import (
    CROSSWALK,
    DAILY_FACT,
    REJECTION_COLUMNS,
    STAGING,
    STATIONS,
    Table,
    trip_table,
)

RULES = load.LoadRules(load_year=REPORT_YEAR)

# Staging and quarantine tables for numbered rows, so each row can be traced to its source line.
_ROW_ID = {"layout": "string", "source_file": "string", "row_no": "bigint"}
STAGED_ROWS = trip_table("stg_trip_rows", _ROW_ID | TRIP_TYPES)
QUARANTINED_ROWS = Table("quarantined_trip_rows", _ROW_ID | REJECTION_COLUMNS)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on the existing tables and return the fact with station names.

    The delivered files are unpacked, validated and appended to staging, and gold is built from all
    of staging. Rerunning the job, even after an interruption at any step, gives the same tables.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, STAGING, STATIONS)
    daily.run_daily(
        warehouse, read_files(spark, data_dir), RULES, REPORT_YEAR, retry_delay_sec=1
    )
    return reports.fact_with_station_names(warehouse.latest())


def update_gold_after_load(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2026, 2, 1)
) -> DataFrame:
    """Run the daily job on files that arrived before `cutoff_date`, then on all files.

    The second run is a typical incremental run: it loads only the new files and rewrites only their
    months, yet gold matches a full rebuild. Returns the gold changes made by that run.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, STAGING, STATIONS)
    files, releases = read_files(spark, data_dir), []
    for batch_df in (
        files.filter(col("arrived_at") < start_of_day(cutoff_date)),
        files,
    ):
        daily.run_daily(warehouse, batch_df, RULES, REPORT_YEAR, retry_delay_sec=1)
        releases.append(warehouse.latest())
    return reports.gold_changes_since(*releases, REPORT_YEAR)


def undo_daily_load(
    spark: SparkSession, data_dir: str, load_date: date = date(2025, 2, 6)
) -> DataFrame:
    """Publish gold, roll back one day's load, and report the effect on each fact row."""
    warehouse = create_seeded_warehouse(spark, data_dir, STATIONS)
    with warehouse.draft() as draft:
        draft.append(STAGING, read_trips(spark, data_dir))
        gold.sync_gold_from_staging(draft, REPORT_YEAR)
    initial_release = warehouse.latest()
    repair.undo_load(warehouse, load_date, REPORT_YEAR)
    return reports.fact_row_changes(initial_release, warehouse.latest())


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the warehouse tables, rerun the setup, and profile their columns.

    Every daily run repeats the setup, so the profile shows that it preserves existing rows.
    """
    warehouse = create_scratch_warehouse(spark)
    daily.create_tables(warehouse)
    with warehouse.draft() as draft:
        draft.append(STAGING, read_trips(spark, data_dir))
        draft.append(STATIONS, read_stations(spark, data_dir))
    daily.create_tables(warehouse)
    release = warehouse.latest()
    tables = {
        "staging": release.read(STAGING).selectExpr(*TRIP_COLUMNS),
        "dimension": release.read(STATIONS),
        "fact": release.read(DAILY_FACT),
    }
    profiles = (
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered CSVs into an empty staging table, and return the staged rows.

    A source with an invalid cell is quarantined in full, so no file is ever partially loaded.
    """
    warehouse = create_scratch_warehouse(spark)
    load.load_files(warehouse, read_files(spark, data_dir), RULES)
    return warehouse.read(STAGING).selectExpr("source_file", *TRIP_COLUMNS)


def log_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered CSVs, and return each source's logged silent losses or failure cause.

    An unparseable timestamp or ID causes no rejection, but its trip never reaches the fact table.
    """
    warehouse = create_scratch_warehouse(spark)
    load.load_files(warehouse, read_files(spark, data_dir), RULES)
    log_df = warehouse.read(load.LOAD_LOG)
    return log_df.select(
        "source_file", "status", *SILENT_LOSS_COLUMNS, "cause", "error_text"
    )


def salvage_rejected_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSVs, then recover the valid rows of sources with few invalid rows."""
    warehouse = create_scratch_warehouse(spark)
    load.load_files(warehouse, read_files(spark, data_dir), RULES)
    repair.salvage_sources(warehouse, RULES)
    return reports.salvaged_sources(warehouse.latest())


def _load_both_layouts(
    spark: SparkSession, data_dir: str, reject_scope: RejectScope
) -> Release:
    warehouse = create_scratch_warehouse(spark)
    raw_df = read_both_layouts(spark, data_dir)
    rules = load.LoadRules(REPORT_YEAR, reject_scope)
    load.load_rows(warehouse, raw_df, rules, SOURCE, STAGED_ROWS, QUARANTINED_ROWS)
    return warehouse.latest()


def reject_bad_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of both layouts, quarantining every file that has an invalid row."""
    return _load_both_layouts(spark, data_dir, "source").read(STAGED_ROWS)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both layouts, quarantining only the invalid rows, and return row counts per file."""
    release = _load_both_layouts(spark, data_dir, "row")
    return reports.row_outcomes(
        release.read(STAGED_ROWS), release.read(QUARANTINED_ROWS), SOURCE
    )


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimension, slice and fact atomically, and summarise them per station.

    Their keys are validated first, and readers never see a new fact table with a stale dimension.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, STATIONS)
    gold.publish_gold(warehouse, read_trips(spark, data_dir), REPORT_YEAR)
    return reports.gold_by_station(warehouse.latest(), REPORT_YEAR)


def upsert_station_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stations of all trips into the existing dimension, which lacks the newer ones.

    Each station takes the maximum name, lat and lon across its trips, falling back to the existing
    value where they have none. Returns the dimension, each row 'inserted', 'updated' or 'kept'.
    """
    with create_seeded_warehouse(spark, data_dir, STATIONS).draft() as draft:
        return gold.upsert_stations(draft, read_trips(spark, data_dir))


def slice_trips_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips that started in 2025 to a separate table."""
    with create_scratch_warehouse(spark).draft() as draft:
        return gold.replace_year_slice(draft, read_trips(spark, data_dir), 2025)


def build_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write departures, arrivals and mean reported duration per day and station.

    An arrival counts on the day its trip started, and only days with a departure have a row.
    """
    with create_scratch_warehouse(spark).draft() as draft:
        return gold.replace_daily_fact(draft, read_trips(spark, data_dir))


def reconcile_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact and reconcile it with staging by month, accounting for excluded rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, STAGING)
    with warehouse.draft() as draft:
        gold.replace_daily_fact(draft, draft.read(STAGING))
    return reports.fact_reconciliation(warehouse.latest())


def refresh_fact_for_late_loads(
    spark: SparkSession, data_dir: str, loaded_since: str = "2025-04-01"
) -> DataFrame:
    """Build the fact as of `loaded_since`, apply the later loads, and return the changed rows."""
    warehouse = create_scratch_warehouse(spark)
    trips = read_trips(spark, data_dir)
    is_new = expr(f"loaded_at >= TIMESTAMP_NTZ '{loaded_since}'")
    with warehouse.draft() as draft:
        gold.replace_daily_fact(draft, trips.filter(~is_new))
    return gold.apply_new_trips(warehouse, trips, trips.filter(is_new))


def dedupe_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staging after repeated loads, keeping one row per trip."""
    return repair.dedupe_staging(create_seeded_warehouse(spark, data_dir, STAGING))


def merge_reissued_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current-layout delivery into staging, so that reissued rides replace old rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, STAGING)
    merged_df = repair.merge_delivery(
        warehouse, read_dataset(spark, data_dir, CURRENT_ROWS), RULES
    )
    return merged_df.drop("source_file", "loaded_at")


def export_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staging as monthly CSV files in one layout, then read them back and return them."""
    warehouse = create_seeded_warehouse(spark, data_dir, STAGING)
    export.export_trips(warehouse)
    return export.read_export(warehouse.latest())


def link_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crosswalk from the current layout's station codes to the station dimension."""
    crosswalk_df = build_station_crosswalk(
        read_dataset(spark, data_dir, CURRENT_ROWS), read_stations(spark, data_dir)
    )
    with create_scratch_warehouse(spark).draft() as draft:
        return draft.replace(CROSSWALK, crosswalk_df)
