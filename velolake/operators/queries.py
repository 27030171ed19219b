"""Predefined queries that clean, validate and summarise the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from velolake.layouts import TRIP_COLUMNS
from velolake.operators import facts, normalize, quality, stations, validate
from velolake.sources.datasets import (
    CURRENT_ROWS,
    LEGACY_ROWS,
    REPORT_YEAR,
    SOURCE,
    read_both_layouts,
    read_dataset,
    read_files,
    read_trips,
)
from velolake.sources.trip_csv import read_blocks, read_records


def normalize_legacy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and parse legacy-layout rows into the trip schema."""
    return normalize.normalize_trips(read_dataset(spark, data_dir, LEGACY_ROWS))


def normalize_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, clean and parse current-layout columns into the trip schema."""
    return normalize.normalize_trips(read_dataset(spark, data_dir, CURRENT_ROWS))


def validate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell in either layout that fails staging validation, with the reason."""
    raw_df = read_both_layouts(spark, data_dir)
    return validate.find_invalid_cells(raw_df, [*SOURCE, "row_no"], REPORT_YEAR)


def violations_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and files failing each rule, to show which fix would recover the most."""
    return (
        validate_trip_rows(spark, data_dir)
        .groupBy("layout", "column_name", "reason")
        .agg(
            count("*").alias("cells"),
            count_distinct("source_file").alias("sources"),
            F.min("raw_value").alias("example_value"),
        )
    )


def silent_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's unparseable timestamps and ids that a load silently converts to null."""
    return validate.count_silent_losses(
        read_both_layouts(spark, data_dir), SOURCE, REPORT_YEAR
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return the status and row counts of each source file."""
    records = read_records(read_blocks(read_files(spark, data_dir)))
    audit = validate.audit_sources(
        validate.validate_trips(records, REPORT_YEAR), REPORT_YEAR
    )
    return audit.selectExpr(
        "source_file",
        "status",
        "total_rows",
        "invalid_rows",
        f"rows_in_year AS rows_{REPORT_YEAR}",
        "rows_loaded",
    )


def derive_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips with missing durations derived from their start and stop times."""
    return normalize.derive_durations(
        read_trips(spark, data_dir).selectExpr(*TRIP_COLUMNS)
    )


def stations_in_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive stations from the trips alone, without merging in the stored dimension."""
    return stations.stations_from_trips(read_trips(spark, data_dir))


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure counts and mean duration per day and station."""
    return facts.daily_departures(read_trips(spark, data_dir))


def daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per start date and station, including those the daily fact table omits."""
    return facts.daily_arrivals(read_trips(spark, data_dir))


def daily_fact_by_stop_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact table with derived durations and all arrivals counted by stop date."""
    trips = normalize.derive_durations(read_trips(spark, data_dir))
    fact = facts.daily_fact(trips, arrival_day="stop", keep_arrivals_only=True)
    return fact.withColumn("net_arrivals", expr("trips_ended - trips_started"))


def station_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decimal station ids in the current layout that collide after truncation."""
    return stations.find_id_collisions(read_dataset(spark, data_dir, CURRENT_ROWS))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an effective-dated history of each station's name."""
    return stations.build_name_history(read_trips(spark, data_dir))


def staging_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late, incomplete and inconsistent staging rows per month."""
    return quality.monthly_quality(read_trips(spark, data_dir))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise load delays per month, to show how long a month's data takes to become complete."""
    return quality.summarize_lateness(read_trips(spark, data_dir))


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose position in the dimension is over 200 m from the most reported one."""
    return stations.find_misplaced_stations(read_trips(spark, data_dir))
