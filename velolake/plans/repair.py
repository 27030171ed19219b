"""Post-load repairs: deduplication, upserts, recovery of rejected sources and load rollback."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from velolake.functions.clock import truncate_to_month
from velolake.layouts import TRIP_COLUMNS
from velolake.operators.normalize import RAW_COLUMNS, normalize_trips
from velolake.operators.repeats import (
    deduplicate_trips,
    get_latest_per_ride,
    merge_by_ride_id,
)
from velolake.operators.skew import lookup_join
from velolake.operators.validate import (
    SOURCE_REJECTED,
    validate_trips,
    filter_validated,
    with_rejection,
)
from velolake.plans.gold import sync_gold_from_staging
from velolake.plans.load import LOAD_LOG, QUARANTINE, LoadRules
from velolake.session import run_concurrently
from velolake.sources.scratch import materialized
from velolake.sources.warehouse import Draft, Warehouse, get_month_partitions
from velolake.tables import STAGING

MAX_INVALID_SHARE = 0.1


def dedupe_staging(warehouse: Warehouse) -> DataFrame:
    """Deduplicate staging and return it with each trip's original row count in `copies`."""
    with warehouse.draft() as draft:
        return draft.replace(
            STAGING, deduplicate_trips(draft.read(STAGING)), notes=["copies"]
        )


def _merge_rides(draft: Draft, rides: DataFrame) -> DataFrame:
    """Upsert rides, rewriting the months with their old or new rows, and return all of staging."""
    draft.create(STAGING)
    existing_months = draft.months(STAGING)
    ride_months = draft.read(STAGING).select(
        "ride_id", truncate_to_month("starttime").alias("starttime")
    )
    matches = lookup_join(
        ride_months, rides.select("ride_id"), ["ride_id"], "left_semi"
    )
    with materialized(matches.distinct()) as existing_rides:
        start_months = existing_rides.select("starttime").union(
            rides.select(truncate_to_month("starttime"))
        )
        affected_months = (
            None
            if existing_months is None
            else get_month_partitions(STAGING, start_months)
        )
        existing_ids = existing_rides.select("ride_id").distinct()
        merged = merge_by_ride_id(
            draft.read(STAGING, affected_months), rides, existing_ids
        )
        rewritten = draft.replace(STAGING, merged, affected_months, notes=["action"])
    if existing_months is None:
        return rewritten
    unchanged = draft.read(STAGING, existing_months - affected_months)
    return rewritten.unionByName(unchanged.withColumn("action", lit("kept")))


def merge_delivery(
    warehouse: Warehouse, raw_rows: DataFrame, rules: LoadRules
) -> DataFrame:
    """Upsert raw rows, identified by `source_file` and `row_no`, into staging by ride ID.

    A redelivered ride replaces its existing rows. Rows that are invalid or have no ride ID are
    quarantined individually. Returns the merged table with each row's `action`.
    """
    audit_columns = rules.stamp()
    validated = validate_trips(raw_rows, rules.load_year)
    is_mergeable = "faults IS NULL AND ride_id IS NOT NULL"
    accepted = filter_validated(validated, is_mergeable).select(
        "source_file", "row_no", *TRIP_COLUMNS
    )
    rejected = with_rejection(
        filter_validated(validated, f"NOT ({is_mergeable})"), "no_ride_id"
    )

    def merge_accepted() -> DataFrame:
        with materialized(get_latest_per_ride(accepted)) as rides:
            return _merge_rides(draft, rides.withColumns(audit_columns))

    with warehouse.draft() as draft:
        merged, _ = run_concurrently(
            warehouse.spark,
            merge_accepted,
            lambda: draft.append(QUARANTINE, rejected.withColumns(audit_columns)),
        )
    return merged


def salvage_sources(
    warehouse: Warehouse, rules: LoadRules, max_invalid_share: float = MAX_INVALID_SHARE
) -> None:
    """Stage valid rows from rejected sources with at most `max_invalid_share` of rows invalid.

    A load rejects an entire file for one invalid value. This moves the file's valid rows from
    quarantine to staging and marks the source 'salvaged' in the load log, all in one release.
    """
    is_salvageable = (
        f"status = 'rejected' AND invalid_rows <= {max_invalid_share} * total_rows"
    )
    log_updates = {
        "status": expr(f"IF({is_salvageable}, 'salvaged', status)"),
        "rows_loaded": expr(
            f"IF({is_salvageable}, total_rows - invalid_rows, rows_loaded)"
        ),
    }
    with warehouse.draft() as draft:
        load_log = draft.read(LOAD_LOG)
        source_keys = (
            load_log.filter(is_salvageable)
            .select("source_file", "loaded_at")
            .distinct()
        )
        if source_keys.isEmpty():
            return
        flagged_sources = source_keys.withColumn("is_chosen", lit(True))
        quarantined = lookup_join(
            draft.read(QUARANTINE), flagged_sources, source_keys.columns, "left"
        )
        is_salvaged = isnotnull("is_chosen") & (col("rejection") == SOURCE_REJECTED)
        raw_rows = quarantined.filter(is_salvaged).select("source_file", *RAW_COLUMNS)
        salvaged = normalize_trips(
            raw_rows.toDF("source_file", *TRIP_COLUMNS)
        ).withColumns(rules.stamp())
        run_concurrently(
            warehouse.spark,
            lambda: draft.append(STAGING, salvaged),
            lambda: draft.replace(QUARANTINE, quarantined.filter(~is_salvaged)),
            lambda: draft.replace(LOAD_LOG, load_log.withColumns(log_updates)),
        )


def reset_failed_files(warehouse: Warehouse) -> DataFrame:
    """Remove files with no staged rows from the load log and quarantine, and return their paths.

    Files are tracked by path, so a reset is needed for the next daily run to read a corrected
    copy. If the retry also fails, its rows are not duplicated in quarantine.
    """
    with warehouse.draft() as draft:
        load_log = draft.read(LOAD_LOG)
        staged_counts = load_log.groupBy("file_path").agg(
            F.sum("rows_loaded").alias("rows_loaded")
        )
        failed_files = staged_counts.filter("rows_loaded = 0").select("file_path")
        attempts = load_log.join(failed_files, "file_path").select(
            "source_file", "loaded_at"
        )
        remaining_rows = lookup_join(
            draft.read(QUARANTINE), attempts, attempts.columns, "left_anti"
        )
        run_concurrently(
            warehouse.spark,
            lambda: draft.replace(QUARANTINE, remaining_rows),
            lambda: draft.replace(
                LOAD_LOG, load_log.join(failed_files, "file_path", "left_anti")
            ),
        )
    return failed_files


def undo_load(warehouse: Warehouse, load_date: date, slice_year: int) -> None:
    """Delete the rows loaded on `load_date` from staging and resync gold, in one release.

    Only the affected month partitions are rewritten, and no stations are removed from the
    dimension. That day's loaded sources are marked 'undone' in the load log, so they are not
    reloaded until `reset_failed_files` is run.
    """
    is_target_load = expr(f"CAST(loaded_at AS DATE) <=> DATE '{load_date.isoformat()}'")
    with warehouse.draft() as draft:
        if affected_months := get_month_partitions(
            STAGING, draft.read(STAGING).filter(is_target_load)
        ):
            months = None if draft.months(STAGING) is None else affected_months
            draft.replace(
                STAGING, draft.read(STAGING, months).filter(~is_target_load), months
            )
            if LOAD_LOG.name in draft.tables:
                was_staged = is_target_load & (col("status") == "loaded")
                log_updates = {
                    "status": when(was_staged, "undone").otherwise(col("status")),
                    "rows_loaded": when(was_staged, 0).otherwise(col("rows_loaded")),
                }
                draft.replace(LOAD_LOG, draft.read(LOAD_LOG).withColumns(log_updates))
        sync_gold_from_staging(draft, slice_year)
