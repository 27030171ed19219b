"""Validation rules for staging, and handling of the rows and sources that fail them."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, inline, isnotnull, when

from velolake.functions import cells
from velolake.operators.normalize import parse_cells

# Whether to quarantine the whole source of an invalid row, or only the row itself.
RejectScope = Literal["source", "row"]

SOURCE_REJECTED = "source_rejected"
FIRST_BIRTH_YEAR = 1900
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

# Columns whose unparseable values are loaded as null instead of being rejected, grouped by
# the load log metric that counts them.
SILENT_LOSS_COLUMNS = {
    "lost_times": ("starttime", "stoptime"),
    "lost_station_ids": ("start_station_id", "end_station_id"),
    "lost_other": ("bikeid", "birth_year", "gender"),
}
LENIENT_COLUMNS = tuple(
    column for columns in SILENT_LOSS_COLUMNS.values() for column in columns
)


def _violation_sql(column: str, if_parsed: str, if_unparsed: str) -> str:
    """Build SQL that checks a cell's parsed value, or its raw `text` if present but unparseable."""
    return f"IF({column} IS NULL, {cells.apply_if_present(f'raw_{column}', if_unparsed)}, {if_parsed})"


def _duration_violation_sql(column: str) -> str:
    return _violation_sql(column, f"IF({column} < 0, 'range', NULL)", "'type'")


def _coordinate_violation_sql(column: str, limit: int) -> str:
    is_float = cells.matches(
        "text", cells.NUMBER_PATTERN, cells.INFINITY_PATTERN, cells.NAN_PATTERN
    )
    if_parsed = f"IF(abs({column}) > {limit}, 'range', NULL)"
    return _violation_sql(column, if_parsed, f"IF({is_float}, 'range', 'type')")


def _bigint_violation_sql(column: str, if_parsed: str = "NULL") -> str:
    is_too_large = cells.matches(
        "text", cells.GROUPED_NUMBER_PATTERN, cells.INFINITY_PATTERN
    )
    return _violation_sql(column, if_parsed, f"IF({is_too_large}, 'type', NULL)")


def _int_violation_sql(column: str, min_value: int, max_value: int = _INT_MAX) -> str:
    if_parsed = (
        f"CASE WHEN {column} >= {min_value} AND {column} <= {max_value} THEN NULL"
        f" WHEN {column} >= {_INT_MIN} AND {column} <= {_INT_MAX} THEN 'range' ELSE 'type' END"
    )
    return _bigint_violation_sql(column, if_parsed)


def build_cell_checks(load_year: int) -> dict[str, str]:
    """Map each validated `parse_cells` column to SQL yielding 'type', 'range', or null if valid."""
    return {
        "tripduration": _duration_violation_sql("tripduration"),
        "start_station_id": _int_violation_sql("start_station_id", 1),
        "start_station_latitude": _coordinate_violation_sql(
            "start_station_latitude", 90
        ),
        "start_station_longitude": _coordinate_violation_sql(
            "start_station_longitude", 180
        ),
        "end_station_id": _int_violation_sql("end_station_id", 1),
        "end_station_latitude": _coordinate_violation_sql("end_station_latitude", 90),
        "end_station_longitude": _coordinate_violation_sql(
            "end_station_longitude", 180
        ),
        "bikeid": _bigint_violation_sql("bikeid"),
        "birth_year": _int_violation_sql("birth_year", FIRST_BIRTH_YEAR, load_year),
        "gender": _int_violation_sql("gender", 0, 2),
    }


def validate_trips(raw_df: DataFrame, load_year: int) -> DataFrame:
    """Parse raw rows and add `faults`, which maps each failing column to its reason.

    `faults` is null for a valid row. The original values stay available as `raw_*`. Unless the
    result is materialized first, filter it with `filter_validated`.
    """
    entries = ", ".join(
        f"'{name}:' || {check}" for name, check in build_cell_checks(load_year).items()
    )
    return (
        parse_cells(raw_df)
        .withColumn("faults", expr(f"concat_ws(',', {entries})"))
        .withColumn("faults", expr("IF(faults = '', NULL, str_to_map(faults))"))
    )


def filter_validated(validated_df: DataFrame, condition: str) -> DataFrame:
    """Filter validated rows by a condition while preventing predicate pushdown.

    The optimizer would push a plain `where` below the parsing, so every cell would be parsed again.
    """
    emit_if_matched = expr(f"explode(IF({condition}, array(true), NULL))")
    return validated_df.withColumn("is_kept", emit_if_matched).drop("is_kept")


def find_invalid_cells(
    raw_df: DataFrame, id_cols: Sequence[str], load_year: int
) -> DataFrame:
    """Return one row per invalid cell, with `id_cols`, column_name, raw_value and reason."""
    checks = build_cell_checks(load_year)
    result_structs = ", ".join(
        f"struct('{column}' AS column_name, raw_{column} AS raw_value, fault_{column} AS reason)"
        for column in checks
    )
    first_violation = f"coalesce({', '.join(f'fault_{column}' for column in checks)})"
    return (
        parse_cells(raw_df)
        .selectExpr(
            "*", *(f"{check} AS fault_{column}" for column, check in checks.items())
        )
        .selectExpr(
            *id_cols,
            f"inline(IF({first_violation} IS NULL, NULL, array({result_structs})))",
        )
        .filter("reason IS NOT NULL")
    )


def with_rejection(validated_df: DataFrame, default_reason: Column | str) -> DataFrame:
    """Add the `rejection` reason: 'invalid_cells' for invalid rows, otherwise `default_reason`."""
    reason = when(isnotnull("faults"), "invalid_cells").otherwise(default_reason)
    return validated_df.withColumn("rejection", reason)


def _lost_cell_count_sql(columns: Sequence[str]) -> str:
    """Build SQL that counts a row's populated cells that pass validation but load as null."""
    return " + ".join(
        f"IF({column} IS NULL AND {cells.apply_if_present(f'raw_{column}', 'true')}"
        f" AND try_element_at(faults, '{column}') IS NULL, 1, 0)"
        for column in columns
    )


def audit_sources(
    validated_df: DataFrame, year: int, scope: RejectScope = "source"
) -> DataFrame:
    """Return each source's load status, row counts and `SILENT_LOSS_COLUMNS` metrics.

    Expects validated `read_records` rows. A failed source has a `cause`, detailed in `error_text`.
    """
    is_rejected = (
        "invalid_rows > 0" if scope == "source" else "invalid_rows = total_rows"
    )
    violation_summaries = (
        f"nullif(count(try_element_at(faults, '{column}')), 0) || ' in {column}'"
        for column in build_cell_checks(year)
    )
    loss_counts = {
        name: expr(_lost_cell_count_sql(columns))
        for name, columns in SILENT_LOSS_COLUMNS.items()
    }
    counts_df = (
        validated_df.withColumns(loss_counts)
        .groupBy("file_path", "source_file", "problem", "error_text")
        .agg(
            expr("count_if(is_record) AS total_rows"),
            expr("count(faults) AS invalid_rows"),
            expr(f"count_if(year(starttime) = {year}) AS rows_in_year"),
            expr(
                f"'Refused cells: ' || concat_ws(', ', {', '.join(violation_summaries)}) AS refusals"
            ),
            *(F.sum(name).alias(name) for name in SILENT_LOSS_COLUMNS),
        )
    )
    status = (
        "CASE WHEN problem IS NOT NULL THEN problem WHEN total_rows = 0 THEN 'empty'"
        f" WHEN {is_rejected} THEN 'rejected' ELSE 'loaded' END"
    )
    cause = (
        "CASE status WHEN 'rejected' THEN 'invalid_cell'"
        " WHEN 'unreadable' THEN IF(source_file = file_path, 'bad_archive', 'damaged') END"
    )
    outcome_cols = {
        "rows_loaded": expr("IF(status = 'loaded', total_rows - invalid_rows, 0)"),
        "cause": expr(cause),
        "error_text": expr("IF(status = 'rejected', refusals, error_text)"),
    }
    status_df = counts_df.withColumn("status", expr(status))
    return status_df.withColumns(outcome_cols).drop("problem", "refusals")


def count_silent_losses(
    raw_df: DataFrame, source_cols: Sequence[str], load_year: int
) -> DataFrame:
    """Count the populated cells that pass validation but load as null, per source and column."""
    checks = build_cell_checks(load_year)
    cell_exprs, measures = [], []
    for column in LENIENT_COLUMNS:
        text = cells.apply_if_present(f"raw_{column}", "text")
        cell_exprs += [
            f"IF({column} IS NULL, {text}, NULL) AS unread_{column}",
            f"{checks.get(column, 'NULL')} AS fault_{column}",
        ]
        lost_value = f"IF(fault_{column} IS NULL, unread_{column}, NULL)"
        measures.append(
            f"struct('{column}' AS column_name, count(*) AS total_rows,"
            f" count(*) - count({column}) - count(unread_{column}) AS missing_cells,"
            f" count({lost_value}) AS lost_cells, min({lost_value}) AS example_value)"
        )
    return (
        parse_cells(raw_df)
        .selectExpr("*", *cell_exprs)
        .groupBy(*source_cols)
        .agg(expr(f"array({', '.join(measures)}) AS measures"))
        .select(*source_cols, inline("measures"))
        .filter("lost_cells > 0")
    )
