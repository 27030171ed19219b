"""Data quality metrics for issues in stored tables that load validation does not catch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, inline

from velolake.functions.clock import month_index, truncate_to_month, seconds_between
from velolake.layouts import TRIP_COLUMNS


def _months_late() -> Column:
    return month_index("loaded_at") - month_index("starttime")


def monthly_quality(
    staged_df: DataFrame, late_months: int = 2, tolerance_sec: int = 60
) -> DataFrame:
    """Count duplicate, late, incomplete and inconsistent rows per start month."""
    is_late = _months_late() >= late_months
    trips = (
        staged_df.groupBy(*TRIP_COLUMNS)
        .agg(count("*").alias("copies"), count_if(is_late).alias("late_copies"))
        .withColumn("elapsed", seconds_between("starttime", "stoptime"))
    )
    checks = {
        "no_start_station": "start_station_id IS NULL",
        "no_end_station": "end_station_id IS NULL",
        "no_duration": "tripduration IS NULL",
        "stop_not_after_start": "stoptime <= starttime",
        "duration_mismatch": (
            f"tripduration NOT BETWEEN elapsed - {tolerance_sec} AND elapsed + {tolerance_sec}"
        ),
    }
    return trips.groupBy(truncate_to_month("starttime").alias("trip_month")).agg(
        expr("sum(copies) AS total_rows"),
        expr("sum(copies - 1) AS repeated_rows"),
        expr("sum(late_copies) AS late_rows"),
        *(
            expr(f"sum(IF({check}, copies, 0)) AS {name}")
            for name, check in checks.items()
        ),
    )


def summarize_lateness(staged_df: DataFrame) -> DataFrame:
    """Count rows by start month and load delay in calendar months.

    `share_so_far` is the month's cumulative completeness, which shows when its figures stabilise.
    """
    month_window = Window.partitionBy("trip_month")
    cumulative_rows = F.sum("loaded_rows").over(month_window.orderBy("months_late"))
    return (
        staged_df.filter("starttime IS NOT NULL")
        .groupBy(
            truncate_to_month("starttime").alias("trip_month"),
            _months_late().alias("months_late"),
        )
        .agg(count("*").alias("loaded_rows"))
        .withColumn(
            "share_so_far", cumulative_rows / F.sum("loaded_rows").over(month_window)
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, total row count and non-null count."""
    profiles_sql = ", ".join(
        f"struct('{column}' AS column_name, {ordinal} AS column_no,"
        f" count(*) AS row_count, count({column}) AS filled_count)"
        for ordinal, column in enumerate(df.columns, 1)
    )
    return df.selectExpr(f"array({profiles_sql}) AS profiles").select(
        inline("profiles")
    )
