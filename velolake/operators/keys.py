"""Checks for the gold tables' primary and foreign keys, which Parquet does not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit


def find_key_violations(
    stations: DataFrame, facts: DataFrame, known_stations: DataFrame | None = None
) -> DataFrame:
    """Return one row per violated rule and key, with the number of rows that have that key.

    Foreign keys in `facts` are checked against `known_stations`, which defaults to `stations`.
    """
    row_count = count("*").alias("offending_rows")
    station_checks = (
        stations.groupBy("station_id")
        .agg(row_count)
        .selectExpr(
            "CASE WHEN station_id IS NULL THEN 'station_null_key'"
            " WHEN offending_rows > 1 THEN 'station_duplicate_key' END AS rule_name",
            "CAST(NULL AS DATE) AS trip_date",
            "station_id",
            "offending_rows",
        )
    )
    reference_df = stations if known_stations is None else known_stations
    known_ids = (
        reference_df.select("station_id").distinct().withColumn("is_known", lit(True))
    )
    fact_checks = (
        facts.groupBy("trip_date", "station_id")
        .agg(row_count)
        .join(known_ids, "station_id", "left")
        .selectExpr(
            """explode(array(
                 CASE WHEN trip_date IS NULL OR station_id IS NULL THEN 'fact_null_key'
                      WHEN offending_rows > 1 THEN 'fact_duplicate_key' END,
                 IF(station_id IS NOT NULL AND is_known IS NULL, 'fact_unknown_station', NULL)
               )) AS rule_name""",
            "trip_date",
            "station_id",
            "offending_rows",
        )
    )
    return station_checks.unionByName(fact_checks).filter("rule_name IS NOT NULL")
