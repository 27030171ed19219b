"""Cleaning and type conversion of raw trip data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from velolake.functions import cells
from velolake.functions.measures import trip_duration
from velolake.layouts import COLUMN_BY_HEADER, TRIP_COLUMNS

# Parser for each column. Columns not listed here are kept as cleaned text.
_PARSERS = {
    "tripduration": cells.plain_integer,
    "starttime": cells.wall_clock_time,
    "stoptime": cells.wall_clock_time,
    "start_station_id": cells.truncated_number,
    "start_station_latitude": cells.decimal_number,
    "start_station_longitude": cells.decimal_number,
    "end_station_id": cells.truncated_number,
    "end_station_latitude": cells.decimal_number,
    "end_station_longitude": cells.decimal_number,
    "bikeid": cells.truncated_number,
    "usertype": cells.user_type,
    "birth_year": cells.truncated_int,
    "gender": cells.truncated_int,
}

RAW_COLUMNS = tuple(f"raw_{column}" for column in TRIP_COLUMNS)


def to_trip_columns(df: DataFrame) -> DataFrame:
    """Rename CSV headers to the canonical trip columns, adding missing columns as nulls.

    If several headers map to the same trip column, the last is used. Other columns pass through.
    """
    renames = {
        name: COLUMN_BY_HEADER.get(name.strip().lower(), name) for name in df.columns
    }
    sources = {column: f"`{name}`" for name, column in renames.items()}
    other_cols = [
        f"`{name}`" for name, column in renames.items() if column not in TRIP_COLUMNS
    ]
    trip_exprs = [
        f"CAST({sources.get(name, 'NULL')} AS STRING) AS {name}"
        for name in TRIP_COLUMNS
    ]
    return df.selectExpr(*other_cols, *trip_exprs)


def union_layouts(**layouts: DataFrame) -> DataFrame:
    """Union raw DataFrames of different layouts, adding each one's keyword name as `layout`."""
    combined_df, *other_dfs = (
        to_trip_columns(df).withColumn("layout", lit(name))
        for name, df in layouts.items()
    )
    for other_df in other_dfs:
        combined_df = combined_df.unionByName(other_df)
    return combined_df


def parse_cells(df: DataFrame) -> DataFrame:
    """Parse the trip columns, preserving each original value as `raw_<column>`."""
    raw_df = to_trip_columns(df).withColumnsRenamed(
        dict(zip(TRIP_COLUMNS, RAW_COLUMNS))
    )
    parse_exprs = (
        f"{_PARSERS.get(column, cells.plain_text)(raw_column)} AS {column}"
        for column, raw_column in zip(TRIP_COLUMNS, RAW_COLUMNS)
    )
    return raw_df.selectExpr("*", *parse_exprs)


def normalize_trips(df: DataFrame) -> DataFrame:
    """Clean and parse raw rows of either layout. Unparseable values become null."""
    return parse_cells(df).drop(*RAW_COLUMNS)


def derive_durations(trips: DataFrame) -> DataFrame:
    """Fill in missing durations from the start and stop times, and flag those rows as `derived`.

    Loads never apply this automatically, so staging always holds the reported values.
    """
    duration = trip_duration()
    is_derived = isnull("tripduration") & duration.isNotNull()
    return trips.withColumns({"tripduration": duration, "derived": is_derived})
