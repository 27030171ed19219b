"""Predefined queries over the source files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from velolake.sources import trip_csv
from velolake.sources.archives import extract_archives
from velolake.sources.datasets import read_files
from velolake.sources.scratch import new_scratch_path


def expand_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-level archives into a landing directory and list the results."""
    landing_dir = new_scratch_path(spark, "landing")
    return extract_archives(read_files(spark, data_dir), landing_dir).drop("location")


def scan_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of all plain and zipped CSVs, using the staging column names.

    This is the input to a load. Unreadable archives and members are logged and skipped.
    """
    return trip_csv.scan_raw_trips(trip_csv.read_blocks(read_files(spark, data_dir)))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each header layout with its unrecognized headers and missing (null) columns.

    A renamed header passes validation, so use this report to detect the dropped column.
    """
    blocks = trip_csv.read_blocks(read_files(spark, data_dir), rebalance=False)
    return trip_csv.summarize_header_layouts(blocks)


def duplicate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSVs that were delivered more than once and would be loaded twice."""
    return trip_csv.find_duplicate_sources(read_files(spark, data_dir))
