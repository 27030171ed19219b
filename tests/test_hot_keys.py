"""Check that the code paths for large, skewed data return the same results as the default paths."""

import random
from importlib import import_module
from statistics import median, median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, struct

from tests import plain_files
from tests.support import assert_matches_sql, assert_same_rows, frame, get_physical_plan
from velolake.analytics import fleet
from velolake.definitions import load_sql_definition
from velolake.layouts import TRIP_COLUMNS
from velolake.operators.medians import BUCKET_WIDTH, compute_medians
from velolake.operators.repeats import find_new_trips
from velolake.operators.skew import lookup_join, salted_join
from velolake.operators.timeline import Timeline
from velolake.plans.queries import load_trip_files
from velolake.sources.datasets import read_trips
from velolake.tables import Table


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("report", "name"),
    [
        (fleet.overlapping_trips, "overlapping_bike_trips"),
        (fleet.monthly_utilization, "bike_utilization"),
        (fleet.relocations, "bike_relocations"),
        (fleet.trip_chains, "bike_trip_chains"),
    ],
)
def test_splitting_hot_bike_keys_preserves_results(
    spark, request, folder, report, name
):
    data_dir = request.getfixturevalue(folder)
    result_df = report(read_trips(spark, data_dir), busy_rows=25)
    assert "stretch" in get_physical_plan(result_df)
    assert_matches_sql(
        result_df, data_dir, load_sql_definition("velolake.analytics", name)
    )


def test_hot_key_with_identical_timestamps_is_split_into_segments(spark):
    skewed_df = spark.range(8000).selectExpr(
        "7L AS bike", "TIMESTAMP_NTZ '2025-01-01' AS start", "id"
    )
    timeline = Timeline(skewed_df, "bike", busy_rows=100)
    result_df = timeline.with_earlier_count(
        skewed_df, ["start", "id"], "earlier", "true"
    )
    assert result_df.filter("earlier = id").count() == 8000
    segment_sizes_df = (
        spark.read.parquet(*result_df.inputFiles()).groupBy("stretch").count()
    )
    assert segment_sizes_df.agg(F.max("count")).first()[0] < 2000


@pytest.fixture
def skewed_rows(spark):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    return spark.range(2000, numPartitions=7).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    lookup_df = spark.range(200).selectExpr("id DIV 2 AS key", "id AS value")
    salted_df = salted_join(skewed_rows, lookup_df, ["key"], how, rows_per_salt=100)
    assert_same_rows(salted_df, skewed_rows.join(lookup_df, "key", how))


def test_salting_distributes_identical_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(1000, numPartitions=10).selectExpr("id DIV 1000 AS key")
    joined_df = salted_join(
        skewed_df, session.range(5).toDF("key"), ["key"], "inner", rows_per_salt=100
    )
    assert joined_df.select(spark_partition_id()).distinct().count() > 3


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed_rows):
    lookup_df = spark.range(10).selectExpr("id AS key", "repeat('x', 1000) AS value")
    assert "salt" not in get_physical_plan(
        lookup_join(skewed_rows, lookup_df, ["key"], "left", 11_000)
    )
    assert "salt" in get_physical_plan(
        lookup_join(skewed_rows, lookup_df, ["key"], "left", 10_000)
    )


@pytest.fixture
def only_large_lookups(monkeypatch):
    monkeypatch.setattr("velolake.operators.skew.fits_broadcast", lambda *args: False)


@pytest.mark.usefixtures("only_large_lookups")
@pytest.mark.parametrize(
    ("package", "name"),
    [
        ("velolake.plans", "reject_bad_sources"),
        ("velolake.plans", "merge_reissued_rides"),
        ("velolake.analytics", "snap_ends_to_stations"),
    ],
)
def test_salted_joins_preserve_query_results(spark, awkward_dir, package, name):
    result_df = getattr(import_module(f"{package}.queries"), name)(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, load_sql_definition(package, name))


@pytest.mark.usefixtures("only_large_lookups")
def test_salted_joins_preserve_staged_rows(spark, awkward_dir):
    expected = (
        plain_files.connect_duckdb_with_loaded_files(awkward_dir)
        .sql("FROM loaded")
        .fetchall()
    )
    assert_same_rows(load_trip_files(spark, awkward_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_new_trips_with_and_without_broadcast(
    spark, awkward_dir, broadcast_bytes
):
    trips_df = read_trips(spark, awkward_dir)
    batch_df, existing_df = (
        trips_df.filter(f"source_file = '{name}'") for name in ("a.csv", "B.csv")
    )
    expected_df = batch_df.select(*TRIP_COLUMNS).subtract(
        existing_df.select(*TRIP_COLUMNS)
    )
    assert_same_rows(
        find_new_trips(batch_df, existing_df, broadcast_bytes), expected_df
    )


def test_medians_are_exact_across_buckets_and_for_null_keys(spark):
    rng = random.Random(3)
    values = [
        -BUCKET_WIDTH,
        -1,
        0,
        BUCKET_WIDTH - 1,
        BUCKET_WIDTH,
        5 * BUCKET_WIDTH,
        2**40,
    ]
    groups = {
        key: rng.choices(values, k=rng.randint(1, 8)) for key in [None, *range(200)]
    }
    rows = [
        {"key": key, "value": value}
        for key, group in groups.items()
        for value in [*group, None]
    ]
    table = Table("values", {"key": "bigint", "value": "bigint"})
    expected = [
        (key, len(group) + 1, len(group), median_low(group), float(median(group)))
        for key, group in groups.items()
    ]
    input_df = frame(spark, table, [*rows, {"key": -1}]).withColumn(
        "group", struct("key")
    )
    result_df = compute_medians(input_df, ["group"], "value").withColumn(
        "group", col("group.key")
    )
    assert_same_rows(result_df, [*expected, (-1, 1, 0, None, None)])
