from pathlib import PurePosixPath

import pytest

from tests.support import assert_same_rows, frame, trip
from velolake.plans.upkeep import compact, find_unreferenced_folders
from velolake.sources.datasets import read_trips, create_seeded_warehouse
from velolake.tables import STAGING, STATIONS


def append(warehouse, table, *rows):
    with warehouse.draft() as draft:
        draft.append(table, frame(warehouse.spark, table, rows))


def test_compact_rewrites_only_fragmented_partitions_and_leaves_old_folders_unreferenced(
    warehouse,
):
    append(warehouse, STAGING, trip("2025-01-05"), trip("2025-02-05"))
    append(warehouse, STAGING, trip("2025-02-06"))
    before = warehouse.latest()
    compact(warehouse, STAGING)
    after = warehouse.latest()
    assert_same_rows(after.read(STAGING), before.read(STAGING))
    assert sorted(after.parts(STAGING).values()) == [202501, 202502]
    assert find_unreferenced_folders(warehouse, keep_releases=2).isEmpty()
    unreferenced = find_unreferenced_folders(warehouse, keep_releases=1).collect()
    assert [PurePosixPath(folder).name for (folder,) in unreferenced] == [
        "month=202502"
    ] * 2

    compact(warehouse, STAGING)
    assert warehouse.latest().number == after.number


def test_compact_rewrites_entire_unpartitioned_table(warehouse):
    for station_id in (1, 2):
        append(warehouse, STATIONS, {"station_id": station_id})
    compact(warehouse, STATIONS)
    assert len(warehouse.read(STATIONS).inputFiles()) == 1
    assert_same_rows(warehouse.read(STATIONS).select("station_id"), [(1,), (2,)])


def test_external_data_is_partitioned_by_month_and_never_listed_as_unreferenced(
    spark, awkward_dir
):
    warehouse = create_seeded_warehouse(spark, awkward_dir, STAGING)
    compact(warehouse, STAGING)
    assert {0, 202501} <= warehouse.latest().months(STAGING)
    assert_same_rows(warehouse.read(STAGING), read_trips(spark, awkward_dir))
    assert find_unreferenced_folders(warehouse, keep_releases=1).isEmpty()


def test_retention_must_include_latest_release(warehouse):
    with pytest.raises(ValueError, match="newest"):
        find_unreferenced_folders(warehouse, keep_releases=0)
