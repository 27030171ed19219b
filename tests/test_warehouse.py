from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import assert_same_rows, frame
from velolake.sources import scratch
from velolake.sources.datasets import dataset_path, read_trips
from velolake.tables import STAGING, Table

COUNTS = Table(
    "counts", {"day": "date", "trips": "bigint"}, key=("day",), time_column="day"
)
JANUARY = date(2025, 1, 31)
FEBRUARY = date(2025, 2, 1)


def counts(spark, *rows):
    return frame(spark, COUNTS, [{"day": day, "trips": trips} for day, trips in rows])


def test_create_makes_empty_table_and_is_idempotent(spark, warehouse):
    warehouse.create(COUNTS)
    assert warehouse.read(COUNTS).dtypes == list(COUNTS.columns.items())
    assert warehouse.read(COUNTS).isEmpty()
    with warehouse.draft() as draft:
        draft.append(COUNTS, counts(spark, (JANUARY, 1), (None, 2)))
    release_number = warehouse.latest().number
    warehouse.create(COUNTS)
    assert warehouse.latest().number == release_number
    assert_same_rows(warehouse.read(COUNTS), [(JANUARY, 1), (None, 2)])


def test_missing_table_and_incompatible_schema_raise(warehouse):
    with pytest.raises(LookupError):
        warehouse.read(COUNTS)
    warehouse.create(COUNTS)
    with pytest.raises(ValueError, match="is stored as"):
        warehouse.create(replace(COUNTS, columns={"day": "string"}))


def test_added_column_is_null_in_existing_rows(spark, warehouse):
    with warehouse.draft() as draft:
        draft.append(
            replace(COUNTS, columns={"day": "date"}), counts(spark, (JANUARY, 1))
        )
        draft.append(COUNTS, counts(spark, (FEBRUARY, 2)))
    assert_same_rows(warehouse.read(COUNTS), [(JANUARY, None), (FEBRUARY, 2)])


def test_latest_release_is_resolved_without_directory_listing(warehouse, monkeypatch):
    for i in range(5):
        warehouse.create(replace(COUNTS, name=f"counts_{i}"))
    warehouse.folder.write_text("_releases/newest", "")
    assert warehouse.latest().number == 5
    warehouse.create(COUNTS)
    monkeypatch.delattr(type(warehouse.folder), "names_in")
    assert warehouse.latest().number == 6
    warehouse.folder.write_text("_releases/newest", "2")
    assert warehouse.latest().number == 6


def test_versioned_table_is_compacted_at_folder_limit(spark, warehouse, monkeypatch):
    monkeypatch.setattr("velolake.sources.warehouse.MAX_VERSION_FOLDERS", 2)
    versioned_table = replace(COUNTS, time_column=None, version="trips")
    folder_counts = []
    for rows in (
        [(JANUARY, 1), (FEBRUARY, 1)],
        [(JANUARY, 2)],
        [(JANUARY, 2)],
        [(JANUARY, 3)],
    ):
        with warehouse.draft() as draft:
            draft.upsert(versioned_table, counts(spark, *rows))
        assert_same_rows(warehouse.read(versioned_table), [rows[0], (FEBRUARY, 1)])
        folder_counts.append(len(draft.parts(versioned_table)))
    assert folder_counts == [1, 2, 1, 2]


def test_failed_draft_is_not_published(spark, warehouse):
    warehouse.create(COUNTS)
    with pytest.raises(RuntimeError), warehouse.draft() as draft:
        draft.append(COUNTS, counts(spark, (JANUARY, 1)))
        assert draft.read(COUNTS).count() == 1
        raise RuntimeError
    assert warehouse.read(COUNTS).isEmpty()


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.draft() as stale_draft:
        stale_draft.append(COUNTS, counts(spark, (JANUARY, 1)))
        with warehouse.draft() as concurrent_draft:
            concurrent_draft.append(COUNTS, counts(spark, (FEBRUARY, 2)))
    assert_same_rows(warehouse.read(COUNTS), [(FEBRUARY, 2)])


def test_upsert_rewrites_only_affected_partitions_and_preserves_old_releases(
    spark, warehouse
):
    with warehouse.draft() as draft:
        draft.upsert(COUNTS, counts(spark, (JANUARY, 1), (FEBRUARY, 2)))
    old_release = warehouse.latest()
    with warehouse.draft() as draft:
        draft.upsert(COUNTS, counts(spark, (FEBRUARY, 3)))
    assert_same_rows(warehouse.read(COUNTS), [(JANUARY, 1), (FEBRUARY, 3)])
    assert_same_rows(old_release.read(COUNTS), [(JANUARY, 1), (FEBRUARY, 2)])
    jan_files = [
        source.read(COUNTS, [202501]).inputFiles()
        for source in (old_release, warehouse)
    ]
    assert jan_files[0] == jan_files[1] and len(jan_files[0]) == 1


def test_external_data_is_read_in_place_and_cannot_be_replaced_by_month(
    spark, warehouse, tiny_dir
):
    with warehouse.draft() as draft:
        draft.adopt(STAGING, dataset_path(tiny_dir, STAGING))
        with pytest.raises(ValueError, match="not stored by month"):
            draft.clear(STAGING, [202501])
    trips = read_trips(spark, tiny_dir)
    january_trips = trips.filter("year(starttime) = 2025 AND month(starttime) = 1")
    assert_same_rows(warehouse.read(STAGING, [202501]), january_trips)


def test_derived_table_refreshes_incrementally_and_reverts_direct_writes(
    spark, warehouse
):
    doubled = replace(COUNTS, name="doubled")

    def apply_and_refresh(apply_change):
        with warehouse.draft() as draft:
            apply_change(draft)
        with warehouse.draft() as draft:
            draft.derive(
                doubled, COUNTS, lambda df: df.selectExpr("day", "trips * 2 AS trips")
            )
        return warehouse.read(doubled)

    source_df = counts(spark, (JANUARY, 1), (FEBRUARY, 2))
    initial_df = apply_and_refresh(lambda draft: draft.append(COUNTS, source_df))
    assert_same_rows(initial_df, [(JANUARY, 2), (FEBRUARY, 4)])
    assert set(apply_and_refresh(lambda draft: None).inputFiles()) == set(
        initial_df.inputFiles()
    )
    remaining_df = apply_and_refresh(lambda draft: draft.clear(COUNTS, [202501]))
    assert_same_rows(remaining_df, [(FEBRUARY, 4)])
    assert set(remaining_df.inputFiles()) < set(initial_df.inputFiles())
    assert_same_rows(
        apply_and_refresh(lambda draft: draft.append(doubled, source_df)), remaining_df
    )


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with scratch.materialized(spark.range(3, numPartitions=1)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
