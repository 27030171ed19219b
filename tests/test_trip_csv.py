"""Test drop folder ingestion. The malformed CSV text and corrupt archives are synthetic."""

import csv
import io
import random
import zipfile
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests import awkward_data, plain_files
from tests.support import assert_same_rows, file_rows, frame, write_files, build_zip
from velolake.layouts import COLUMN_BY_HEADER, TRIP_COLUMNS
from velolake.operators.queries import load_audit
from velolake.plans.queries import load_trip_files
from velolake.sources import csv_text, file_tasks, queries, trip_csv
from velolake.sources.datasets import TRIP_FILES, read_files
from velolake.sources.drop_folder import list_drop_folder


def expected_cells(data_dir):
    return [
        row for source in plain_files.sources(data_dir) for row in source.raw_rows()
    ]


def create_drop_folder(spark, data_dir, parent_dir):
    files = {path: data for path, _, data in plain_files.read_trip_files(data_dir)}
    return list_drop_folder(spark, write_files(parent_dir / "drop folder", files))


def test_scan_returns_raw_fields_of_every_record(spark, data_dir):
    assert_same_rows(queries.scan_trip_files(spark, data_dir), expected_cells(data_dir))


def test_header_drift_report_groups_sources_by_header(spark, data_dir):
    sources_by_header = defaultdict(list)
    for source in plain_files.sources(data_dir):
        sources_by_header[tuple(source.header())].append(source)
    expected = [
        (
            ",".join(header),
            len(sources),
            min(source.name for source in sources),
            sum(len(source.raw_rows()) for source in sources),
            ",".join(sorted(set(header) - set(COLUMN_BY_HEADER))),
            ",".join(
                sorted(set(TRIP_COLUMNS) - set(map(COLUMN_BY_HEADER.get, header)))
            ),
        )
        for header, sources in sources_by_header.items()
        if header
    ]
    assert_same_rows(queries.header_drift_report(spark, data_dir), expected)


def test_duplicate_sources_report_earliest_copy_as_original(spark, data_dir):
    sources_by_content = defaultdict(list)
    for source in plain_files.sources(data_dir):
        sources_by_content[source.data].append((source.arrived_at, source.name))
    expected = [
        (name, len(data), len(copies), min(copies)[1])
        for data, copies in sources_by_content.items()
        for _, name in copies
        if data and len(copies) > 1
    ]
    assert_same_rows(queries.duplicate_sources(spark, data_dir), expected)


def test_load_audit_covers_every_source(spark, data_dir):
    source_stats = plain_files.connect_duckdb_with_loaded_files(data_dir).sql(
        "SELECT source_file, count(*), count(*) FILTER (NOT is_valid),"
        " count(*) FILTER (year(starttime) = 2025) FROM file_rows GROUP BY ALL"
    )
    counts_by_source = {name: counts for name, *counts in source_stats.fetchall()}
    expected = []
    for source in plain_files.sources(data_dir):
        total, invalid, in_2025 = counts_by_source.get(source.name, (0, 0, 0))
        status = source.problem or (
            "rejected" if invalid else "loaded" if total else "empty"
        )
        expected.append(
            (source.name, status, total, invalid, in_2025, 0 if invalid else total)
        )
    assert_same_rows(load_audit(spark, data_dir), expected)


def test_skipped_sources_are_listed(spark, awkward_dir):
    skipped_df = trip_csv.find_skipped_sources(
        trip_csv.read_blocks(read_files(spark, awkward_dir))
    )
    expected = {
        "checksum.zip::hit.csv": "unreadable",
        "cut short.zip": "unreadable",
        "no csv.zip": "no_csv",
    }
    assert_same_rows(skipped_df, expected.items())


@pytest.mark.parametrize("piece_bytes", [150, 1 << 20])
def test_drop_folder_read_is_independent_of_split_size(
    spark, awkward_dir, tmp_path, piece_bytes
):
    files_df = create_drop_folder(spark, awkward_dir, tmp_path)
    blocks_df = trip_csv.read_blocks(files_df, block_bytes=100, piece_bytes=piece_bytes)
    assert_same_rows(trip_csv.scan_raw_trips(blocks_df), expected_cells(awkward_dir))
    assert_same_rows(
        trip_csv.find_duplicate_sources(files_df, piece_bytes).drop("original_source"),
        queries.duplicate_sources(spark, awkward_dir).drop("original_source"),
    )


@pytest.mark.parametrize(
    ("block_bytes", "piece_bytes"), [(1, 3), (5, 17), (1000, 1000)]
)
def test_random_text_parses_like_csv_module_across_split_boundaries(
    spark, tmp_path, block_bytes, piece_bytes
):
    rng = random.Random(piece_bytes)
    bom = b"\xef\xbb\xbf"
    tokens = [
        b'"',
        b'"',
        b",",
        b",",
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        b" ",
        "é".encode(),
        b"\xff",
        bom,
    ]
    prefixes = [b"", bom, b"\n\r\n\n\n\n", bom + b'"a\nb",']
    files = {
        f"{i}.csv": rng.choice(prefixes)
        + b'bikeid,"ride_id",gender\n'
        + b"".join(rng.choices(tokens, k=rng.randrange(60)))
        for i in range(150)
    }
    data_dir = awkward_data.write_tables(tmp_path, {"trip_files": file_rows(files)})
    files_df = create_drop_folder(spark, data_dir, tmp_path)
    blocks_df = trip_csv.read_blocks(files_df, block_bytes, piece_bytes)
    assert_same_rows(trip_csv.scan_raw_trips(blocks_df), expected_cells(data_dir))


def test_large_zip_member_is_parsed_by_multiple_tasks(spark):
    rng = random.Random(1)
    text = "ride_id\n" + "".join(f"{rng.getrandbits(128):x}\n" for _ in range(200_000))
    files_df = frame(
        spark, TRIP_FILES, file_rows({"big.zip": build_zip(("big.csv", text))})
    )
    raw_df = trip_csv.scan_raw_trips(trip_csv.read_blocks(files_df))
    task_counts_df = (
        raw_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    counts = [row["count"] for row in task_counts_df.collect()]
    assert sum(counts) == 200_000 and len(counts) > 1


def test_missing_drop_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        list_drop_folder(spark, str(tmp_path / "nowhere"))


def test_listing_skips_only_dot_prefixed_names(spark, tmp_path):
    visible = {
        "a.csv": b"1",
        "_b.csv": b"22",
        "_resent/x=1/c [%20].csv": b"3",
        "empty.zip": b"",
    }
    hidden = {".d.csv": b"4", ".work/e.csv": b"5", "_resent/.f.csv": b"6"}
    files_df = list_drop_folder(
        spark, write_files(tmp_path / "_drop", visible | hidden)
    )
    expected = [(path, len(data)) for path, data in visible.items()]
    assert_same_rows(files_df.select("file_path", "size"), expected)


@settings(max_examples=2000, deadline=None)
@given(st.text(st.sampled_from('"",,\n\ra \0\ufeff'), max_size=25), st.integers(1, 3))
def test_regular_and_ragged_records_parse_like_csv_module(body, num_columns):
    header = ["bikeid", "gender", "ride_id"][:num_columns]
    records = filter(None, csv.reader(io.StringIO(body, newline="")))
    expected = [(record + [None] * num_columns)[:num_columns] for record in records]
    assert_same_rows(
        csv_text.trip_cells(header, body).select(header).to_pylist(), expected
    )


def test_large_field_does_not_drop_records(spark, tmp_path):
    large_field = b'"' + b"a line, and more\n" * 4_200_000 + b'"'
    files = {"a.csv": b"bikeid,note\n1,\n2,\n3," + large_field + b"\n4,\n5,\n"}
    data_dir = awkward_data.write_tables(tmp_path, {"trip_files": file_rows(files)})
    assert_same_rows(queries.scan_trip_files(spark, data_dir).select("bikeid"), "12345")
    assert_same_rows(
        load_trip_files(spark, data_dir).select("bikeid"), zip(range(1, 6))
    )
    assert_same_rows(load_audit(spark, data_dir), [("a.csv", "loaded", 5, 0, 0, 5)])
    assert queries.header_drift_report(spark, data_dir).first().data_rows == 5


def test_oversized_record_raises_error_with_source_name(monkeypatch):
    monkeypatch.setattr(csv_text, "LONGEST_STRING_BYTES", 100)
    data = b'bikeid\n1\n"' + b"2\n" * 500
    split = {"file_path": "a.csv", "file_bytes": data, "begin": 0, "end": len(data)}
    with pytest.raises(OverflowError, match="While reading a.csv"):
        list(file_tasks.text_blocks(split, block_bytes=16))


@pytest.mark.parametrize("held_bytes", [10, 1 << 20])
def test_zip_member_with_bad_checksum_yields_no_text_regardless_of_size(
    monkeypatch, held_bytes
):
    def read_zip_blocks(data):
        split = {"file_path": "a.zip", "file_bytes": data, "begin": 0}
        return list(
            file_tasks.text_blocks(
                split | dict.fromkeys(["end", "size"], len(data)), 16
            )
        )

    monkeypatch.setattr(file_tasks, "HELD_MEMBER_BYTES", held_bytes)
    body = "1\n" * 5000 + "12345\n"
    archive = build_zip(("a.csv", f"bikeid\n{body}"), method=zipfile.ZIP_STORED)
    assert "".join(block["body"] for block in read_zip_blocks(archive)) == f"\n{body}"
    (error_block,) = read_zip_blocks(archive.replace(b"12345", b"54321"))
    assert error_block["problem"] == "unreadable"


def test_storage_error_fails_task_instead_of_marking_archive_unreadable(monkeypatch):
    class FailingFileSystem:
        def open_input_file(self, path):
            return self

        def size(self):
            return 100

        def read_at(self, length, position):
            raise OSError("connection reset")

    monkeypatch.setattr(
        file_tasks, "resolve", lambda location: (FailingFileSystem(), location)
    )
    split = {
        "file_path": "a.zip",
        "location": "a.zip",
        "size": 100,
        "begin": 0,
        "end": 100,
    }
    with pytest.raises(file_tasks.StorageError):
        list(file_tasks.text_blocks(split, block_bytes=16))
